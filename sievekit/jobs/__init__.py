"""Jobs: each takes a session and a folder of tables and returns a DataFrame.

A job reads the stored tables, composes the operators and, where it says so,
writes layers, logs or streams under the shared folder named by
``spark.checkpoint.dir``. SQL constants beside a job state the same result in
portable SQL and serve as its test oracle.
"""
