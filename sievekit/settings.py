"""Session settings and the shared work folder.

Jobs that write intermediate layers, checkpoints or run logs put them under the
shared folder the cluster names in ``spark.checkpoint.dir``. That folder is read
from the session; nothing here falls back to a machine-local temporary folder,
because executors on other hosts could not see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the engine is designed for. Adaptive execution re-plans joins and
# partition counts from real shuffle sizes; skew-join splitting
# spreads the hot keys of the joins in ``operators.enrich``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}

# A join splits the shuffled rows of a hot key from this size on. Spark's own 256 MB grow
# to a gigabyte and more when a task sorts them.
HOT_KEY_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
HOT_KEY_BYTES = "64m"

# Bytes of shuffle input each reduce task should get.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``.

    Adaptive execution coalesces small partitions at run time but cannot split
    a partition it was never given, so the starting count should be sized for
    the largest shuffle: about one partition per 128 MB of input (for example
    some 800,000 for 100 TB), never fewer than 200.
    """
    return max(200, -(-int(input_bytes) // target_bytes))


def split_hot_keys(spark: SparkSession) -> None:
    """Have joins split hot keys from ``HOT_KEY_BYTES`` on, unless the session has a size of its own."""
    if spark.conf.get(HOT_KEY_SETTING, None) is None:
        spark.conf.set(HOT_KEY_SETTING, HOT_KEY_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a cluster job needs a folder every
    executor can reach, and guessing a local one would lose data on failover.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.setCheckpointDir`` matches the configured folder,
    so ``DataFrame.checkpoint()`` writes to the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job under the shared folder.

    A new folder per run means nothing is ever cleared or overwritten by
    accident, and concurrent runs cannot collide.
    """
    return f"{checkpoint_root(spark)}/sievekit/{purpose}/{uuid.uuid4().hex}"
