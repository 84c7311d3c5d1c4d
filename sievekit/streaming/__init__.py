"""Structured Streaming jobs: running reports and the file-arrival flow.

Streams read landed files with a declared schema, keep their progress in a
checkpoint, and write every micro-batch under its batch id, so a batch that is
replayed after a failure replaces its own output instead of adding to it.
"""
