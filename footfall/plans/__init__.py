"""Batch jobs that write tables: loads, builds, refreshes, merges and extracts.

Each job writes, validates and then atomically publishes its tables, so it can be stopped and rerun
at any point. If no target is given, it writes to a new directory under ``spark.checkpoint.dir``.
"""
