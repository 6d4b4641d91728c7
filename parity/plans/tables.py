"""Locating the tables a job reads (and, re-exported, the folder it may write to)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.workspace import checkpoint_root, work_dir

__all__ = ["read_table", "checkpoint_root", "work_dir"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
