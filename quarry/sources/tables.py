"""Loading a dataset's tables from a folder that holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` as a lazy Parquet scan (filters and projections pushed down)."""
    return spark.read.parquet(table_path(root, name))
