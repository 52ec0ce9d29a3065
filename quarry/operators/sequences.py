"""Looking back along each key's rows in order, without putting a key's rows into one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the last non-null ``value`` among the earlier rows with the same keys.

    A window partitioned by the keys would sort all rows of a busy key in one task. Here all rows are
    range-partitioned by keys and order and written once; each slice looks back within itself, and for its
    first rows takes what the slices before it ended with, which is one row a slice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    by = [*keys, *order]
    found = F.when(value.isNotNull(), F.struct(*keys, value.alias("_value")))
    # The slice number is stored with the rows, so a recomputed task can't deal them differently.
    sliced = df.withColumn("_found", found).repartitionByRange(*by).withColumn("_slice", F.spark_partition_id()).checkpoint()
    ends = sliced.groupBy("_slice").agg(F.max_by("_found", F.when(F.col("_found").isNotNull(), F.struct(*by))).alias("_end"))
    slices_before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_slice", F.last("_end", ignorenulls=True).over(slices_before).alias("_end"))
    rows_before = Window.partitionBy("_slice").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    seen = sliced.withColumn("_seen", F.last("_found", ignorenulls=True).over(rows_before))
    seen = seen.join(F.broadcast(ends), "_slice").withColumn("_seen", F.coalesce("_seen", "_end"))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col("_seen")[k]) for k in keys))
    return seen.select(*df.columns, F.when(same, F.col("_seen._value")).alias(name))
