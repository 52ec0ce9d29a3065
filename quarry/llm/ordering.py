"""Global order without a single sorting task, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

BROADCAST_ROWS = 100_000


def if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is counted to hold at most ``most_rows``, else unmarked.

    Meant for narrow tables (a few numbers or short names a row). Without the mark Spark joins by
    shuffling, so a larger table costs time, not memory.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def running_totals(df: DataFrame, order: list[str | Column], amounts: list[str]) -> DataFrame:
    """``df`` with ``position`` (from 0 in the global order) and ``before_<amount>`` for each amount.

    ``before_<amount>`` sums the amount over all earlier rows. Rows are range-partitioned by
    ``order`` and written once; only one row per slice of the range is totalled in one place. Rows that
    tie in every column of ``order`` come in any order. An empty table stays empty.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [c if isinstance(c, str) else f"_order{i}" for i, c in enumerate(order)]
    keyed = df.withColumns({key: c for key, c in zip(keys, order, strict=True) if not isinstance(c, str)})
    # The slice number is stored with the rows, so a recomputed task can't deal them differently.
    sliced = keyed.repartitionByRange(*keys).withColumn("_slice", F.spark_partition_id()).checkpoint()
    sums = {"position": F.count(F.lit(1)), **{f"before_{a}": F.sum(a) for a in amounts}}
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("_slice").agg(*(v.alias(f"_all_{k}") for k, v in sums.items()))
    offsets = offsets.select("_slice", *(F.coalesce(F.sum(f"_all_{k}").over(earlier), F.lit(0)).alias(f"_base_{k}") for k in sums))
    within = Window.partitionBy("_slice").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    inside = {k: F.coalesce(v.over(within), F.lit(0)) for k, v in sums.items()}
    joined = sliced.withColumns(inside).join(F.broadcast(offsets), "_slice")  # one row per shuffle partition
    return joined.withColumns({k: F.col(k) + F.col(f"_base_{k}") for k in sums}).select(*df.columns, *sums)
