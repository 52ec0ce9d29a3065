"""Grouped summaries, rankings and sketches as reusable DataFrame operators.

Every aggregate here is algebraic or a mergeable sketch, so Spark plans it as a partial aggregate
before the shuffle and a final one after it: a hot key (say, a third of all rows) is collapsed on
the map side and never lands whole in one task. Grouping keys keep NULL as a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def column_ranges(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """One row: ``min_<label>`` and ``max_<label>`` for each ``label -> column`` in ``cols``."""
    exprs = []
    for label, col in cols.items():
        exprs += [F.min(col).alias(f"min_{label}"), F.max(col).alias(f"max_{label}")]
    return df.agg(*exprs)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Pearson correlation over pairs where both are non-NULL; NULL (never an error) when it is
    undefined: fewer than two pairs or a constant side."""
    sxy = F.regr_sxy(_c(y), _c(x))
    sxx = F.regr_sxx(_c(y), _c(x))
    syy = F.regr_syy(_c(y), _c(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def least_squares(y: ColumnOrName, x: ColumnOrName) -> tuple[Column, Column, Column]:
    """``(n, slope, intercept)`` of the line y = intercept + slope * x over non-NULL pairs.

    With a constant x (or a single pair) the slope is NULL and the intercept is the mean of y;
    with no pairs both are NULL.
    """
    n = F.regr_count(_c(y), _c(x))
    slope = F.try_divide(F.regr_sxy(_c(y), _c(x)), F.nullif(F.regr_sxx(_c(y), _c(x)), F.lit(0.0)))
    avg_y = F.regr_avgy(_c(y), _c(x))
    avg_x = F.regr_avgx(_c(y), _c(x))
    intercept = F.when(slope.isNull(), avg_y).otherwise(avg_y - slope * avg_x)
    return n, slope, intercept


def approx_quantiles(col: ColumnOrName, probabilities: Sequence[float], accuracy: int = 10000) -> list[Column]:
    """Values at the given ranks, from one mergeable quantile sketch per group.

    Each returned value occurs in the data and its rank is within ``n / accuracy`` of the target.
    """
    sketch = F.percentile_approx(_c(col), list(probabilities), accuracy)
    return [sketch[i] for i in range(len(probabilities))]


def approx_distinct(col: ColumnOrName, rsd: float = 0.02) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (relative standard deviation ``rsd``)."""
    return F.approx_count_distinct(_c(col), rsd)


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """First ``k`` rows of an ordering (all rows when ``k`` is None).

    ``orderBy`` directly followed by ``limit`` plans as a per-partition top-k plus a final merge
    (``TakeOrderedAndProject``): no full sort of the input.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def top_key(df: DataFrame, key: str, measure: str) -> DataFrame:
    """The row with the largest ``measure`` (ties go to the smallest ``key``), e.g. the busiest month."""
    return top_k(df, [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()], 1)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_name``.

    Meant for already aggregated input (one row per group member), where groups are small.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal). Repeats are merged on the map side first."""
    return df.distinct()
