"""Candy tallies per state and colour: totals, one state's totals, and colour shares.

Text is taken as stored ("CA", " CA" and "ca" are different states); NULL colours form a group of
their own and NULL counts are skipped. All reports are one partial/final aggregation; the colour
share adds a second aggregation over the (small) per-pair totals instead of a join or window over
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.summaries import top_k
from quarry.sources import files
from quarry.sources.tables import load

TABLE = "candy_counts"


def totals(candy: DataFrame) -> DataFrame:
    """Sum of Count per (State, Color) as ``total``, largest first, then State and Color."""
    agg = candy.groupBy("State", "Color").agg(F.sum("Count").alias("total"))
    order = [F.col("total").desc_nulls_last(), F.col("State").asc_nulls_last(), F.col("Color").asc_nulls_last()]
    return top_k(agg, order, None)


def state_totals(candy: DataFrame, state: str = "CA", k: int | None = None) -> DataFrame:
    """``totals`` for one state (exact text match), largest first, then Color; first ``k`` rows."""
    agg = candy.where(F.col("State") == state).groupBy("State", "Color").agg(F.sum("Count").alias("total"))
    return top_k(agg, [F.col("total").desc_nulls_last(), F.col("Color").asc_nulls_last()], k)


def color_share(candy: DataFrame) -> DataFrame:
    """Each (State, Color) total with its state's total and ``share = total / state_total``.

    The state total is a window sum over the per-pair totals, which hold one row per pair, so the
    window sees (states x colours) rows, never raw rows.
    """
    pairs = candy.groupBy("State", "Color").agg(F.sum("Count").alias("total"))
    state_total = F.sum("total").over(Window.partitionBy("State"))
    return (
        pairs.withColumn("state_total", state_total)
        .where(F.col("total").isNotNull())
        .withColumn("share", F.try_divide(F.col("total").cast("double"), F.nullif("state_total", F.lit(0))))
        .select("State", "Color", "total", "state_total", "share")
    )


# ---------------------------------------------------------------- jobs


def read_candy_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The candy file as delivered: CSV with a header, types inferred; ``options`` are those it was written with."""
    return files.scan_csv(spark, path, infer=True, **options)


def candy_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per state and colour from the candy table under ``root``."""
    return totals(load(spark, root, TABLE))


def candy_state_totals(spark: SparkSession, root: str, state: str = "CA") -> DataFrame:
    """Totals per colour for one state."""
    return state_totals(load(spark, root, TABLE), state)


def candy_color_share(spark: SparkSession, root: str) -> DataFrame:
    """Colour shares of each state's total."""
    return color_share(load(spark, root, TABLE))


CANDY_TOTALS_SQL = """
SELECT State, Color, CAST(sum(Count) AS BIGINT) AS total
FROM candy_counts GROUP BY State, Color
ORDER BY total DESC NULLS LAST, State, Color
"""

CANDY_STATE_TOTALS_SQL = """
SELECT State, Color, CAST(sum(Count) AS BIGINT) AS total
FROM candy_counts WHERE State = 'CA' GROUP BY State, Color
ORDER BY total DESC NULLS LAST, Color
"""

CANDY_COLOR_SHARE_SQL = """
WITH pairs AS (SELECT State, Color, sum(Count) AS total FROM candy_counts GROUP BY State, Color),
     states AS (SELECT State, sum(Count) AS state_total FROM candy_counts GROUP BY State)
SELECT p.State, p.Color, CAST(p.total AS BIGINT) AS total, CAST(s.state_total AS BIGINT) AS state_total,
       CASE WHEN s.state_total = 0 OR s.state_total IS NULL THEN NULL
            ELSE CAST(p.total AS DOUBLE) / CAST(s.state_total AS DOUBLE) END AS share
FROM pairs p JOIN states s ON p.State = s.State
WHERE p.total IS NOT NULL
"""
