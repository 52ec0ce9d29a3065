"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """``u, least``: the smallest of each ``u`` and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v`` of one orderable type, no nulls).

    ``component`` is the smallest node reachable. Alternates two steps until nothing changes: link larger
    neighbours to the smallest one, then smaller neighbours likewise. The number of edges never grows and
    the rounds grow with the logarithm of the longest path. Each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    smaller_last = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    edges = edges.where("u != v").select(*smaller_last).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.where("v > u").join(_smallest(both), "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = _smallest(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(least)
        small = small.where("u > v").distinct().checkpoint()
        state = small.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        edges = small
        if state == seen:
            break
        seen = state
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
