"""Iterative graph algorithms over an edge DataFrame: PageRank and breadth-first hop counts.

Each iteration is a join of the current values with the edges and a shuffle-aggregate on the target
node, run as DataFrame jobs; only scalars (a convergence measure, the dangling mass, an emptiness
test) return to the driver. An iteration reads the previous values twice (through the edges and
directly), so without a cut the plan would double with every iteration; each iteration's values
are therefore written with a reliable ``checkpoint()`` to the shared checkpoint folder, which keeps
the plan constant in size and lets a lost executor recompute one iteration at most. Join strategies are left to
adaptive execution, which broadcasts a side only when its measured size is under the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from there (lineage cut)."""
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Stationary PageRank of every node of ``edges``; returns ``node, pagerank`` summing to 1.

    Nodes are all endpoints of ``edges``; links are the distinct pairs with ``src != dst``,
    unweighted. A node without outgoing links spreads its rank evenly over all nodes. Iterates
    ``PR = (1 - d) / N + d * (sum of PR(u) / outdeg(u) over in-links + dangling mass / N)`` from the
    uniform vector until the L1 change is below ``tol``. The change shrinks by ``damping`` each time, which
    bounds the number of iterations; a ``tol`` too small for double precision raises ``RuntimeError``.
    """
    if not 0 <= damping < 1 or tol <= 0:
        raise ValueError("damping must be at least 0 and below 1, and tol above 0")
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # The distinct pairs are computed once (one pass over the input, however large) and written;
    # nodes, links and out-degrees below all read that small copy.
    pairs = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().checkpoint(eager=True)
    nodes = (
        pairs.select(F.col("src").alias("node"))
        .union(pairs.select(F.col("dst").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    links = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    # Each link with its weight 1 / outdeg(src): computed once, reused by every iteration.
    weighted = links.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"))
    weighted = weighted.checkpoint(eager=True)

    ranked = nodes.join(outdeg, nodes.node == outdeg.src, "left").select(
        "node", F.col("outdeg").isNull().alias("dangling")
    )
    n = ranked.count()
    if n == 0:
        return spark.createDataFrame([], "node string, pagerank double")
    ranks = ranked.withColumn("pagerank", F.lit(1.0 / n)).checkpoint(eager=True)
    dangling_mass = ranks.where("dangling").agg(F.sum("pagerank")).first()[0] or 0.0

    previous = ranks
    # The first change is at most 2 and each is at most damping times the last.
    most = 2 + math.ceil(math.log(tol / 2) / math.log(damping)) if damping and tol < 2 else 2
    for _ in range(most):
        incoming = (
            weighted.join(previous.select(F.col("node").alias("src"), "pagerank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("pagerank") * F.col("w")).alias("inflow"))
        )
        teleport = (1.0 - damping) / n + damping * dangling_mass / n
        current = (
            previous.join(incoming, previous.node == incoming.dst, "left")
            .select(
                "node",
                "dangling",
                (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("pagerank"),
                previous.pagerank.alias("old"),
            )
        )
        current = _cut(current)
        # Two scalars read back from the small checkpointed values: the L1 change and the rank
        # mass held by nodes without out-links (spread evenly in the next iteration).
        stats = current.agg(
            F.sum(F.abs(F.col("pagerank") - F.col("old"))).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("pagerank")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        previous = current.drop("old")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["change"] is not None and stats["change"] < tol:
            return previous.select("node", "pagerank")
    raise RuntimeError(f"rounding keeps PageRank from settling to within {tol}")


def hops_from(
    edges: DataFrame,
    source: str,
    src: str = "src",
    dst: str = "dst",
    max_hops: int | None = None,
) -> DataFrame:
    """Least number of edges from ``source`` to every node reachable from it (``source`` itself 0).

    Breadth-first: each round joins the newly reached nodes with the edges and keeps targets not
    reached before (a left anti join), until a round reaches nothing new.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .distinct()
        .checkpoint(eager=True)
    )
    reached = spark.createDataFrame([(source, 0)], "node string, hops int")
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (
            frontier.join(links, frontier.node == links.src)
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        step = _cut(step)
        if step.isEmpty():
            break
        reached = _cut(reached.unionByName(step))
        frontier = step
    return reached
