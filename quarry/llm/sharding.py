"""Shards of equal bytes that keep linked documents together, by balanced label propagation.

Equal texts form one node. Nodes that share a passage are linked through it, so a passage in half of all
documents costs as many rows as it has documents, not pairs. Each round every passage counts its nodes by
shard, every node finds the shard where most of its passages' other nodes are, and moves are let through as
far as both shards' quotas allow. A passage's nodes share one vote, so that the rare ones decide. At the end the
shards are filled to exactly equal shares in the order of the labels, so that only the overhang at each
boundary leaves its shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quarry.llm.ordering import running_totals
from quarry.session import ensure_checkpoint_dir

#: Bytes in a window, and how many places there are on average for each where one begins. Whether one does depends on
#: its first bytes alone, so a passage gives the same windows wherever it stands: one of 400 bytes has none in 1 of 200 cases.
WINDOW, SPACING = 64, 64
SCATTER = np.uint64(0x9E3779B97F4A7C15)
#: Where a window's eighths begin, and a random odd number for each; together they make the window's hash.
EIGHTH = np.arange(0, WINDOW, 8)
FACTORS = np.random.default_rng(0).integers(2**63, size=len(EIGHTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Groups of equal texts heavier than this share of a shard are placed one by one; there are at most shards * 100 of them.
HEAVY = 0.01
#: Moves go on while the weight that moves falls by this factor from round to round, down to this share of all weight.
STILL_FALLING, SETTLED = 0.75, 0.005


def chosen_windows(text: str) -> np.ndarray:
    """Hashes of the windows of ``text`` that its bytes choose, white space made single blanks."""
    data = b" ".join(text.encode("utf-8", "replace").split())
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()  # the eight bytes from each place on
    starts = np.flatnonzero(eights[: len(data) - WINDOW + 1] * SCATTER < np.uint64(2**64 // SPACING))
    return (eights[starts[:, None] + EIGHTH] * FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def passages(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: chosen_windows(text or ""))


def _spread(*key: str | int) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(*(F.lit(k) if isinstance(k, int) else F.col(k) for k in key)), F.lit(1 << 30)) / (1 << 30)


def _place_heavy(heavy: list[tuple[int, float]], shards: int, share: float) -> tuple[dict[int, int], list[float], list[int]]:
    """Heaviest first into the emptiest shard; with the room that is left in each, and the nodes that overfill theirs."""
    room, placed, too_large = [share] * shards, {}, []
    for node, weight in sorted(heavy, key=lambda x: (-x[1], x[0])):
        best = max(range(shards), key=lambda s: (room[s], -s))
        if weight > room[best]:
            too_large.append(node)
        placed[node] = best
        room[best] -= weight
    return placed, room, too_large


def _fill(nodes: DataFrame, order: list[str], room: list[float]) -> DataFrame:
    """``nodes`` with ``shard``: filled in the given order, each up to its room."""
    room = [max(0.0, r) for r in room]
    filled = running_totals(nodes, order, ["weight"])
    total = sum(room) or 1.0
    light = nodes.agg(F.sum("weight")).first()[0] or 0
    bounds = [light * sum(room[: s + 1]) / total for s in range(len(room) - 1)]
    middle = F.col("before_weight") + F.col("weight") / 2
    shard = sum((F.when(middle >= b, 1).otherwise(0) for b in bounds), F.lit(0)).cast("int")
    return filled.select(*nodes.columns, shard.alias("shard"))


def _beside_heavy(light: DataFrame, links: DataFrame, fixed: DataFrame, room: list[float]) -> tuple[DataFrame, list[float]]:
    """``node, shard`` of light nodes that share a passage with a fixed one, as far as its shard has room; and what is left."""
    pulls = links.join(F.broadcast(fixed), "node").groupBy("passage").agg(F.min(F.struct("nodes", "node", "shard")).alias("pull"))
    pulled = links.select("node", "passage").join(pulls, "passage").groupBy("node").agg(F.min("pull").alias("pull"))
    pulled = light.join(pulled, "node").select("node", "weight", "pull.shard").checkpoint()
    wanted = dict(pulled.groupBy("shard").agg(F.sum("weight")).collect())  # one row a shard
    fits = F.lit(False)
    for shard, weight in wanted.items():
        fits = F.when(F.col("shard") == shard, _spread("node") * weight < room[shard]).otherwise(fits)
    taken = pulled.where(fits).checkpoint()
    used = dict(taken.groupBy("shard").agg(F.sum("weight")).collect())
    return taken.select("node", "shard"), [r - used.get(s, 0) for s, r in enumerate(room)]


def propagate(placed: DataFrame, links: DataFrame, room: list[float]) -> DataFrame:
    """``placed`` (``node, weight, shard, fixed``) after moves towards linked nodes (``links``: ``node, passage, nodes``).

    A pair of shards exchanges equal weight, beyond which a shard takes only what fits its room. Fixed nodes attract
    others but stay. Ends when hardly any weight moves, or no longer clearly less than in the best round before.
    """
    shards, least, turn = range(len(room)), float("inf"), 0
    while True:
        at = links.join(placed.select("node", "shard"), "node")
        there = F.array(*(F.count_if(F.col("shard") == s) / F.first("nodes") for s in shards)).alias("there")
        by_passage = at.groupBy("passage").agg(there)
        votes = links.join(by_passage, "passage").groupBy("node").agg(*(F.sum(F.get("there", F.lit(s))).alias(f"in_{s}") for s in shards), F.sum(1 / F.col("nodes")).alias("own"))
        wanted = placed.join(votes, "node", "left")
        # A node's own passages count it where it is; that vote is not its neighbours'.
        others = F.array(*(F.coalesce(F.col(f"in_{s}"), F.lit(0.0)) - F.when(F.col("shard") == s, F.coalesce("own", F.lit(0.0))).otherwise(0.0) for s in shards))
        wanted = wanted.withColumn("others", others)
        better = ~F.col("fixed") & (F.array_max("others") > F.get("others", F.col("shard")) + 1e-9)  # beyond rounding
        target = F.when(better, F.array_position("others", F.array_max("others")) - 1)
        wanted = wanted.select("node", "weight", "shard", "fixed", F.coalesce(target, F.col("shard")).cast("int").alias("target")).checkpoint()
        flows = {(r[0], r[1]): r[2] for r in wanted.where("not fixed").groupBy("shard", "target").agg(F.sum("weight")).collect()}  # shards squared
        spare = {s: max(0.0, room[s] * 1.02 - sum(w for (a, _), w in flows.items() if a == s)) for s in shards}
        allowed, moving = F.lit(0.0), 0.0
        for (a, b), weight in flows.items():
            if a != b:
                quota = min(1.0, (flows.get((b, a), 0) + spare[b] / len(room)) / weight)
                moving += quota * weight
                # Half stay, or linked nodes in two shards would keep changing places.
                allowed = F.when((F.col("shard") == a) & (F.col("target") == b), quota / 2).otherwise(allowed)
        placed = wanted.withColumn("shard", F.when(_spread("node", turn) < allowed, F.col("target")).otherwise(F.col("shard"))).drop("target")
        if moving <= SETTLED * sum(flows.values()) or moving > STILL_FALLING * least:
            return placed
        least, turn = moving, turn + 1


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1). Shards are equal in bytes up to about one document
    (``law`` is ``bytes``). Equal texts share a shard unless no shard has room for all of them; then they are
    dealt out in pieces. ``slot`` numbers a shard's rows from 0 in a shuffled order. ``grown_shard`` is null:
    with another shard, shares change for all. Rows with equal or null ids are rows like any other.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64(text, F.crc32(text))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), key.alias("text_key")).checkpoint()
    groups = sized.groupBy("text_key").agg(F.sum("size").alias("weight"))
    share = (groups.agg(F.sum("weight")).first()[0] or 0) / shards

    def heavy_ones(weights: DataFrame) -> list[tuple[int, float]]:
        return [tuple(r) for r in weights.where(F.col("weight") > HEAVY * share).collect()]

    heavy = heavy_ones(groups)
    too_large = {*_place_heavy(heavy, shards, share)[2]}
    pieces = F.lit(1)
    for group, weight in heavy:
        if group in too_large:
            pieces = F.when(F.col("text_key") == group, int(64 * weight / share) + 1).otherwise(pieces)
    piece = F.pmod(F.xxhash64("doc_id"), pieces)
    rows = sized.withColumn("node", F.when(pieces > 1, F.xxhash64("text_key", piece)).otherwise(F.col("text_key")))
    nodes = rows.groupBy("node").agg(F.sum("size").alias("weight")).checkpoint()
    fixed, room, _ = _place_heavy(heavy_ones(nodes), shards, share)
    fixed = spark.createDataFrame(list(fixed.items()), "node long, shard int")
    light = nodes.join(F.broadcast(fixed), "node", "left_anti")

    found = docs.select(key.alias("node"), F.explode(passages("text")).alias("passage")).distinct().checkpoint()
    shared = found.groupBy("passage").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    links = found.join(shared, "passage").checkpoint()

    # Nodes start beside those with which they share their rarest passage.
    rarest = links.groupBy("node").agg(F.min(F.struct("nodes", "passage")).alias("rarest")).select("node", F.col("rarest.passage").alias("cluster"))
    clustered = light.join(rarest, "node", "left").withColumn("cluster", F.coalesce("cluster", F.xxhash64("node"))).checkpoint()
    beside, free = _beside_heavy(light, links, fixed, room)
    start = _fill(clustered.join(beside, "node", "left_anti"), ["cluster", "node"], free).union(clustered.join(beside, "node"))
    start = start.select("node", "weight", "shard", F.lit(False).alias("fixed"))
    start = start.union(nodes.join(F.broadcast(fixed), "node").select("node", "weight", "shard", F.lit(True)))
    moved = propagate(start, links, room).withColumnRenamed("shard", "label").join(clustered.select("node", "cluster"), "node")
    final = _fill(moved, ["label", "cluster", "node"], room).select("node", "shard").union(fixed)

    slotted = running_totals(rows.join(final, "node"), ["shard", F.xxhash64("doc_id"), "doc_id"], []).checkpoint()
    firsts = slotted.groupBy("shard").agg(F.min("position").alias("first"))
    return slotted.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("position") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
