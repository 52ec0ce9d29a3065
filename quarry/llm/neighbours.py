"""Nearest neighbours by inner product, found with multi-index hashing.

Vectors become binary codes: a rotation learned on a sample lines them up with the axes, then signs are
taken. A code is split into bytes, and each byte indexes the codes that have it. Codes within a Hamming
radius r of a query agree with one of its m bytes up to r // m bits, so looking up all values that near in
every byte's index finds all of them. What is found is ranked by the original vectors.

The index is kept in shards, each with its own byte indexes. Every block of queries visits every shard and
brings back its best rows, so neither side is ever held whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

SHARD_ROWS, QUERY_BLOCK_ROWS = 8192, 4096
BITS_SET = np.bitwise_count(np.arange(256, dtype=np.uint8))


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The rotation that moves the vectors closest to the corners of a cube (iterative quantisation).

    Its columns give a multiple of eight bits; vectors of fewer dimensions are lifted by a random projection.
    """
    width = -(-max(64, sample.shape[1]) // 8) * 8
    random = np.random.default_rng(0)
    lift = np.linalg.qr(random.standard_normal((width, width)))[0][: sample.shape[1]]
    lifted, rotation = sample @ lift, np.eye(width)
    for _ in range(rounds):
        left, _, right = np.linalg.svd(lifted.T @ np.where(lifted @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return lift @ rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation > 0, axis=1)


def radius_for(sample: np.ndarray, rotation: np.ndarray, k: int, recall: float) -> int:
    """The Hamming radius that holds ``recall`` of the sample's true nearest neighbours.

    Neighbours are nearer in the whole table than in a sample of it, so there the radius holds more.
    """
    queries = sample[:200]
    codes, scores = encode(sample, rotation), queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    apart = BITS_SET[codes[: len(queries), None] ^ codes[nearest]].sum(axis=2)
    return int(np.quantile(apart, recall, method="higher")) if apart.size else 8 * codes.shape[1]


class ByteIndexes:
    """For each byte of the codes, the rows sorted by it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.array([np.searchsorted(c[r], np.arange(257)) for c, r in zip(codes.T, self.rows.T, strict=True)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        for byte, value in enumerate(code):
            starts, rows = self.starts[byte], self.rows[:, byte]
            for near in np.nonzero(BITS_SET[np.arange(256) ^ value] <= radius // len(code))[0]:
                found[rows[starts[near] : starts[near + 1]]] = True
        rows = np.nonzero(found)[0]
        return rows[BITS_SET[self.codes[rows] ^ code].sum(axis=1) <= radius]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, sample_rows: int = 10_000
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Both hold ``vec_id`` and ``embedding``. Nearness is the inner product in double precision, ties go to
    the smaller id, and a query's own id is left out. Rotation and radius are learned on at most about
    ``sample_rows`` vectors; the index holds all. Vectors that are null, zero, of a rarer length than most,
    or hold a null or non-finite number take no part, nor do rows without an id. If a shard's rows within
    the radius are fewer than ``k``, all its rows are ranked.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    number = F.col("embedding").cast("array<double>")
    sound = ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(number, lambda x: x != 0)
    usable = "vec_id is not null and embedding is not null"
    base = vectors.where(usable).where(sound).select("vec_id", number.alias("embedding"))
    width = base.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], schema)
    same_width, rows = F.size("embedding") == width["width"], width["count"]
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, sample_rows / rows))
    sample = np.array([r[0] for r in base.where(same_width).where(chosen).select("embedding").collect()])
    if not len(sample):
        sample = np.array([base.where(same_width).first()["embedding"]])
    rotation = learn_rotation(sample)
    radius = radius_for(sample, rotation, k, recall)

    shards = -(-rows // SHARD_ROWS)
    asked = queries.where(usable).where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("embedding")).where(same_width)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK_ROWS))

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)).cast("array<long>")))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            shard = shard.sort_values("vec_id", kind="stable")
            ids, rows = shard["vec_id"].to_numpy(), np.stack(shard["embedding"].to_numpy())
            index = ByteIndexes(encode(rows, rotation))
            asked = np.stack(block["embedding"].to_numpy())
            for query_id, query, code in zip(block["vec_id"], asked, encode(asked, rotation), strict=True):
                near = index.within(code, radius)
                near = near if len(near) > k else np.arange(len(ids))
                near = near[ids[near] != query_id]
                scores = (rows[near] * query).sum(axis=1)  # the same sum for equal vectors, so ties stay ties
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["shard", "block"]
    index = dealt(base.where(same_width), "shard", shards, "block", blocks).groupBy(*keys)
    best = index.cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
