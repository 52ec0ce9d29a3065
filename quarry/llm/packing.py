"""Packing documents into training sequences that all have the same mixture of sources.

Each source is a queue of its documents' tokens. A deficit round-robin serves the queues: every round adds a source's
share of a sequence to its credit, and once the credit is worth a piece, that many tokens leave the queue; the rest
stays as credit for the next round. So each token's turn follows from its place in the queue alone, and the rounds
need no loop: places come from running totals, turns from arithmetic, and sorting by turn gives one long row of
tokens, which is cut into sequences. Credit thus carries over between sequences and between partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordering import if_small, running_totals
from quarry.llm.vocabulary import encoder
from quarry.session import fresh_dir

ID_BYTES = 4


def token_table(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """``row, doc_id, source, tokens, ids`` per row of ``docs``, written once to the shared folder.

    ``ids`` are little-endian 32-bit numbers, ``end_id`` the last of them; null texts are empty.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        encode = encoder(vocabulary.value).ids
        return pd.Series([np.array(encode(t or ""), dtype="<u4").tobytes() + end for t in texts], dtype=object)

    path = fresh_dir(spark, "tokens")
    encoded = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string").alias("source"), ids("text").alias("ids"))
    encoded.write.parquet(path, compression="zstd")
    return spark.read.parquet(path).withColumn("tokens", (F.octet_length("ids") / ID_BYTES).cast("long"))


def _turns(tokens: DataFrame, sequence: int, weights: Mapping[str, float] | None, least_piece: int) -> DataFrame:
    """``row, start, length`` of the pieces in which the queues are served, and ``turn, queue, place`` to sort them by."""
    shuffled = tokens.select("row", "tokens", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"), F.xxhash64("doc_id", "row").alias("_shuffled"))
    placed = running_totals(shuffled, ["source", "_shuffled", "row"], ["tokens"])
    queues = placed.groupBy("source").agg(F.min("before_tokens").alias("_first"), F.sum("tokens").alias("_weight")).checkpoint()
    if weights is not None:
        known = F.create_map(*(F.lit(x) for name, weight in weights.items() for x in (f"={name}", float(weight))))
        queues = queues.withColumn("_weight", F.coalesce(F.get(F.map_values(F.map_filter(known, lambda k, _: k == F.col("source"))), F.lit(0)), F.lit(0.0)))
    total = queues.agg(F.sum("_weight")).first()[0] or 1
    share = F.col("_weight") * float(sequence) / float(total)
    queues = queues.select("source", "_first", share.alias("_share"), F.greatest(share, F.lit(float(least_piece))).alias("_piece"))
    queued = placed.join(if_small(queues), "source")
    queued = queued.withColumn("_from", F.col("before_tokens") - F.col("_first")).withColumn("_to", F.col("_from") + F.col("tokens"))
    # One more piece on either side, so that rounding can't lose a token.
    first = F.greatest(F.floor(F.col("_from") / F.col("_piece")) - 1, F.lit(0))
    served = queued.withColumn("_i", F.explode(F.sequence(first, F.floor(F.col("_to") / F.col("_piece")) + 1)))
    low = F.greatest("_from", F.floor(F.col("_i") * F.col("_piece")))
    high = F.least("_to", F.floor((F.col("_i") + 1) * F.col("_piece")))
    turn = F.when(F.col("_share") > 0, (F.col("_i") + 1) * F.col("_piece") / F.col("_share")).otherwise(float("inf"))
    pieces = served.select("row", "_from", low.alias("place"), high.alias("_high"), turn.alias("turn"), F.col("_first").alias("queue")).where("place < _high")
    return pieces.select("row", (F.col("place") - F.col("_from")).alias("start"), (F.col("_high") - F.col("place")).alias("length"), "turn", "queue", "place")


def pack(
    docs: DataFrame,
    vocabulary_file: str,
    sequence: int = 2048,
    end_id: int = 1,
    weights: Mapping[str, float] | None = None,
    least_piece: int = 64,
) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: which tokens of a document lie where.

    ``docs`` holds ``doc_id, text, source``. All tokens of all rows are packed once, each document's followed by
    ``end_id``; every sequence but the last is full. Sources are mixed in proportion to their tokens, or to
    ``weights`` (a source without one comes last) until one of them runs out; a sequence's mixture is right to within
    about ``least_piece`` tokens a source. Null texts are empty, a null source is one of its own, repeated
    rows and null ids are packed like any other.
    """
    tokens = token_table(docs, vocabulary_file, end_id)
    row = running_totals(_turns(tokens, sequence, weights, least_piece), ["turn", "queue", "place"], ["length"])
    first, last = F.col("before_length"), F.col("before_length") + F.col("length")
    cut = row.withColumn("sequence_id", F.explode(F.sequence(F.floor(first / sequence), F.floor((last - 1) / sequence))))
    low, high = F.greatest(first, F.col("sequence_id") * sequence), F.least(last, (F.col("sequence_id") + 1) * sequence)
    place = F.struct((F.col("start") + low - first).alias("start"), (high - low).alias("length"), "sequence_id", (low - F.col("sequence_id") * sequence).alias("offset"))
    places = cut.groupBy("row").agg(F.collect_list(place).alias("places"))

    def with_ids(piece):
        ids = F.substring("ids", (piece["start"] * ID_BYTES + 1).cast("int"), (piece["length"] * ID_BYTES).cast("int"))
        return F.struct(piece["start"].alias("start"), piece["length"].alias("length"), ids.alias("ids"), piece["sequence_id"].alias("sequence_id"), piece["offset"].alias("offset"))

    packed = tokens.join(places, "row").select("doc_id", "tokens", F.inline(F.transform("places", with_ids)))
    return packed.select("doc_id", "start", "length", "ids", F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")
