"""SimHash near-duplicates, found by covering the fingerprint space with the codewords of a perfect code.

The binary Golay code covers all 23-bit words: each lies within 3 bits of exactly one codeword. Three
such blocks cover a 64-bit fingerprint, and a triple of codewords is an anchor. Two fingerprints at
most 2 bits apart have a midpoint within 1 bit of both, so both lie within the covering radius plus 1 of
the midpoint's anchor. Each fingerprint is sent to every anchor that near, about 14 of them, and is
compared only with what else arrives there. No link is missed, and unrelated texts rarely meet.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import ensure_checkpoint_dir

SEED = 42
GOLAY_POLYNOMIAL = 0b110001110101
BLOCK_BITS, CHECK_BITS, RADIUS = 23, 11, 3
MOST_BITS_APART = 2
PAIRWISE_CELL = 512


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit majority over the XXH64 of all word shingles (repeats count); 0 without words.

    Only A-Z are lower-cased and words end at ASCII white space. A text shorter than a shingle is one.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words))
    spans = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist(), strict=True)
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of 23-bit words as polynomials, divided by the code's generator: 0 for codewords."""
    words = words.copy()
    for bit in range(BLOCK_BITS - 1, CHECK_BITS - 1, -1):
        words ^= ((words >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - CHECK_BITS))
    return words


@cache
def _errors() -> np.ndarray:
    """Per remainder, every difference of at most 4 bits to a codeword; the nearest is first and fills up the row."""
    weights = [[sum(1 << b for b in bits) for bits in combinations(range(BLOCK_BITS), k)] for k in range(RADIUS + 2)]
    rows: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    errors = np.array([e for group in weights for e in group], dtype=np.int64)
    for error, remainder in zip(errors.tolist(), _remainder(errors).tolist(), strict=True):
        rows[remainder].append(error)
    width = max(map(len, rows))
    return np.array([row + row[:1] * (width - len(row)) for row in rows], dtype=np.int64)


def anchors(prints: np.ndarray) -> np.ndarray:
    """A row per fingerprint (int64) with the numbers of all anchors within the covering radius plus 1; some repeat."""
    unsigned = prints.astype(np.int64).view(np.uint64)
    near = []
    for block in range(3):
        words = ((unsigned >> np.uint64(BLOCK_BITS * block)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
        codewords = words[:, None] ^ _errors()[_remainder(words)]
        near.append((codewords >> CHECK_BITS) << (12 * block))  # the upper 12 bits tell codewords apart
    home = [n[:, :1] for n in near]
    return np.hstack([near[0] + home[1] + home[2], home[0] + near[1] + home[2], home[0] + home[1] + near[2]])


def link_cell(members: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One anchor's distinct fingerprints, sorted, and the smallest each reaches there by steps of ``most_bits``."""
    members = np.sort(members)
    flips = np.concatenate(([0], np.uint64(1) << np.arange(64, dtype=np.uint64))).astype(np.uint64).view(np.int64)
    if len(members) <= PAIRWISE_CELL:
        one, other = np.nonzero(np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= most_bits)
    elif most_bits < 2:
        words = (members[:, None] ^ flips[: 1 + 64 * most_bits]).ravel()
        found = np.searchsorted(members, words).clip(max=len(members) - 1)
        one, other = np.nonzero(members[found] == words)[0] // (1 + 64 * most_bits), found[members[found] == words]
    else:
        # Fingerprints within 2 bits share a word within 1 bit of both: those that share one are chained.
        words = (members[:, None] ^ flips).ravel()
        order = np.argsort(words, kind="stable")
        same = words[order][1:] == words[order][:-1]
        one, other = order[1:][same] // 65, order[:-1][same] // 65
    label = members.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, one, before[other])
        np.minimum.at(label, other, before[one])
        if (label == before).all():
            return members, label


def fingerprint_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``u, v`` that connect all distinct ``fingerprint`` values at most ``most_bits`` (0 to 2) apart.

    Fingerprints that meet at an anchor are linked to the smallest they reach there, not pair by pair.
    """
    if not 0 <= most_bits <= MOST_BITS_APART:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS_APART}: the anchors are placed for that")

    @F.pandas_udf("array<long>")
    def near_anchors(values: pd.Series) -> pd.Series:
        return pd.Series(list(anchors(values.to_numpy())))

    @F.pandas_udf("array<struct<u:long,v:long>>")
    def links(cells: pd.Series) -> pd.Series:
        out = []
        for cell in cells:
            members, label = link_cell(np.asarray(cell, dtype=np.int64), most_bits)
            out.append([{"u": int(u), "v": int(v)} for u, v in zip(members, label, strict=True) if u != v])
        return pd.Series(out)

    # Called nondeterministic so that the optimiser doesn't run them again to filter out empty arrays.
    near_anchors, links = near_anchors.asNondeterministic(), links.asNondeterministic()
    placed = prints.select("fingerprint").distinct().select("fingerprint", near_anchors("fingerprint").alias("anchors"))
    placed = placed.select("fingerprint", F.explode(F.array_distinct("anchors")).alias("anchor"))
    cells = placed.groupBy("anchor").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return cells.select(links("members").alias("links")).select(F.inline("links")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id, component, text_hash`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``most_bits`` differing
    bits, null if no member has an id; ``component`` is the smallest fingerprint reachable. Null texts and
    texts without words have fingerprint 0 and are linked like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = F.xxhash64("text").alias("text_hash")
    prints = docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint"), hashed).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, most_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left")
    rooted = rooted.withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(smallest, "component").select("fingerprint", "component_id", "component")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "text_hash")


def one_of_each(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest ``doc_id``, nulls last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    groups = near_duplicates(docs, shingle, most_bits).groupBy("component", "doc_id", "text_hash").count().checkpoint()
    keep = groups.groupBy("component").agg(first.alias("keep")).select("keep.*")
    repeated = not groups.where("count > 1").isEmpty()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    kept = docs.join(keep.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), same, "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept  # rows delivered twice
