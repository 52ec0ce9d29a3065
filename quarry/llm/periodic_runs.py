"""Repeating stretches of words: every maximal run of at least three periods.

A run of period p is a stretch in which words p apart are equal. It covers two neighbouring multiples of p and
the next one, so for every p only the words at its multiples are compared: about n log n comparisons for n
words. Where they agree, the longest common extension to both sides gives the run's ends.

Common extensions come from a difference cover: six remainders modulo 31 among which every difference occurs.
Only suffixes at covered positions are sorted. Two positions reach covered ones after fewer than 31 steps at the
same time; those words are compared directly, and the rest is the smallest common prefix between the two in the
sorted order, looked up in a sparse table of minima.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
#: For two positions' remainders, the steps until both are covered.
STEPS = np.array([[min(k for k in range(MODULUS) if {(i + k) % MODULUS, (j + k) % MODULUS} <= {*COVER.tolist()}) for j in range(MODULUS)] for i in range(MODULUS)])
PERIODS, LEAST_WORDS = 3, 24
CHUNK_WORDS, CHUNK_QUERIES = 1_000_000, 50_000


class CommonExtensions:
    """How far the words from two positions on agree, for many pairs of positions at once."""

    def __init__(self, words: np.ndarray):
        # Numbers that occur once follow the text, so nothing agrees beyond its end.
        self.text = np.concatenate((words, -1 - np.arange(3 * MODULUS))).astype(np.int32)
        blocks = np.lib.stride_tricks.sliding_window_view(self.text, MODULUS)
        self.blocks = blocks
        covered = (np.arange(0, len(words) + MODULUS, MODULUS)[:, None] + COVER).ravel()
        covered = covered[covered < len(blocks)]
        # Ranks of the covered suffixes by their first block, then by twice as much each time.
        as_bytes = np.ascontiguousarray(blocks[covered]).view(f"V{4 * MODULUS}").ravel()
        ranks = [np.unique(as_bytes, return_inverse=True)[1]]
        while (step := len(COVER) << (len(ranks) - 1)) and ranks[-1].max() + 1 < len(covered):
            after = np.full(len(covered), -1)
            after[:-step] = ranks[-1][step:]
            ranks.append(np.unique(ranks[-1] * (len(covered) + 1) + after + 1, return_inverse=True)[1])
        order = np.argsort(ranks[-1])
        self.rank = ranks[-1]
        self.minima = [self._neighbours_agree(ranks, covered, order[:-1].copy(), order[1:].copy())]
        while (width := 1 << len(self.minima)) < len(order):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[: -width // 2], last[width // 2 :]))

    def _neighbours_agree(self, ranks: list[np.ndarray], covered: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal words at the start of suffixes that follow each other in order."""
        agree = np.zeros(len(one), dtype=np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][one] == ranks[level][other]
            one, other = one + same * (len(COVER) << level), other + same * (len(COVER) << level)
            agree += same * (MODULUS << level)
        return agree + (self.blocks[covered[one]] != self.blocks[covered[other]]).argmax(axis=1)

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal words from ``one`` and ``other`` on (different positions, up to the text's length)."""
        parts = range(0, len(one), CHUNK_QUERIES)
        return np.concatenate([self._agree(one[i : i + CHUNK_QUERIES], other[i : i + CHUNK_QUERIES]) for i in parts])

    def _agree(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        steps = STEPS[one % MODULUS, other % MODULUS]
        differ = self.blocks[one] != self.blocks[other]
        agree = np.where(differ.any(axis=1), differ.argmax(axis=1), MODULUS)
        on = np.nonzero(agree >= steps)[0]
        low, high = (self.rank[p // MODULUS * len(COVER) + np.searchsorted(COVER, p % MODULUS)] for p in (one[on] + steps[on], other[on] + steps[on]))
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            smallest = np.minimum(self.minima[k][low[here]], self.minima[k][high[here] - (1 << k)])
            agree[on[here]] = steps[on[here]] + smallest
        return agree


def runs_through(words: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of the runs that pass through positions ``at`` with those periods, by start."""
    n = len(words)
    end = at + period + CommonExtensions(words)(at, at + period)
    start = at - CommonExtensions(words[::-1])(n - at, n - at - period)
    long = end - start >= np.maximum(LEAST_WORDS, PERIODS * period)
    found = np.stack((start, end - start, period), axis=1)[long]
    found = found[np.lexsort(found.T[::-1])]
    first = np.ones(len(found), dtype=bool)  # a run is found again with multiples of its period
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[first]


def periodic_runs(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The runs of each text (numbers for words), as rows ``start, length, period`` by start."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    together = np.concatenate([np.empty(0, dtype=np.int64), *(texts[i] for i in order)])
    hits, periods = [], []
    for period in range(1, (lengths.max(initial=0) // PERIODS) + 1):
        # The longest texts come first: only they can hold this period.
        reach = starts[np.searchsorted(-lengths, -max(LEAST_WORDS, PERIODS * period), side="right")]
        every = together[:reach:period]
        same = every[1:] == every[:-1]
        at = np.flatnonzero(same[1:] & same[:-1]) * period
        for step in range(1, min(period, 8)):
            if not len(at):
                break
            at = at[together[at + step] == together[at + period + step]]
        hits.append(at)
        periods.append(np.full(len(at), period))
    at, period = (np.concatenate([np.empty(0, dtype=np.int64), *x]) for x in (hits, periods))
    text = np.searchsorted(starts, at, side="right") - 1
    inside = at + 2 * period < starts[text + 1]
    at, period, text = at[inside], period[inside], text[inside]
    by_text = np.argsort(text, kind="stable")
    bounds = np.searchsorted(text[by_text], np.arange(len(texts) + 1))
    found = [np.empty((0, 3), dtype=np.int64)] * len(texts)
    for k in np.unique(text):
        own = by_text[bounds[k] : bounds[k + 1]]
        found[order[k]] = runs_through(texts[order[k]], at[own] - starts[k], period[own])
    return iter(found)


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words).decode()
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]).decode()


def _chunks(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """Texts as words, in lists of about ``CHUNK_WORDS`` words."""
    chunk, held = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "replace").split())
        held += len(chunk[-1])
        if held >= CHUNK_WORDS:
            yield chunk
            chunk, held = [], 0
    yield chunk


def without_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (``start, length, period`` in words, by start) and ``collapsed``, its text without them.

    Words end at ASCII white space. A run is a stretch of at least three periods and 24 words that no neighbouring
    word prolongs; in ``collapsed`` only its first period stays, and single spaces join the words. Null texts and
    texts without words have no runs and an empty ``collapsed``. All rows and other columns stay as they are; columns
    of these two names are replaced.
    """

    @F.pandas_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for chunk in _chunks(texts):
            numbers: dict[bytes, int] = {}
            numbered = [np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64) for words in chunk]
            for words, found in zip(chunk, periodic_runs(numbered), strict=True):
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                collapsed.append(collapse(words, found))
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    scanned = docs.withColumn("_scan", scan.asNondeterministic()(F.col(text)))
    return scanned.withColumns({"runs": F.col("_scan.runs"), "collapsed": F.col("_scan.collapsed")}).drop("_scan")


def strongest(runs: Column) -> Column:
    """Of runs in order, the one with the most periods, as a struct; the first of equals, null without runs."""
    def stronger(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)
