"""Token counts without encoding most of the text.

A byte-level BPE splits a text into pieces by a fixed pattern and merges each piece by itself. Encoding
every vocabulary entry alone shows which of them come out as one token. Pieces found among those count
as one; the others are merged once per distinct piece.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.vocabulary import Encoder, encoder

#: How byte-level BPE vocabularies of this kind split a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MOST_KNOWN_PIECES, LONGEST_KNOWN_PIECE = 200_000, 100


class TokenCounter:
    """Counts as the encoder gives them, special strings inside a text included."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        # Special strings are cut out of a text before anything else, the leftmost and longest first.
        special = sorted(encoder.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        texts = (token.decode("utf-8", "ignore") for token in encoder.tokens)
        self.single = {t: 1 for t in texts if t and len(encoder.ids(t)) == 1}
        self.recent: dict[str, int] = dict(self.single)
        self.older: dict[str, int] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Make sure that ``recent`` has all ``pieces``; those not met for long are forgotten."""
        if len(self.recent) > len(self.single) + MOST_KNOWN_PIECES:
            self.recent, self.older = dict(self.single), self.recent
        for piece in pieces.difference(self.recent):
            self.recent[piece] = self.older.get(piece) or len(self.encoder.ids(piece))

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; 0 for null and empty ones."""
        out = []
        for text in texts:
            parts = self.special.split(text or "") if self.special else [text or ""]
            total = len(parts) - 1
            for part in parts:
                pieces = PIECE.findall(part)
                distinct = set(pieces)
                self._learn(distinct)
                total += sum(map(self.recent.__getitem__, pieces))
                for piece in distinct.difference(self.single):
                    if len(piece) > LONGEST_KNOWN_PIECE:
                        del self.recent[piece]
            out.append(total)
        return out


@cache
def counter(vocabulary: str) -> TokenCounter:
    """One counter for each Python worker and vocabulary."""
    return TokenCounter(encoder(vocabulary))


def with_token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` per row of ``docs``, by a tokenizers JSON file.

    The driver reads the file and sends it to the executors once. Null texts are empty. Special strings
    inside a text count as their token, as the library does by default.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(counter(vocabulary.value).count(texts), dtype="int64")

    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
