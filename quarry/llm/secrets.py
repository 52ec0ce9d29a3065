"""Secrets in texts: known shapes, and values in credential contexts that would take long to guess.

A value's guess cost is the cheapest way to spell it as a row of words, dates, repeats, keyboard walks
and single characters, found by dynamic programming. ``password: summer2019`` is cheap, so it is left
alone; a random value has no cheap spelling and is reported even if its shape is unknown. Words are ranked by
how often the documents themselves use them, so ordinary prose about passwords isn't reported in any language.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The kinds with a fixed shape, in the order in which they are reported.
BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Wider contexts, and values with any characters: whatever is hard to guess there is a secret.
CONTEXT = re.compile(
    r"""(?:password|passwd|passwort|passphrase|pwd|secret|token|api[_-]?key|credentials?|bearer|private[_-]?key)["']?\x20*(?:[:=]|\bis\b)\x20*["']?([^\s"',;]{8,})""",
    re.I | re.A,
)
CUES = ("pass", "pwd", "secret", "token", "key", "credential", "bearer")

#: Log10 of the guesses from which a value counts as a secret.
HARD_TO_GUESS = 10.0

#: Words that passwords are often made of, known whatever the documents hold.
WORDS = (
    "password secret admin user login welcome master dragon monkey sunshine princess football baseball shadow summer "
    "winter spring autumn love hello test guest root example changeme default token access letmein company office "
    "january february march april may june july august september october november december the and for you this that"
).split()
WORD_COST = {word: math.log10(2 * (rank + 1)) for rank, word in enumerate(WORDS)}
#: Ranked words have 3 to so many letters; so many of the most frequent are known, which bounds the list to a few MB.
LONGEST_WORD, RANKED_WORDS = 20, 50_000
#: A word is known from so many uses on.
LEAST_USES = 5
#: Walks and repeats are tried at every length up to this one, and whole.
TRIED_LENGTHS = 40
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEXT_KEYS = {a + b for row in KEYBOARD_ROWS for a, b in zip(row, row[1:], strict=False)}
NEXT_KEYS |= {pair[::-1] for pair in NEXT_KEYS} | {a + b for s in ("abcdefghijklmnopqrstuvwxyz", "0123456789") for a, b in zip(s, s[1:], strict=False)}
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12][0-9]|3[01]))?)?|(?:0[1-9]|[12][0-9]|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)[0-9]{2}")
PLAIN = str.maketrans("013457@$!", "oieastasi")


def _brute_force(char: str) -> float:
    return math.log10(10 if char.isdigit() else 26 if char.islower() else 52 if char.isalpha() else 95)


def guess_cost(value: str, words: Mapping[str, float] = WORD_COST) -> float:
    """Log10 of the guesses for ``value`` in its cheapest segmentation; 0 for an empty one."""
    lowered = value.lower()
    plain = lowered.translate(PLAIN)
    best = [0.0] + [math.inf] * len(value)
    walk = repeat = 1  # length of the walk and the repeat that start at i, found backwards
    runs = []
    for i in range(len(value) - 1, -1, -1):
        walk = walk + 1 if lowered[i : i + 2] in NEXT_KEYS else 1
        repeat = repeat + 1 if i + 1 < len(value) and value[i] == value[i + 1] else 1
        runs.append((walk, repeat))
    for i, (walk, repeat) in enumerate(reversed(runs)):
        spans = [(1, _brute_force(value[i]))]
        for n in range(3, min(LONGEST_WORD, len(value) - i) + 1):
            for spelling, extra in ((lowered, 0.0), (plain, 0.5)):
                if (cost := words.get(spelling[i : i + n])) is not None:
                    spans.append((n, cost + extra + 0.5 * (value[i : i + n] != lowered[i : i + n])))
        if m := DATE.match(value, i):
            spans.append((m.end() - i, math.log10(365 * 60 if m.end() - i > 4 else 60)))
        spans += [(n, math.log10(60 * n)) for n in (*range(3, min(walk, TRIED_LENGTHS) + 1), walk) if n >= 3]
        spans += [(n, _brute_force(value[i]) + math.log10(n)) for n in (*range(3, min(repeat, TRIED_LENGTHS) + 1), repeat) if n >= 3]
        for n, cost in spans:
            best[i + n] = min(best[i + n], best[i] + cost)
    return best[-1]


def find(text: str, words: Mapping[str, float] = WORD_COST) -> tuple[list[tuple[int, int, str]], float]:
    """``start, end, kind`` of all secrets by start, then kind as listed, and the greatest guess cost of a context value."""
    spans = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    hardest = 0.0
    lowered = text.lower()
    if any(cue in lowered for cue in CUES):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
        for m in CONTEXT.finditer(text):
            cost = guess_cost(m[1], words)
            hardest = max(hardest, cost)
            if cost >= HARD_TO_GUESS:
                spans.append((m.start(1), m.end(1), "value"))
    rank = {kind: i for i, kind in enumerate((*BASE_KINDS, "value"))}
    return sorted(spans, key=lambda s: (s[0], rank[s[2]])), hardest


def as_text(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def ranked_words(docs: DataFrame) -> dict[str, float]:
    """Log10 of the guesses for each of the most frequent words of all texts, in lower case.

    Values in credential contexts don't count, or a password in many documents would become a word.
    """
    prose = F.regexp_replace(F.lower("text"), f"(?:{'|'.join(CUES)})[^\\s:=]{{0,40}}\\s*(?:[:=]|is\\b)\\s*\\S+", " ")
    found = F.explode(F.regexp_extract_all(prose, F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word")
    counted = docs.select(found).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") >= LEAST_USES) & (F.length("word") <= LONGEST_WORD))
    ranked = counted.orderBy(F.desc("n"), "word").limit(RANKED_WORDS).collect()
    costs = {r["word"]: math.log10(2 * (rank + 1)) for rank, r in enumerate(ranked)}
    return costs | {word: min(cost, costs.get(word, cost)) for word, cost in WORD_COST.items()}


def secrets(text: Column, words: Mapping[str, float] = WORD_COST) -> Column:
    """A struct: ``n_<kind>`` for the base kinds, ``base_sha256``, ``spans`` and ``guess_cost`` (log10, the hardest value).

    Null texts are empty. Spans count code points, ends exclusive; the digest is that of the base kinds' spans.
    ``words`` gives the log10 of the guesses for each known word.
    """
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)

    @F.pandas_udf(f"{counts}, base_sha256 string, spans string, guess_cost double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, hardest = find(text or "", words)
            base = [s for s in found if s[2] in BASE_KINDS]
            kinds = [kind for _, _, kind in base]
            digest = hashlib.sha256(as_text(base).encode()).hexdigest()
            rows.append((*(kinds.count(kind) for kind in BASE_KINDS), digest, as_text(found), hardest))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans", "guess_cost"])

    return scan(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the fields of :func:`secrets` per row of ``docs``."""
    return docs.select("doc_id", secrets(F.col("text"), ranked_words(docs)).alias("found")).select("doc_id", "found.*")
