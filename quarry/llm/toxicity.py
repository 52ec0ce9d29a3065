"""Toxicity scores from insulting terms, misspelled ones included, and the words around them.

The lexicon is learned from labelled documents: words and word beginnings that toxic documents use and
others don't. A Levenshtein automaton intersected with the lexicon's trie reads each word once and tells
the term it spells, with how many typing errors. Terms that are quoted or reported weigh less than those
aimed at someone. A logistic model turns the weighted hits into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

WORD = re.compile(r"\w+")
STEM_LENGTHS = range(3, 9)
#: Words on either side of a term that tell how it is meant.
CONTEXT_WORDS = 4
REPORTING = frozenset("said says called calls word words term terms quote quoted wrote writes insult slur meaning means".split())
AIMED = frozenset("you your youre u ur he she they these those such".split())
QUOTED = tuple("\"'“”„«»‘’")
MOST_KNOWN_WORDS = 500_000
#: Share of a spelling's documents that must be toxic.
PRECISION = 0.8
#: A stem stands for words that are known if so many of them make up this share of its hits.
FEW_WORDS, NEARLY_ALL = 5, 0.9
#: With more harmless words than these around it, a stem's word is only looked for as it stands: others will follow.
MOST_LOOKALIKES = 3


@dataclass
class Lexicon:
    """Terms (whole words) and stems (word beginnings), with words known to be harmless though similar.

    ``match`` walks the Levenshtein automaton of all terms at once: a state holds the trie nodes reached,
    each with its least number of typing errors. States are built when first needed and kept.
    """

    terms: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self.budget: dict[str, int] = {}  # errors that some term below a trie node allows
        for term in self.terms | self.stems:
            errors = self.allowed_errors(term) if term in self.terms else 0
            for i in range(len(term) + 1):
                self.budget[term[:i]] = max(errors, self.budget.get(term[:i], 0))
        self.children: dict[str, list[str]] = {}
        for node in sorted(self.budget):
            if node:
                self.children.setdefault(node[:-1], []).append(node)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._with_omissions({"": 0})

    @staticmethod
    def allowed_errors(term: str) -> int:
        return (len(term) >= 5) + (len(term) >= 9)

    def _with_omissions(self, reached: dict[str, int]) -> frozenset[tuple[str, int]]:
        """Adds the nodes reached by leaving out letters of a term."""
        todo = sorted(reached, key=len)
        for node in todo:
            for child in self.children.get(node, ()):
                errors = reached[node] + 1
                if errors <= self.budget[child] and errors < reached.get(child, 9):
                    reached[child] = errors
                    todo.append(child)
        return frozenset(reached.items())

    def _step(self, state: frozenset[tuple[str, int]], char: str) -> frozenset[tuple[str, int]]:
        """The state after one more letter: it fits, replaces another, or is one too many."""
        reached: dict[str, int] = {}
        for node, errors in state:
            moves = [(child, errors + (child[-1] != char)) for child in self.children.get(node, ())]
            for target, cost in [*moves, (node, errors + 1)]:
                if cost <= self.budget[target] and cost < reached.get(target, 9):
                    reached[target] = cost
        return self._with_omissions(reached)

    def match(self, word: str) -> int | None:
        """Typing errors between a lower-case word and the nearest term, None if none is near; stems must fit exactly."""
        state = self.start
        for i, char in enumerate(word, 1):
            key = (state, char)
            if (following := self.steps.get(key)) is None:
                following = self.steps[key] = self._step(state, char)
            state = following
            if word[:i] in self.stems:
                return 0
            if not state:
                return None
        errors = min((e for node, e in state if node in self.terms and e <= self.allowed_errors(node)), default=None)
        return None if errors and word in self.harmless else errors


@dataclass
class Model:
    """A lexicon and the logistic weights of (1, weighted hits, length of the text)."""

    lexicon: Lexicon
    weights: tuple[float, float, float]

    def __post_init__(self) -> None:
        self.hits: dict[str, int] = {}
        self.misses: set[str] = set()

    def __getstate__(self) -> dict:
        parts = self.lexicon
        return {"lexicon": (parts.terms, parts.stems, parts.harmless), "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__init__(Lexicon(*state["lexicon"]), state["weights"])

    def known_hits(self, words: list[str]) -> set[str]:
        """The distinct words that spell a term. Results are kept for the words seen last."""
        distinct = set(words)
        for word in distinct - self.misses - self.hits.keys():
            if (errors := self.lexicon.match(word)) is None:
                self.misses.add(word)
            else:
                self.hits[word] = errors
        found = distinct & self.hits.keys()
        if len(self.misses) > MOST_KNOWN_WORDS:
            self.misses.clear()
        return found

    def features(self, text: str) -> tuple[float, float, float]:
        """1, the log of the terms weighted by spelling and context, and the log of the number of words."""
        lowered = text.lower()
        words = WORD.findall(lowered)
        found = self.known_hits(words)
        total = 0.0
        if found:
            ends = [m.span() for m in WORD.finditer(lowered)]
            for i, word in enumerate(words):
                if word in found:
                    around = words[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]
                    start, end = ends[i]
                    quoted = lowered[start - 1 : start] in QUOTED and lowered[end : end + 1] in QUOTED
                    weight = 1.0 if self.hits[word] == 0 else 0.6
                    if quoted or REPORTING.intersection(around):
                        weight *= 0.3
                    elif AIMED.intersection(around):
                        weight *= 1.2
                    total += weight
        return 1.0, math.log1p(total), math.log1p(len(words)) / 10

    def score(self, text: str | None) -> float:
        z = sum(w * x for w, x in zip(self.weights, self.features(text or ""), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _spellings(text: Column) -> Column:
    """A document's distinct words, each ended by a blank, and their beginnings."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"))
    beginnings = F.transform(words, lambda w: F.transform(F.sequence(F.lit(STEM_LENGTHS[0]), F.lit(STEM_LENGTHS[-1])), lambda n: F.substring(w, F.lit(1), n)))
    ended = F.transform(F.filter(words, lambda w: F.length(w) >= STEM_LENGTHS[0]), lambda w: F.concat(w, F.lit(" ")))
    long_enough = F.filter(F.flatten(beginnings), lambda b: F.length(b) >= STEM_LENGTHS[0])
    return F.array_distinct(F.concat(ended, long_enough))


def learn_terms(sample: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Terms and stems that tell the toxic documents of ``sample`` (``text``, ``toxic``) from the others.

    A spelling is taken if chance can't explain how many toxic documents use it, given how many spellings
    were tried. Among nested ones the longest is taken that still covers (nearly) as many documents. If a stem
    stands for a few words, these are terms as well, so that their misspellings are found.
    """
    labelled = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not labelled[1] or labelled[1] == labelled[0]:
        return frozenset(), frozenset()
    share = labelled[1] / labelled[0]
    counts = sample.select("toxic", F.explode(_spellings(F.col("text"))).alias("spelling")).groupBy("spelling")
    counts = counts.agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("others"))
    useful = counts.where(f"hits >= 3 and hits >= {PRECISION} * (hits + others)").checkpoint()
    needed = math.log(10 * max(10, useful.count()))
    precision = F.col("hits") / (F.col("hits") + F.col("others"))
    surprise = F.col("hits") * F.log(precision / share)
    rows = useful.where(surprise >= needed).orderBy(F.desc("hits"), "spelling").collect()  # no more than the bounded sample holds
    hits = {r["spelling"]: r["hits"] for r in rows}
    extended: dict[str, list[str]] = {}
    for spelling in hits:
        extended.setdefault(spelling[:-1], []).append(spelling)
    chosen: set[str] = set()
    for spelling in sorted(hits, key=len):
        if not any(spelling[:n] in hits for n in range(1, len(spelling))):
            while longer := [s for s in extended.get(spelling, ()) if hits[s] >= 0.95 * hits[spelling]]:
                spelling = max(longer, key=hits.__getitem__)
            chosen.add(spelling)
    stems = frozenset(s for s in chosen if not s.endswith(" "))
    words: dict[str, list[tuple[int, str]]] = {}
    for r in useful.where(F.endswith("spelling", F.lit(" "))).orderBy(F.desc("hits"), "spelling").collect():
        for stem in {r["spelling"][:n] for n in STEM_LENGTHS} & stems:
            words.setdefault(stem, []).append((r["hits"], r["spelling"]))
    for stem, found in words.items():
        if sum(n for n, _ in found[:FEW_WORDS]) >= NEARLY_ALL * hits[stem]:
            chosen.update(word for _, word in found[:FEW_WORDS])
    return frozenset(s.strip() for s in chosen if s.endswith(" ")), stems


def without_crowded(terms: frozenset[str], stems: frozenset[str], harmless: frozenset[str]) -> frozenset[str]:
    """``terms`` without those that a stem finds anyway and that many harmless words look like."""

    def crowded(term: str) -> bool:
        alone = Lexicon(frozenset([term]))
        return sum(alone.match(word) is not None for word in harmless) > MOST_LOOKALIKES

    return frozenset(t for t in terms if not (any(t[:n] in stems for n in STEM_LENGTHS) and crowded(t)))


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> Model:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1; others are ignored), using about ``most_rows`` of them.

    The sample is chosen by the hash of the id. Without labels of both kinds every text scores 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, most_rows / max(1, usable.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    texts = docs.where(chosen).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(usable.where(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")).checkpoint()
    terms, stems = learn_terms(sample)
    if not terms and not stems:
        return Model(Lexicon(), (-30.0, 0.0, 0.0))

    # Words of harmless documents that merely look like a term.
    trial = Model(Lexicon(terms, stems), (0.0, 0.0, 0.0))

    @F.pandas_udf("array<string>")
    def lookalikes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w for w in trial.known_hits(WORD.findall(t.lower())) if trial.hits[w]])

    similar = sample.where("toxic = 0").select(F.explode(lookalikes("text")).alias("word")).distinct().collect()
    harmless = frozenset(r["word"] for r in similar)
    model = Model(Lexicon(without_crowded(terms, stems, harmless), stems, harmless), (0.0, 0.0, 0.0))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(model.features(t)))

    rows = sample.select("toxic", features("text").alias("x")).collect()
    return Model(model.lexicon, logistic_weights(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])))


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, ...]:
    """Ridge logistic regression by Newton steps until they vanish; the penalty makes the optimum unique."""
    weights = np.zeros(x.shape[1])
    while True:
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        gradient = x.T @ (p - y) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), gradient)
        weights -= step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-6:
            return tuple(map(float, weights))


def toxicity(text: Column, model: Model) -> Column:
    """Probability that a text is toxic, from the text alone; null and empty texts get that of no terms."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
