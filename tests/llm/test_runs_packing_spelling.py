"""Periodic runs, packing and spelling variants against plain loops over small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing, periodic_runs, spelling
from quarry.llm.vocabulary import encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_runs(words) -> list[tuple[int, int, int]]:
    """Every stretch in which words some period apart are equal, from left to right for each period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repetitive_words(r: random.Random) -> list[int]:
    words: list[int] = []
    while r.random() < 0.85:
        base = [r.randrange(r.choice([1, 2, 3, 50])) for _ in range(r.choice([1, 2, 3, 5, 9, 20, 45]))]
        repeated = base * r.choice([1, 1, 2, 3, 4, 7])
        words += repeated[: r.randrange(1, len(repeated) + 1)]
    return words


def test_runs_equal_a_plain_search():
    r = random.Random(3)
    for _ in range(500):
        texts = [repetitive_words(r) for _ in range(r.randrange(1, 6))]
        found = periodic_runs.periodic_runs([np.array(t, dtype=np.int64) for t in texts])
        assert [[tuple(run) for run in runs.tolist()] for runs in found] == [plain_runs(t) for t in texts]


def test_common_extensions_equal_a_plain_comparison():
    r = random.Random(4)
    words = np.array([r.randrange(2) for _ in range(40)] * 6 + [7] * 90 + [r.randrange(3) for _ in range(200)])
    one, other = np.array([(i, j) for i in range(0, len(words), 7) for j in range(len(words)) if i != j]).T
    plain = [next((k for k in range(len(words)) if max(i, j) + k == len(words) or words[i + k] != words[j + k]), 0) for i, j in zip(one, other, strict=True)]
    assert periodic_runs.CommonExtensions(words)(one, other).tolist() == plain


def test_documents_without_runs(spark):
    rows = [(1, "x " + "a b  c\n" * 10 + "d", "kept"), (2, None, None), (3, "", "e"), (3, "", "e"), (None, "w w " * 30, "f"), (5, "q " * 20_000, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.without_runs(docs).withColumn("most", periodic_runs.strongest("runs"))
    got = Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"], tuple(r["most"] or ())) for r in found.collect())
    assert got == Counter(
        {
            (1, ((1, 30, 3),), "x a b c d", (1, 30, 3)): 1,
            (2, (), "", ()): 1,
            (3, (), "", ()): 2,
            (None, ((0, 30, 1),), "w w", (0, 30, 1)): 1,
            (5, ((0, 20_000, 1),), "q", (0, 20_000, 1)): 1,
        }
    )
    assert periodic_runs.without_runs(docs.limit(0)).count() == 0


def test_encoder_equals_the_library():
    r = random.Random(1)
    texts = ["".join(r.choice(" \n\t 　'sltre3aé中.-_<") for _ in range(60)) for _ in range(3000)] + [" \n" * 10, "x<|endoftext|>", " " * 2_000_000]
    with open(VOCABULARY, encoding="utf-8") as file:
        own = encoder(file.read())
    library = Tokenizer.from_file(VOCABULARY)
    assert all(own.ids(t) == library.encode(t, add_special_tokens=False).ids for t in texts)


@pytest.fixture(scope="module")
def mixed_rows():
    """Made-up documents of three sources and none; some repeat, one is long, some have no text."""
    r = random.Random(2)
    texts = [" ".join(r.choice(["river", "stone", "Ärger", "12"]) for _ in range(r.randrange(400))) for _ in range(120)]
    rows = [(i, t, ["a", "a", "a", "b", "c", None][i % 6], "extra") for i, t in enumerate(texts)]
    return [*rows, (3, texts[3], "b", "extra"), (None, "no id", "a", None), (500, None, "c", None), (501, "", "b", None), (502, "long " * 30_000, "a", None)]


def packed_rows(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")
    return packing.pack(docs, VOCABULARY, **options).collect()


def test_packing_keeps_every_token_once(spark, mixed_rows):
    pieces = packed_rows(spark, mixed_rows, sequence=256, end_id=1)
    library = Tokenizer.from_file(VOCABULARY)
    expected = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, *_ in mixed_rows)
    parts = defaultdict(list)
    for p in pieces:
        parts[p["doc_id"], p["doc_tokens"]].append((p["start"], np.frombuffer(p["ids"], dtype="<u4").tolist()))
        assert len(p["ids"]) == 4 * p["length"]
    copies = Counter((i, len(ids)) for i, ids in expected.elements())
    for (doc_id, tokens), found in parts.items():
        by_start = Counter(start for start, ids in found for _ in ids)
        assert sum(by_start.values()) == copies[doc_id, tokens] * tokens
        whole = dict((start + k, x) for start, ids in found for k, x in enumerate(ids))
        assert expected[doc_id, tuple(whole[k] for k in range(tokens))]
    assert parts.keys() == copies.keys()

    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for held in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(held))]
        assert [offset for offset, _ in sorted(held)] == ends[:-1]
    total = sum(n for _, n in copies.elements())
    assert len(sequences) == -(-total // 256)  # all full but the last


@pytest.mark.parametrize("weights", [None, {"a": 5, "b": 2, "c": 1}])
def test_every_sequence_has_the_mixture(spark, weights):
    r = random.Random(6)
    rows = [(i, "stone " * r.randrange(1, 300), "abc"[i % 3], None) for i in range(300)]
    source = {i: s for i, _, s, _ in rows}
    pieces = packed_rows(spark, rows, sequence=512, weights=weights, least_piece=16)
    held = defaultdict(Counter)
    for p in pieces:
        held[p["sequence_id"]][source[p["doc_id"]]] += p["length"]
    tokens = Counter()
    for counts in held.values():
        tokens.update(counts)
    target = weights or tokens
    share = {s: 512 * target[s] / sum(target.values()) for s in "abc"}
    until = min(tokens[s] / share[s] for s in "abc") - 2  # then the first source has run out
    assert until > 20
    assert all(abs(counts[s] - share[s]) <= 3 * 16 for k, counts in held.items() if k < until for s in "abc")


def plain_variants(texts, times):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t))
    counts = {w: n for w, n in counts.items() if n >= 5}
    letters = {*"".join(counts)}

    def edited(w):
        for i in range(len(w) + 1):
            yield w[:i] + w[i + 1 :]
            for a in letters:
                yield from (w[:i] + a + w[i:], w[:i] + a + w[i + 1 :])

    near = {w: {v for v in edited(w) if v in counts and v != w} for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= times * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_equal_a_plain_search(spark):
    r = random.Random(5)

    def word():
        w = r.choice(["abcabc", "banana", "Ananas", "xyzxyzx", "aaaaaa", "étététÉ", "Q" * 39, "q" * 40, "q" * 41, "zq" * 30])
        for _ in range(r.choice([0, 0, 0, 1, 1, 2])):
            i = r.randrange(len(w))
            w = w[:i] + r.choice(["", "a", "b", "é", w[i] * 2]) + w[i + 1 :]
        return w

    texts = [" ".join(word() for _ in range(300)) for _ in range(30)] + [None, "", "..12"]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, texts[0]]], "text string, word string")
    assert {*map(tuple, spelling.spelling_variants(docs, most_times=2).collect())} == plain_variants([*texts, texts[0]], 2)


def test_no_spelling_variants_without_documents(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(docs).collect() == []
