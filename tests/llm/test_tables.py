"""Operators over whole tables: against brute force, and on rows with nulls, repeats, ties and extra columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import decontamination, html_text, jobs, mixing, neighbours, sharding, simhash
from quarry.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, node string"
# Made-up documents: nulls, empty and repeated texts, repeated rows, a very long text, columns with clashing names.
ODD = [(1, None, None, None, None, "x", None), (2, "", "en", "a", 0, None, "y"), (None, "no id here at all", "en", None, 1, None, None)]
ODD += [(3, "same words in both of these", "en", "a", 9, None, None), (4, "same words in both of these", "en", "b", 9, None, None)]
ODD += [(5, "delivered twice as it stands", "en", "b", 9, None, None)] * 2 + [(6, "long " * 60_000, "en", "c", 9, None, None)]


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", [s for s in corpus_pipeline.STAGES if s[0] != "sharding"], ids=lambda s: s[0])
def test_stages_keep_the_columns(spark, tiny, rows, stage):
    docs = spark.createDataFrame(rows, DOCS)
    out = stage[1](spark, docs, tiny)
    assert out.columns == docs.columns
    kept = Counter(r["doc_id"] for r in out.collect())
    if rows and stage[0] == "near_duplicates":
        assert kept == {1: 1, None: 1, 3: 1, 5: 1, 6: 1}  # 2 has no words either
    elif rows and stage[0] != "mixing":
        assert sum(kept.values()) == len(rows)


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_shards_of_odd_rows(spark, rows):
    out = sharding.shard_documents(spark.createDataFrame(rows, DOCS), shards=3).collect()
    assert len(out) == len(rows)


def test_shards_are_even_and_keep_equal_texts(spark, sf001):
    rows = jobs.document_shards(spark, sf001).collect()
    load, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"], r["size"]].add(r["shard"])
    assert sorted(load) == list(range(8)) and max(load.values()) < 1.05 * min(load.values()), load
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_mix_meets_its_targets(spark, sf001):
    rows = jobs.source_mix(spark, sf001).collect()
    taken, target, largest = Counter(), {}, Counter()
    sources = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in rows:
        source = sources[r["doc_id"]]
        taken[source] += r["taken"]
        target[source], largest[source] = r["target"], max(largest[source], r["size"])
        assert r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 1.5 * largest[s] for s in target)


def test_targets_share_what_is_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert got == pytest.approx({"a": 30, "b": 300, None: 670})


def test_components_equal_brute_force(spark, sf001):
    rows = jobs.near_duplicate_documents(spark, sf001).collect()
    ids, prints = [r["doc_id"] for r in rows], np.array([int(r["fingerprint"], 16) for r in rows], dtype=np.uint64)
    label = np.array(ids)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    while (lower := np.where(near, label, label.max()).min(axis=1)).tolist() != label.tolist():
        label = lower
    assert [r["component_id"] for r in rows] == label.tolist()


@pytest.mark.parametrize("size", [40, 900])
@pytest.mark.parametrize("most_bits", [0, 1, 2])
def test_every_link_is_found_in_a_crowd(spark, size, most_bits):
    random = np.random.default_rng(size)
    prints = {int(p) for p in random.integers(-(2**63), 2**63 - 1, 3)}
    while len(prints) < size:
        prints.add(int(np.int64(random.choice(list(prints))) ^ np.array([1 << int(random.integers(0, 64))], np.uint64).view(np.int64)[0]))
    members = np.sort(np.array(list(prints)))
    label = members.copy()
    near = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= most_bits
    while (lower := np.where(near, label, label.max()).min(axis=1)).tolist() != label.tolist():
        label = lower
    assert simhash.link_cell(members, most_bits)[1].tolist() == label.tolist()


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101)], "u long, v long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}


def test_neighbours_recall(spark, sf001):
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    ids, rows = np.array(list(vectors)), np.array(list(vectors.values()), dtype=float)
    found = defaultdict(set)
    for r in jobs.vector_neighbours(spark, sf001).collect():
        found[r["query_id"]].add(r["vec_id"])
        assert r["score"] == pytest.approx(float(np.dot(vectors[r["query_id"]], vectors[r["vec_id"]])), abs=1e-6)
    hits = 0
    for query, got in found.items():
        order = [i for i in ids[np.argsort(-(rows @ np.array(vectors[query], dtype=float)))] if i != query][:20]
        hits += len(got & set(order))
    assert hits / (20 * len(found)) >= 0.9


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0"), k=20).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_other_values_in_a_question_are_caught(spark):
    # Made-up benchmark item, its re-parameterised copy, and a text that fills the slots at random.
    item = "If a train leaves Boston at 30 km per hour and 30 km later meets Anna, how long does Anna wait in Boston?"
    copy = "x y. If a train leaves Paris at 45 km per hour and 45 km later meets Bob, how long does Bob wait in Paris? Yes"
    other = "If a train leaves Paris at 45 km per hour and 12 km later meets Tim, how long does Bob wait in Rome?"
    rows = [(1, copy), (2, other), (3, item), (None, None), (5, ""), (6, f"LOUD {item.upper()} LOUD"), (7, item.lower())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    got = {r["doc_id"]: r["changed"] for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert got == {1: True, 3: False, 6: False, 7: False}


@pytest.mark.parametrize(
    "copy",
    [
        "Anna has 7 apples. Anna buys 4 more. How many apples does Anna have in Rome?",
        "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have in New York?",
        "Mary Ann Lee has 7 apples. Mary Ann Lee buys 4 more. How many apples does Mary Ann Lee have in Rio?",
    ],
)
def test_names_at_sentence_starts_and_of_several_words(spark, copy):
    # Made-up benchmark item and copies with other names.
    item = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have in Paris?"
    docs = spark.createDataFrame([(1, f"Exercise\n{copy} Good luck"), (2, f"Exercise\n{item}"), (3, f"they asked: {item[0].lower()}{item[1:]}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r["doc_id"]: (r["coverage"], r["changed"]) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert got == {1: (1.0, True), 2: (1.0, False), 3: (1.0, False)}


def test_site_template_is_cut_and_the_article_is_not(spark):
    # Made-up site: a notice in a plain element on every page, one article without markup, one with a stock phrase.
    page = "<title>t</title><div>Welcome to our site</div>{}<footer>f</footer>"
    rows = [(i, "http://a.example/x", page.format(f"<div><p>Story {i} tells&nbsp;&amp; ends<br>here<p>part {i} is long</div>")) for i in range(8)]
    rows += [(9, "http://a.example/y", page.format("<article><h1>Head</h1><p>Welcome to our site</article>")), (10, None, None), (11, "", "")]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 tells & ends here part 3 is long"
    assert got[9] == "Head Welcome to our site"
    assert got[10] == got[11] == ""


def test_article_marks_are_hints(spark):
    # Made-up sites: a box in every <main>, stories beside cards marked as articles, and one story with a list on many pages.
    boxed = "<main><h1>Head</h1><div><ul><li>Call us<li>Write to us</ul></div><p>Story {0} is told at some length here</p><p>Stock phrase</p></main>"
    cards = "<div><p>Story {0} is told at some length here</p><p>It ends {0}.</p></div><article>Card {0}</article><div><a href=x>More {0}</a></div>"
    copied = "<main><div><p>The same story on all the pages</p><ul><li>First<li>Second</ul></div><p>{0}</p></main>"
    sites = {"a": boxed, "b": cards, "c": copied}
    rows = [(f"{site}{i}", f"http://{site}.example/{i}", page.format(i)) for site, page in sites.items() for i in range(8)]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert got["a3"] == "Head Story 3 is told at some length here Stock phrase"
    assert got["b3"] == "Story 3 is told at some length here It ends 3. Card 3"
    assert got["c3"] == "The same story on all the pages First Second 3"


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_a_box_on_few_of_a_large_sites_pages_is_cut(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(html_text, "BROADCAST_ROWS", broadcast_rows)
    # Made-up site of 600 pages: an advert in a plain element is on 100 of them, a remark on 10.
    box, remark = "<div>Buy our lamps</div>", "<div>Seen by the sea</div>"
    pages = [f"<div><p>Story {i} is told at some length here</p><p>It ends {i}.</p></div>{box if i < 100 else remark if i < 110 else ''}" for i in range(600)]
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[5] == "Story 5 is told at some length here It ends 5."
    assert got[105] == "Story 105 is told at some length here It ends 105. Seen by the sea"


def words(r, n):
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randrange(3, 9))) for _ in range(n))


def test_linked_texts_share_a_shard(spark):
    """Pairs share a passage across line breaks, half of the rows a notice, and near copies follow a heavy group."""
    r = random.Random(8)
    notice, rows, pairs = words(r, 60), [], []
    for i in range(300):
        passage = words(r, 60)
        for side in (0, 1):
            shared = passage.replace(" ", "\n") if side else passage
            rows.append((2 * i + side, f"{words(r, 40)} {shared} {words(r, 40)} {notice if r.random() < 0.5 else ''}"))
        pairs.append((2 * i, 2 * i + 1))
    hot = words(r, 150)
    rows += [(1000 + i, hot) for i in range(60)] + [(2000 + i, f"{hot} {words(r, 3)}") for i in range(20)]
    out = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    home, load = {x["doc_id"]: x["shard"] for x in out}, Counter()
    for x in out:
        load[x["shard"]] += x["size"]
    assert max(load.values()) - min(load.values()) < 6000
    assert sum(home[a] == home[b] for a, b in pairs) > 0.95 * len(pairs)
    assert len({home[1000 + i] for i in range(60)}) == 1
    assert sum(home[2000 + i] == home[1000] for i in range(20)) >= 18


def test_only_groups_without_room_are_split(spark):
    rows = [(i, "same text " * 20) for i in range(75)] + [(1000 + i, f"{i} another text " * 12) for i in range(425)]
    out = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    assert len({x["shard"] for x in out if x["doc_id"] < 75}) == 1
    out = sharding.shard_documents(spark.createDataFrame(rows[:75], "doc_id long, text string"), shards=4).collect()
    assert len({x["shard"] for x in out}) == 4


def test_mixing_keeps_the_columns_of_the_rows(spark):
    rows = [(i, "ab"[i % 2], "some words here", -i, "kept") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long, target string")
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns and {*map(tuple, mixed.collect())} <= {*rows}
