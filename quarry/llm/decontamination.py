"""Benchmark items in documents, also with other numbers, names and units put in.

Texts become templates: numbers, names and units turn into typed placeholders. A document that holds
nearly all of an item's five-word template windows is a candidate. Its slots are then lined up with the
item's: in a re-parameterised question each of the item's values is replaced by one value throughout, while
texts that merely share phrases fill the slots at random. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordering import if_small
from quarry.session import ensure_checkpoint_dir

WINDOW = 5
UNITS = (
    "mm cm m km inch inches foot feet yards mile miles g mg kg pounds lb oz ounces tons l ml liters litres gallons s sec seconds "
    "min minutes h hours days weeks months years percent dollars cents euros degrees mph kmh kb mb gb tb w kw v hz"
).split()
NUMBER = r"\d+(?:[.,:/]\d+)*"
MEASURE = rf"{NUMBER}\s?(?i:{'|'.join(UNITS)})(?!\p{{L}})"
CAPITALISED = r"\p{Lu}\p{Ll}\p{L}*+"
#: Capitalised words in a row are one name, however many they are. The first word of a sentence counts too: nothing
#: tells whether it is a name, and it has to look the same whichever name is put there.
NAME = rf"{CAPITALISED}(?:[\s-]++{CAPITALISED})*+"
#: A single capitalised word that begins a sentence, most often no name.
OPENER = rf"(?<![^\s.!?:]\s)(?<!\p{{L}}){CAPITALISED}(?![\s-]++{CAPITALISED})"
#: Placeholders: letters of a script no longer written, so that each is a word of its own.
A_NUMBER, A_NAME, A_UNIT = "ᚁ", "ᚂ", "ᚃ"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def tokens(text: Column) -> Column:
    """The names, other words and numbers of a text as written; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(rf"{NAME}|\p{{L}}+|{NUMBER}"), F.lit(0)), F.array().cast("array<string>"))


def template(text: Column) -> Column:
    """The same tokens in lower case, with placeholders for numbers, names and the units of numbers."""
    typed = F.regexp_replace(text, rf"(?<!\p{{L}}){NAME}", A_NAME)
    typed = F.regexp_replace(typed, MEASURE, f" {A_NUMBER} {A_UNIT} ")
    return tokens(F.lower(F.regexp_replace(typed, NUMBER, f" {A_NUMBER} ")))


def windows(typed: Column) -> Column:
    """Hashes of all windows of a template; a shorter text is one window, an empty one has none."""

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0)))
        # Element by element: slice() would copy the whole array for every window.
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))))

    return with_value(typed, hashed)


def benchmark_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.8, agreement: float = 0.8) -> DataFrame:
    """``doc_id, item_id, coverage, agreement, changed, text_hash``: documents that hold a benchmark item.

    ``coverage`` is the share of the item's distinct windows in the document, ``agreement`` the share of its
    slot values that always got the same replacement (1 without slots), and ``changed`` tells whether any
    value differs. Null and empty texts and items match nothing. Windows of placeholders alone don't count.
    An item is also looked for with its names as plain words, as in texts all in capitals or small letters, and
    with a small first letter, as in the middle of a sentence; the best match is returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    spelled = F.array_distinct(F.array(text, F.lower(text), F.concat(F.lower(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30))))
    forms = items.select("item_id", F.explode(spelled).alias("text")).select("item_id", F.xxhash64("item_id", "text").alias("form"), "text")
    openers = F.transform(F.regexp_extract_all(text, F.lit(OPENER), F.lit(0)), F.lower)
    parts = forms.select("item_id", "form", tokens(text).alias("item_words"), template(text).alias("item_template"), windows(template(text)).alias("item_windows"), openers.alias("openers"))
    parts = parts.where("item_windows is not null").dropDuplicates(["form"]).checkpoint()
    telling = parts.select("form", "item_template", F.posexplode("item_windows").alias("pos", "window"))
    window_words = F.slice("item_template", F.col("pos") + 1, WINDOW)
    telling = telling.where(F.exists(window_words, lambda w: ~w.isin(A_NUMBER, A_NAME, A_UNIT))).select("form", "window").distinct()
    needed = telling.groupBy("form").agg(F.count(F.lit(1)).alias("item_size"))

    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    held = docs.select(*key, F.explode(F.array_distinct(windows(template(text)))).alias("window"))
    found = held.join(if_small(telling), "window").groupBy("doc_id", "text_hash", "form").agg(F.count_distinct("window").alias("shared"))
    candidates = found.join(if_small(needed), "form").withColumn("coverage", F.col("shared") / F.col("item_size"))
    candidates = candidates.where(F.col("coverage") >= coverage)
    candidates = candidates.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "form", "coverage").checkpoint()

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    pairs = docs.select(*key, "text").join(if_small(candidates), same).join(if_small(parts, 10_000), "form")
    slots = with_value(tokens(text), lambda words: with_value(_start(windows(template(text))), lambda start: _slots(words, start)))
    values = F.size(F.array_distinct(F.col("slots.item")))
    agreed = F.when(F.size("slots") == 0, 1.0).otherwise(values / F.size("slots"))
    changed = F.exists("slots", lambda s: ~s["item"].eqNullSafe(s["doc"]))
    # Written first: a filter on the agreement would be computed from the texts once more.
    compared = pairs.select("doc_id", "item_id", "coverage", slots.alias("slots"), "text_hash").distinct().checkpoint()
    checked = compared.select("doc_id", "item_id", "text_hash", F.struct("coverage", agreed.alias("agreement"), (~changed).alias("same")).alias("match"))
    best = checked.where(F.col("match.agreement") >= agreement).groupBy("doc_id", "item_id", "text_hash").agg(F.max("match").alias("match"))
    return best.select("doc_id", "item_id", "match.coverage", "match.agreement", (~F.col("match.same")).alias("changed"), "text_hash")


def _start(held: Column) -> Column:
    """Where the item begins among the document's words: the middle one of what the item's windows say."""

    def starts(held: Column) -> Column:
        found = F.transform("item_windows", lambda w, i: F.nullif(F.array_position(held, w), F.lit(0).cast("long")) - 1 - i)
        return F.array_sort(F.filter(found, lambda s: s.isNotNull()))

    return with_value(with_value(held, starts), lambda s: F.get(s, F.floor(F.size(s) / 2).cast("int")))


def _slots(words: Column, start: Column) -> Column:
    """The distinct pairs of values, in lower case, that the item and the document have in the item's slots.

    A sentence's first word counts only if it differs, since it is seldom a value. Where the document's words around
    the item run into its first or last name, they are left out.
    """

    def plain(name: Column) -> Column:
        return F.lower(F.regexp_replace(name, r"[\s-]+", " "))

    def pair(word: Column, i: Column) -> Column:
        item, doc = plain(word), plain(F.get(words, (start + i).cast("int")))
        runs_in = (i == 0) & F.endswith(doc, F.concat(F.lit(" "), item)) | (i == F.size("item_words") - 1) & F.startswith(doc, F.concat(item, F.lit(" ")))
        return F.struct(item.alias("item"), F.when(runs_in, item).otherwise(doc).alias("doc"), F.get("item_template", i).alias("type"))

    def is_value(p: Column) -> Column:
        return p["type"].isin(A_NUMBER, A_NAME, A_UNIT) & ~(p["item"].eqNullSafe(p["doc"]) & F.array_contains("openers", p["item"]))

    typed = F.filter(F.transform("item_words", pair), is_value)
    return F.array_distinct(F.transform(typed, lambda p: F.struct(p["item"].alias("item"), p["doc"].alias("doc"))))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, items).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct().checkpoint()
    return docs.join(if_small(leaks), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_anti")
