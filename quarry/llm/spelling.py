"""Spelling variants: words one letter apart, found by walking all words through a trie at once.

The trie is a table of edges, and each row of the frontier is a word's state: how many of its letters are used,
the node it has reached, and whether it has spent its edit. One join with the edges moves all states a level down.
A state that ends at a word after one edit is a pair of neighbours.

An edit is only made in the second half of a word, where few branches are left. The trie therefore holds every word
forwards and backwards, so edits in the first half are met from the other end.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
#: Longer words are compared by what is left of them without one letter, as each level of the trie costs a job.
LONGEST_IN_TRIE = 40


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: runs of Latin letters with A-Z in lower case, and how often they occur in ``docs.text``."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    stored = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return stored.groupBy(lowered).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letter_bit(letter: Column) -> Column:
    return F.ascii(letter) % 63


def _trie(spelled: DataFrame) -> DataFrame:
    """Edges ``node, letter, child, lengths, letters``; a node is the letters down to it.

    Bit k of ``lengths`` is set if a word of k letters lies at or below the child, and ``letters`` has a bit for each
    letter that follows the child (some share one), so that most states without a way on are seen a level earlier.
    """
    depths = spelled.select("word", F.explode(F.sequence(F.lit(2), F.length("word"))).alias("k"))
    follows = F.when(F.col("k") < F.length("word"), F.call_function("shiftleft", F.lit(1).cast("long"), _letter_bit(F.substring("word", F.col("k") + 1, F.lit(1))))).otherwise(0)
    below = depths.select(F.expr("shiftleft(1L, length(word))").alias("bit"), follows.alias("follows"), F.substring("word", F.lit(1), F.col("k")).alias("child"))
    edges = below.groupBy("child").agg(F.bit_or("bit").alias("lengths"), F.bit_or("follows").alias("letters"))
    return edges.select(F.expr("left(child, length(child) - 1)").alias("node"), F.right("child", F.lit(1)).alias("letter"), "child", "lengths", "letters")


def _has_length(length: Column) -> Column:
    return F.call_function("getbit", F.col("lengths"), length.cast("int")) == 1


def _step_down(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states that one more edge leads to.

    Only larger letters are put in place of a word's own, and only letters other than the next are put in before it,
    so that a pair isn't found twice from one side.
    """
    used, edits, letter = F.col("used"), F.col("edits"), F.col("letter")
    own = F.substring(F.col("word"), used + 1, F.lit(1))
    may_edit = (edits == 0) & (used >= F.length("word") / 2)

    def to(used: Column, edits: Column) -> Column:
        return F.struct(used.alias("used"), edits.cast("int").alias("edits"))

    moves = F.array(
        F.when(letter == own, to(used + 1, edits)),
        F.when(may_edit & (own != "") & (letter > own), to(used + 1, F.lit(1))),
        F.when(may_edit & (letter != own), to(used, F.lit(1))),
    )
    whole = F.length("word") + F.length("child")

    def leads_on(move: Column) -> Column:
        following = F.substring(F.col("word"), move["used"] + 1, F.lit(1))
        follows = (following == "") | (F.getbit("letters", _letter_bit(following)) == 1)
        return move.isNotNull() & ((move["edits"] == 0) | (_has_length(whole - move["used"]) & follows))

    fits = F.filter(moves, leads_on)
    return states.join(edges, "node").select("word", F.col("child").alias("node"), _has_length(F.length("child")).alias("is_word"), F.inline(fits))


def _trie_neighbours(words: DataFrame, least_letters: int) -> DataFrame:
    """Pairs ``word, near`` one edit apart, each at least once in one of its two orders."""
    spelled = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("word")).checkpoint()
    edges = _trie(spelled).checkpoint()
    start = 1 + least_letters // 2  # before that no word may be edited
    states = spelled.select("word", F.substring("word", 1, start).alias("node"), F.lit(start).alias("used"), F.lit(0).alias("edits"))
    longest = spelled.agg(F.max(F.length("word"))).first()[0] or 0
    found = []
    for depth in range(start, longest):
        states = _step_down(states.select("word", "node", "used", "edits"), edges.where(F.length("node") == depth)).checkpoint()
        found.append(states.where("is_word and edits = 1 and used = length(word)"))
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = reduce(DataFrame.union, found)
    forwards = [F.when(F.col(c).startswith(">"), F.substring(c, 2, LONGEST_IN_TRIE)).otherwise(F.reverse(F.substring(c, 2, LONGEST_IN_TRIE))) for c in ("word", "node")]
    return pairs.select(forwards[0].alias("word"), forwards[1].alias("near"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word, near`` one edit apart among long words: both leave the same letters when one is taken out, or one does."""
    without = F.transform(F.sequence(F.lit(1), F.length("word")), lambda k: F.xxhash64(F.concat(F.substring(F.col("word"), F.lit(1), k - 1), F.substring(F.col("word"), k + 1, F.length("word")))))
    left = words.select("word", F.explode(F.array_distinct(F.array_append(without, F.xxhash64("word")))).alias("left"))
    pairs = left.join(left.withColumnRenamed("word", "near"), "left").where("word < near").select("word", "near").distinct()
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def neighbours(words: DataFrame, least_letters: int = 6) -> DataFrame:
    """``word, near`` for all two of ``words.word`` that one inserted, deleted or replaced letter tells apart, in both orders."""
    short, long = words.where(F.length("word") < LONGEST_IN_TRIE), words.where(F.length("word") >= LONGEST_IN_TRIE - 1)
    pairs = _trie_neighbours(short, least_letters).union(_long_neighbours(long))
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, most_times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``docs.text`` with enough letters and occurrences.

    ``form`` is the most frequent word one letter apart (the first in code-point order of equals) if it occurs at least
    ``most_times`` as often, else null; ``root`` is where following the forms ends. Words are runs of Latin letters
    and only A-Z are lower-cased. Null texts have none; repeated rows count.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = word_counts(docs, least_letters, least_count).repartition(parts, "word").checkpoint()
    near = neighbours(words.select("word"), least_letters).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    most = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("most")
    joined = words.join(near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most), "word", "left")
    is_form = -F.col("most.n") >= most_times * F.col("n")
    formed = joined.select("word", F.when(is_form, F.col("most.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("most.n")).alias("form_n"))
    formed = formed.checkpoint()
    return formed.join(_roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """``word, root`` of the words that have a form. Each round doubles the steps taken, and forms only get more frequent."""
    roots = formed.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
