"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, repeated as often as its target needs. A
document's virtual finish time is the source's words up to and including it, divided by the source's
target; serving all queues in the order of finish times gives each source its share at any moment. The
mix is that order, cut where the total budget is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ordering import if_small, running_totals

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target`` and ``before_source_size``.

    Weights are dealt to the sources in the order of their names, null last, and repeat. All targets
    together equal all sizes. A target stops at ``most_repeats`` times its source; what is above goes to
    the others by weight, which ends at one common level: target = min(limit, level * weight).
    """
    named = running_totals(sources, [F.col("source").isNull(), "source"], ["source_size"])
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("position") % len(weights) + 1).cast("int"))
    limits = named.withColumns({"weight": weight, "limit": F.col("source_size") * most_repeats}).drop("position")
    limits = running_totals(limits.withColumn("full_at", F.col("limit") / F.col("weight")), ["full_at"], ["limit", "weight"])
    total = limits.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    # The level if exactly the sources filling up earlier are full; the first that holds is the level.
    trial = (F.lit(total["size"]) - F.col("before_limit")) / (F.lit(total["weight"]) - F.col("before_weight"))
    level = limits.where(trial <= F.col("full_at") * (1 + 1e-12)).agg(F.min_by(trial, "position")).first()[0]
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(level or 0.0))
    return limits.select("source", "source_size", "before_source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 1) -> DataFrame:
    """``docs`` with ``size`` in words, ``source_size``, ``target`` (its source's) and ``copies`` to take.

    Documents are taken whole, up to ``most_repeats`` times, so a source ends within about one document
    of its target. A null text has size 0 and a null source is a source like any other. Rows that agree
    in id and text share a place in the queue and are taken alike. Reruns give the same mix. Columns of
    ``docs`` with one of these names are replaced.
    """
    made = ["size", "source_size", "target", "copies"]
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.drop(*made).withColumns({"size": word_count(F.col("text")), "_turn": shuffled})
    queue = running_totals(sized.select("source", "size", "_turn"), [F.col("source").isNull(), "source", "_turn"], ["size"])
    sources = source_targets(queue.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)

    # Finish times of every document's copies; a source that needs fewer passes gets fewer.
    passes = F.least(F.lit(most_repeats), F.ceil(F.col("target") / F.col("source_size")) + 1).cast("int")
    done = F.col("before_size") - F.col("before_source_size") + F.col("size")
    finish = (F.col("pass") * F.col("source_size") + done) / F.col("target")
    served = (
        queue.withColumnRenamed("source", "_source")
        .join(if_small(sources), F.col("_source").eqNullSafe(F.col("source")))
        .where("target > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
        .select("source", "size", "_turn", "pass", finish.alias("finish"))
    )
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    taken = running_totals(served, ["finish", "source", "_turn"], ["size"]).where(F.col("before_size") + F.col("size") <= budget)
    # A source's queue is served in order, so its share is told by the last pass and turn it reached.
    last = taken.groupBy("source").agg(F.max(F.struct("pass", "_turn")).alias("last")).withColumnRenamed("source", "_served")
    cuts = sources.join(last, F.col("source").eqNullSafe(F.col("_served")), "left").withColumnRenamed("source", "_source")
    copies = F.when(F.col("last").isNull(), 0).otherwise(F.col("last.pass") + (F.col("_turn") <= F.col("last._turn")).cast("int"))
    joined = sized.join(if_small(cuts), F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(*sized.drop("_turn").columns, "source_size", "target", copies.alias("copies"))


def mixed_rows(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs`` as they are, whatever their columns are called, once per copy taken."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    taken = mix(packed, weights, most_repeats).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
