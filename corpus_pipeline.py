"""From raw documents to training shards: five stages, each written as Parquet and read by the next.

Toxic documents go, one of each group of near-duplicates stays, documents with benchmark items go, sources
are mixed to their target weights, and what is left is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from quarry.session import fresh_dir
from quarry.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.3; null and empty texts stay."""
    model = jobs.toxicity_model(load(spark, sf_dir, "documents"), spark, sf_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    return simhash.one_of_each(docs, shingle=3, most_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_leaks(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources, with documents repeated where a source is taken more than once."""
    return mixing.mixed_rows(docs, weights=(5, 2, 1), most_repeats=3)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row's shard and its slot there."""
    return sharding.shard_documents(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the stages' outputs stay in the shared folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
