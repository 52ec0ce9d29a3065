"""Ready-made runs of the training-data operators over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, html_text, mixing, neighbours, packing, personal_data, secrets, sharding, simhash, token_counts, toxicity
from quarry.sources.tables import load


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their ids, that no model is fitted on; also those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of eight shards of equal bytes."""
    return sharding.shard_documents(load(spark, root, "documents"), shards=8)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, as it stands or with other values put in."""
    return decontamination.benchmark_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return html_text.main_text(load(spark, root, "pages"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    vectors = load(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = mixing.mix(load(spark, root, "documents"), weights=(5, 2, 1), most_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document; the vocabulary file defaults to the byte-level one in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.with_token_counts(load(spark, root, "documents"), vocabulary, limit=512)


def document_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack(load(spark, root, "documents"), vocabulary, sequence=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    groups = simhash.near_duplicates(load(spark, root, "documents"), shingle=3, most_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.scan_documents(load(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets."""
    return secrets.scan_documents(load(spark, root, "documents"))


def toxicity_model(docs: DataFrame, spark: SparkSession, root: str) -> toxicity.Model:
    """A model fitted on the labels of documents that aren't held out."""
    return toxicity.fit(docs, load(spark, root, "labels").where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), toxicity_model(docs, spark, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
