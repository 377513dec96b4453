"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written before the next stage reads it.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import corpus, packing, queries, simhash
from zonecast.llm.line_dedup import drop_repeated_lines


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = queries.with_toxicity(docs, corpus.read(spark, data_dir, "labels"))
    return scored.where(F.col("score") < queries.TOXIC_FROM).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    scored = queries.with_quality(docs, corpus.read(spark, data_dir, "labels"))
    return scored.where(F.col("score") >= queries.GOOD_FROM).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that occurred before; n_chars follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A document without an id stays if no other of its group has one.  Of rows
    that share the smallest id, or that all lack one, a single row stays.
    """
    # Ids can be null or repeated, so each row gets a key, written once so that all later reads agree on it.
    keyed = corpus.saved(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    prints = keyed.select(F.col("__row").alias("doc"), simhash.fingerprint_column(F.col("text")).alias("fingerprint"))
    groups = simhash.near_duplicate_groups(prints).select(F.col("doc").alias("__row"), "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = keyed.select("__row", "doc_id").join(groups, "__row").groupBy("component").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first.__row"), "__row", "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each part of each document stands in the training sequences."""
    return packing.pack_sequences(docs, "doc_id", queries.text_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result before the next reads it."""
    docs = corpus.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.saved(stage(spark, docs, data_dir), name)
    return docs
