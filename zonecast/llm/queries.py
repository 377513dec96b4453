"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import byte_bpe, corpus, filter_audit, language_id, language_model, packing, quality, simhash, toxicity
from zonecast.llm import vector_search
from zonecast.llm.line_dedup import drop_repeated_lines
from zonecast.sources.tables import table_path

#: Fold that classifiers never learn from, of so many.
HELD_OUT, FOLDS = 1, 3
TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def _sample(docs: DataFrame, labels: DataFrame, label: str) -> list[tuple[str, int]]:
    return corpus.labelled_sample(docs, labels.where(corpus.fold(F.col("doc_id"), FOLDS) != HELD_OUT), label)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a score column, from a model fitted on the labelled rows outside the held-out fold."""
    model = toxicity.fit_toxicity(_sample(docs, labels, "toxic"))
    return docs.withColumn("score", toxicity.toxicity_score(docs.sparkSession, F.col("text"), model))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a score column, from a model fitted on the labelled rows outside the held-out fold."""
    model = quality.fit_quality(_sample(docs, labels, "quality"))
    return docs.withColumn("score", quality.quality_score(docs.sparkSession, F.col("text"), model))


def _predictions(scored: DataFrame, least: float) -> DataFrame:
    return scored.select(
        "doc_id",
        (corpus.fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
    ).withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = corpus.read(spark, data_dir, "documents")
    return _predictions(with_toxicity(docs, corpus.read(spark, data_dir, "labels")), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = corpus.read(spark, data_dir, "documents")
    return _predictions(with_quality(docs, corpus.read(spark, data_dir, "labels")), GOOD_FROM)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred before it."""
    return drop_repeated_lines(corpus.read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its group."""
    docs = corpus.read(spark, data_dir, "documents")
    prints = docs.select(F.col("doc_id").alias("doc"), simhash.fingerprint_column(F.col("text")).alias("fingerprint"))
    return simhash.near_duplicate_groups(prints).select(
        F.col("doc").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def text_tokens() -> Column:
    """Length of a text for a byte-level model: its UTF-8 bytes and an end mark."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 1


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents, as byte spans."""
    return packing.pack_sequences(corpus.read(spark, data_dir, "documents"), "doc_id", text_tokens())


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest score for every fiftieth vector, over all vectors.

    Components are scaled by 256 and rounded down; vectors that are null or
    hold null or non-finite components take no part.
    """
    odd = "x -> x is null or isnan(x) or abs(x) = double('infinity')"
    vectors = (
        corpus.read(spark, data_dir, "embeddings")
        .where(f"vec_id is not null and embedding is not null and not exists(embedding, {odd})")
        .selectExpr("cast(vec_id as long) as id", "transform(embedding, x -> floor(256 * double(x))) as vector")
    )
    return vector_search.nearest(vectors.where("id % 50 = 0"), vectors, k=5).withColumnRenamed("id", "vec_id")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, from a model of all but every seventh."""
    docs = corpus.read(spark, data_dir, "documents")
    return language_model.score_texts(docs, "crc32(cast(doc_id as string)) % 7 <> 2").select(
        F.col("doc").alias("doc_id"),
        (corpus.fold(F.col("doc"), 7) == 2).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens = byte_bpe.read_ranks(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encoded = corpus.read(spark, data_dir, "documents").select(
        "doc_id", byte_bpe.encode_column(spark, F.col("text"), tokens).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_column(spark, F.col("ids"), tokens), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a network that never learns from every fourth one."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_language_model(language_id.labelled_windows(docs.where(~held_out)))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language_id.predicted_language(spark, F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order of the filters."""
    labels = corpus.read(spark, data_dir, "labels")
    return filter_audit.audit_orders(filter_audit.mask_counters(spark, table_path(data_dir, "documents"), labels))
