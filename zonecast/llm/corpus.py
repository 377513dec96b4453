"""Shared steps of the corpus operators: reading tables, folds, labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.tables import table_path
from zonecast.sources.workspace import run_folder

#: Labelled rows per class that a classifier is fitted on, at most.
SAMPLE_PER_CLASS = 3000
#: Bytes of a text that enter such a sample, at most. Scoring has no such bound.
SAMPLE_TEXT_BYTES = 32_768


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Steps that are read more than once run once this way, and a lost executor
    costs no more than reading the files again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    per_class: int = SAMPLE_PER_CLASS,
    text_bytes: int = SAMPLE_TEXT_BYTES,
) -> list[tuple[str, int]]:
    """Texts with their 0/1 label, at most ``per_class`` of each, for fitting a classifier.

    Rows without a label or a text are left out.  Of a text over ``text_bytes``
    a piece enters, taken from a place that depends on its id, so that long
    texts teach as well.  The choice follows a hash of the id, so it is the same
    in every run.  Both bounds together cap what reaches the driver.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    chosen = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    # No character takes more than four bytes.
    piece = text_bytes // 4
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - piece, F.lit(0)) + 1).cast("int") + 1
    taught = F.when(F.octet_length("text") <= text_bytes, F.col("text")).otherwise(F.substring("text", start, F.lit(piece)))
    rows = (
        docs.where(F.octet_length("text") > 0)
        .select("doc_id", taught.alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "y", F.xxhash64("doc_id").alias("h"))
        .limit(2 * per_class)
        .collect()
    )
    return [(r["text"], r["y"]) for r in sorted(rows, key=lambda r: (r["h"], r["text"]))]
