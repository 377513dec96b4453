"""Removing passages of three or more lines that occurred before in the corpus.

Every three consecutive lines of a text form a window.  Windows that occur more
than once anywhere are found by their hashes; all occurrences but the first, in
order of document id, text hash and place in the text, are marked, and the lines that any
marked window covers are removed.  Each removed line still stands, word for
word, in an earlier place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zonecast.llm.corpus import saved

#: Lines in a window.
LINES = 3


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, version, line, a, b, again): each window's first line and 128-bit hash; again: it came before in this text."""
    for batch in batches:
        docs, versions, places, digests, again = [], [], [], [], []
        for doc, version, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            lines = text.split("\n")
            seen: set[bytes] = set()
            for i in range(len(lines) - LINES + 1):
                window = "\n".join(lines[i : i + LINES])
                if window.isspace():
                    continue
                digest = xxhash.xxh3_128_digest(window.encode("utf-8", "surrogatepass"))
                docs.append(doc)
                versions.append(version)
                places.append(i)
                digests.append(digest)
                again.append(digest in seen)
                seen.add(digest)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(docs, pa.int64()), pa.array(versions, pa.int64()), pa.array(places, pa.int32()),
                pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(again, pa.bool_()),
            ],
            names=["doc", "version", "line", "a", "b", "again"],
        )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, starts: pd.Series) -> pd.Series:
    """The texts without the lines that the windows at ``starts`` cover."""
    out = []
    for text, first in zip(texts, starts, strict=True):
        if text is not None and first is not None:
            gone = {i + k for i in first for k in range(LINES)}
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pd.Series(out, dtype="object")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the same rows and columns and repeated lines removed from ``text``.

    Texts under three lines have no window and stay as they are, as do null
    texts and rows without an id; windows of white space alone don't count.
    A text all of whose lines are removed becomes empty.  Rows that share both
    id and text count as one document and lose the same lines; rows that share
    an id alone are documents of their own.
    """
    version = F.xxhash64(F.col(text))
    found = saved(
        docs.where(F.col(doc_id).isNotNull() & F.col(text).contains("\n"))
        .select(F.col(doc_id).cast("long"), version, F.col(text))
        .mapInArrow(_window_rows, "doc long, version long, line int, a long, b long, again boolean"),
        "line-windows",
    )
    repeated = found.groupBy("a", "b").agg(F.min(F.struct("doc", "version")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(repeated, ["a", "b"]).where("again or struct(doc, version) > first")
    starts = later.groupBy(F.col("doc").alias("__doc"), F.col("version").alias("__version")).agg(F.collect_set("line").alias("__starts"))
    joined = docs.join(starts, (F.col(doc_id).cast("long") == F.col("__doc")) & (version == F.col("__version")), "left")
    return joined.select(
        *[
            F.when(F.col("__starts").isNull(), F.col(text)).otherwise(_without(F.col(text), F.col("__starts"))).alias(text)
            if c == text
            else F.col(f"`{c}`")
            for c in docs.columns
        ]
    )
