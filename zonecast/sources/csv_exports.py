"""Raw booking exports as gzip CSV files, and clean tables written back as gzip CSV.

Exports are gzip-compressed whatever their names say: some files are named
``.csv.gz``, some only ``.csv``.  Spark picks a codec from the file name, so
a misnamed file would be read as garbage.  ``read_export_lines`` therefore
reads each file's bytes as they are, cut at newline bytes, and puts these
pieces in order.  One task per file inflates them when they start with the gzip
magic number, which cannot be done in parts, and holds a few pieces at a time,
however large the file.  Lines are parsed with the JVM CSV parser
(``from_csv``) against a declared schema; nothing is inferred.

Each line keeps its file and line number, so a file-order ``seq`` can be
assigned from per-file line counts and a running offset over files: no
global sort is needed.  Lines with the wrong field count or a coordinate
that is not a number go to a quarantine with file, line number and text.
"""

from __future__ import annotations

import gzip
import io
import sys
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast import schemas

# The inflating step runs on executors and travels by value, so workers need
# only pyarrow and the standard library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GZIP_MAGIC = b"\x1f\x8b"
#: Lines of a file in memory at a time.
LINES_AT_ONCE = 8_192


class _Joined(io.RawIOBase):
    """A file's bytes from its pieces, which a newline byte parts; the file ends after ``size`` bytes."""

    def __init__(self, pieces: Iterator[bytes], size: int):
        self.pieces, self.left, self.rest = pieces, size, b""

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while not self.rest and (piece := next(self.pieces, None)) is not None:
            # The last piece has a newline after it only if the file has one.
            self.rest = memoryview(piece + b"\n")[: self.left]
            self.left -= len(self.rest)
        n = min(len(into), len(self.rest))
        into[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each file's bytes, inflated on the way when they are gzip; a few thousand are held at a time.

    The files come one after the other, each whole or, with its ``size``, in several pieces that a newline parts.
    """
    pieces = (
        piece
        for batch in batches
        for piece in zip(
            batch["path"].to_pylist(),
            (batch["size"] if "size" in batch.schema.names else pc.binary_length(batch["content"])).to_pylist(),
            batch["content"].to_pylist(),
            strict=True,
        )
    )
    for (path, size), own in groupby(pieces, lambda piece: piece[:2]):
        data = io.BufferedReader(_Joined((content for _, _, content in own), size), 1 << 16)
        if data.peek(2)[:2] == _GZIP_MAGIC:
            data = gzip.GzipFile(fileobj=data)
        text, line = io.TextIOWrapper(data, "utf-8", newline="\n"), 0
        while lines := [t.removesuffix("\n").removesuffix("\r") for t in islice(text, LINES_AT_ONCE)]:
            numbers = pa.array(range(line, line + len(lines)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(lines)), numbers, pa.array(lines)], ["file", "line", "text"])
            line += len(lines)


def _pieces(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """The bytes of every file between newline bytes, whatever its name: path, size of the file, place, content."""
    raw = {
        # Spark would inflate files named .gz itself, also those that are not gzip.
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": ".gz",
        # The setting's name in Hadoop's client jar, which comes with Spark.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
        "lineSep": "\n",
        "pathGlobFilter": glob,
    }
    # File paths come URL-encoded, but a plus sign stays.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return spark.read.options(**raw).text(path).select(
        name.alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("content"),
    )


def read_export_lines(spark: SparkSession, path: str, glob: str = "*.csv*") -> DataFrame:
    """One row per line of every export file: file, line (0 is the header), text."""
    ordered = _pieces(spark, path, glob).repartition("path").sortWithinPartitions("path", "start", "place")
    return ordered.select("path", "size", "content").mapInArrow(_numbered_lines, "file string, line int, text string")


def _unquoted_commas(text):
    bare = F.regexp_replace(text, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", ""))


def parse_export_lines(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Parse data lines against ``schema``; return (rows, quarantine).

    Fields are read as text first; a line is well formed when it has exactly
    one field per column and every numeric field that is not empty parses.
    An empty field is null; text is kept byte for byte.
    """
    data = lines.filter(F.col("line") > 0)
    text_schema = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    fields = F.from_csv(
        F.col("text"),
        text_schema,
        {
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "nullValue": "",
        },
    )
    parsed = data.select("file", "line", "text", fields.alias("_f"))
    ok = _unquoted_commas(F.col("text")) == len(schema.fields) - 1
    typed = []
    for f in schema.fields:
        raw = F.col(f"_f.{f.name}")
        if isinstance(f.dataType, T.StringType):
            typed.append(raw.alias(f.name))
        else:
            val = raw.try_cast(f.dataType)
            ok = ok & (raw.isNull() | val.isNotNull())
            typed.append(val.alias(f.name))
    checked = parsed.select("file", "line", "text", ok.alias("_ok"), *typed)
    rows = checked.filter("_ok").drop("_ok", "text")
    quarantine = checked.filter(~F.col("_ok")).select("file", "line", "text")
    return rows, quarantine


def with_file_order_seq(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``seq``: rank of each row's line among all data lines, malformed ones too, by file name then line.

    Per-file counts are one row per file; their running sum gives each
    file's offset, joined back by file name.
    """
    per_file = lines.groupBy("file").agg(F.max("line").alias("_n"))
    w = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, "file")
    return numbered.withColumn("seq", (F.col("_offset") + F.col("line") - 1).cast("bigint")).drop("_offset")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw bookings from gzip CSV files that carry a ``seq`` column."""
    rows, _ = parse_export_lines(read_export_lines(spark, path), schemas.RAW_BOOKINGS)
    return rows.select(*schemas.RAW_BOOKINGS.fieldNames())


def ingest_exports(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Load exports without a seq, number lines in file order, write raw and quarantine.

    Returns the written raw table and quarantine, read back.
    """
    lines = read_export_lines(spark, path)
    rows, quarantine = parse_export_lines(lines, schemas.RAW_EXPORT)
    raw = with_file_order_seq(rows, lines).select(*schemas.RAW_BOOKINGS.fieldNames())
    raw.write.mode("overwrite").parquet(f"{out}/raw")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return (
        spark.read.schema(schemas.RAW_BOOKINGS).parquet(f"{out}/raw"),
        spark.read.parquet(f"{out}/quarantine"),
    )


def write_gzip_csv(df: DataFrame, path: str) -> None:
    """Write gzip CSV with a header and no index column, replacing earlier output.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` and doubles in their
    shortest round-trip form, so reading back gives the same values.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_gzip_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
