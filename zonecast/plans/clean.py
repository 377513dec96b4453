"""Cleaning jobs over a folder of tables: raw booking requests to clean bookings.

Each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; the cleaning job itself also writes the clean table and the
rejected rows and reports the funnel.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import cleaning as C
from zonecast.operators import reports as R
from zonecast.schemas import CLEAN_BOOKINGS, CLEAN_COLUMNS
from zonecast.sources import tables, workspace

LOG = logging.getLogger(__name__)

GAP_COLUMNS = ["seq", "number", "ts", "booking_timestamp", "booking_time_diff_hr", "booking_time_diff_min"]
TRIP_COLUMNS = [
    "seq", "number", "ts", "pick_lat", "pick_lng", "booking_time_diff_hr", "booking_time_diff_min",
    "drop_lat", "drop_lng", "geodesic_distance",
]


class CleaningStages:
    """Frames after each step of the cleaning chain, each built when it is first asked for.

    The gap window, its per-hour carry and the pickup repeat count all read
    the complete rows, so ``stage`` writes those once, and only for steps that
    come after them.
    """

    def __init__(self, raw: DataFrame, stage=workspace.materialize):
        self._stage = stage
        self.deduped = C.dedup_keep_last(raw)
        self.parsed = C.coerce_types(self.deduped)
        self.complete = C.drop_incomplete(self.parsed)

    @cached_property
    def saved(self) -> DataFrame:
        return self._stage(self.complete)

    @cached_property
    def gaps(self) -> DataFrame:
        return C.booking_gaps(C.booking_time_features(self.saved))

    @cached_property
    def rebooked(self) -> DataFrame:
        return C.drop_rebookings(C.with_pickup_repeats(self.gaps, self.saved))

    @cached_property
    def rapid(self) -> DataFrame:
        return C.drop_rapid_repeats(self.rebooked)

    @cached_property
    def measured(self) -> DataFrame:
        return C.trip_distance(self.rapid)

    @cached_property
    def short(self) -> DataFrame:
        return C.drop_short_trips(self.measured)

    @cached_property
    def country(self) -> DataFrame:
        return C.drop_outside_region(self.short)

    @cached_property
    def clean(self) -> DataFrame:
        return C.drop_far_outliers(self.country).select(*CLEAN_COLUMNS)


def _stages(spark: SparkSession, data_dir: str) -> CleaningStages:
    return CleaningStages(tables.booking_requests(spark, data_dir))


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings of ``data_dir``'s raw requests, as a lazy plan."""
    return _stages(spark, data_dir).clean


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class CleaningRun:
    clean_path: str
    rejects_path: str
    funnel: list[tuple[int, str, int, int]]


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str) -> CleaningRun:
    """Clean ``raw``, write the clean table and the rejects, and report the funnel.

    Rows are labelled once with the rule that removes them; the clean table
    is the unlabelled rows, so clean and rejected seqs always partition the
    input.  The labelled rows are written first and both outputs and the
    funnel read that one table.
    """
    labelled_path = f"{out_dir}/labelled"
    full = C.label_rejects_with_clean(raw, workspace.materialize)
    full.write.mode("overwrite").parquet(labelled_path)
    labelled = spark.read.parquet(labelled_path)
    clean_path, rejects_path = f"{out_dir}/clean_bookings", f"{out_dir}/rejects"
    labelled.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(clean_path)
    labelled.filter(F.col("reason").isNotNull()).select(
        "seq", F.col("raw_ts").alias("ts"), F.col("raw_number").alias("number"), *C.COORDS, "reason"
    ).write.mode("overwrite").parquet(rejects_path)
    funnel = [tuple(r) for r in R.cleaning_funnel(labelled).collect()]
    return CleaningRun(clean_path, rejects_path, funnel)


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh folder and return the written clean table."""
    out = workspace.run_folder(spark, "clean")
    run = run_cleaning(spark, tables.booking_requests(spark, data_dir), out)
    for step, stage, removed, remaining in run.funnel:
        LOG.info(f"cleaning {step} {stage}: removed {removed}, remaining {remaining}")
    return spark.read.schema(CLEAN_BOOKINGS).parquet(run.clean_path)


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.run_folder(spark, "clean")
    run = run_cleaning(spark, tables.booking_requests(spark, data_dir), out)
    return spark.read.parquet(run.rejects_path)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cleaning_funnel(C.label_rejects(tables.booking_requests(spark, data_dir), workspace.materialize))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).deduped


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_rows(tables.booking_requests(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).parsed


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).complete


def booking_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _stages(spark, data_dir)
    return C.booking_time_features(s.complete).select(
        "seq", "ts", "number", "hour", "mins", "day", "month", "year", "dayofweek", "booking_timestamp"
    )


def booking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).gaps.select(*GAP_COLUMNS)


def drop_rebookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).rebooked.select(*GAP_COLUMNS, "pick_lat", "pick_lng")


def drop_rapid_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).rapid.select(
        "seq", "number", "ts", "pick_lat", "pick_lng", "booking_time_diff_hr", "booking_time_diff_min"
    )


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.trip_distance(_stages(spark, data_dir).complete).select("seq", "geodesic_distance")


def drop_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).short.select(*TRIP_COLUMNS)


def drop_outside_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).country.select(*TRIP_COLUMNS)


def drop_far_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).clean


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.booking_requests(spark, data_dir)
    return R.null_profile({"raw": raw, "parsed": _stages(spark, data_dir).parsed})


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.gap_histogram(_stages(spark, data_dir).gaps)


def short_trip_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.short_trip_histogram(_stages(spark, data_dir).measured)


def region_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_audit(_stages(spark, data_dir).short)


def customer_history_head(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` clean bookings by customer, time and seq: a report whose size is the feature."""
    return clean_frame(spark, data_dir).orderBy("number", "ts", "seq").limit(n)


def busiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.busiest_customers(clean_frame(spark, data_dir))


def write_gzip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table as gzip CSV and read it back."""
    from zonecast.sources import csv_exports

    path = f"{workspace.run_folder(spark, 'csv_out')}/clean_csv"
    csv_exports.write_gzip_csv(clean_frame(spark, data_dir), path)
    return csv_exports.read_gzip_csv(spark, path, CLEAN_BOOKINGS)


def resumable_cleaning(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """The cleaning chain with a saved table after each major stage.

    Stages: parsed complete rows; rows with gaps and pickup repeats; rows
    after the rapid-repeat rule; the clean table.  Each is written in full
    before the next reads it, so a stopped run started again with the same
    ``folder`` skips complete stages and redoes only the unfinished one.
    """
    from zonecast.sources import stages

    complete = stages.run_stage(spark, f"{folder}/1_complete", lambda: C.parsed_complete(raw))
    history = stages.run_stage(spark, f"{folder}/2_gaps", lambda: C.with_history(complete))
    timed = stages.run_stage(
        spark, f"{folder}/3_rapid", lambda: C.drop_rapid_repeats(C.drop_rebookings(history))
    )

    def final() -> DataFrame:
        measured = C.trip_distance(timed)
        return (
            measured.transform(C.drop_short_trips)
            .transform(C.drop_outside_region)
            .transform(C.drop_far_outliers)
            .select(*CLEAN_COLUMNS)
        )

    return stages.run_stage(spark, f"{folder}/4_clean", final)


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = workspace.run_folder(spark, "stages")
    raw = tables.booking_requests(spark, data_dir)
    resumable_cleaning(spark, raw, folder)
    # A second run over the same folder resumes from the complete stages.
    return resumable_cleaning(spark, raw, folder).select(*CLEAN_COLUMNS)
