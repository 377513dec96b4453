"""Cleaning rules for raw booking requests.

Each rule is a DataFrame-to-DataFrame function, applied in the order of
``clean_bookings``: keep the last row per raw ``(ts, number)`` text, parse
the id and time, drop incomplete rows, add calendar fields, epoch seconds and
the gap to the customer's previous booking, then drop rebookings, rapid
repeats, short trips, trips leaving the country and far outliers.

Gaps and the repeated-pickup count are computed once, on the complete rows,
and never recomputed after a later rule removes rows.

Scale notes.  One customer can hold a large share of all rows.  Keep-last is
an aggregation with partial (map-side) combining, so a hot key is collapsed
before the shuffle.  The gap window is partitioned by customer *and* hour of
booking, so a hot customer spreads over many tasks; the first row of each
hour takes its predecessor from a small per-(customer, hour) table.  The
pickup repeat count is an aggregate joined back on its key, a join that
adaptive execution splits when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions import calendar, parsing
from zonecast.functions.geodesy import with_trip_km
from zonecast.functions.regions import COUNTRY, STATE, Box, either_end_outside

RAW_KEY = ("ts", "number")
COORDS = ("pick_lat", "pick_lng", "drop_lat", "drop_lng")
REBOOKING_MAX_HOURS = 1
RAPID_REPEAT_MIN_MINUTES = 8
SHORT_TRIP_MAX_KM = 0.05
FAR_OUTLIER_MIN_KM = 500.0
GAP_BUCKET_SECONDS = 3600


def dedup_keep_last(raw: DataFrame, keys=RAW_KEY, order: str = "seq") -> DataFrame:
    """Keep the row with the greatest ``order`` for each exact raw key.

    Keys compare as stored text; null equals null within a key.
    """
    cols = raw.columns
    kept = raw.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def duplicate_rows(raw: DataFrame, keys=RAW_KEY, order: str = "seq") -> DataFrame:
    """Every raw row whose key occurs more than once, with ``copies`` and ``is_last``."""
    groups = (
        raw.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys])
        .agg(F.count(F.lit(1)).alias("copies"), F.max(order).alias("_last"))
        .filter(F.col("copies") > 1)
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    joined = raw.join(groups, cond, "inner")
    return joined.select(
        *raw.columns,
        "copies",
        (F.col(order) == F.col("_last")).alias("is_last"),
    )


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse ``number`` into a BIGINT id and ``ts`` into a TIMESTAMP_NTZ."""
    out = []
    for c in df.columns:
        if c == "number":
            out.append(parsing.customer_id(F.col(c)).alias(c))
        elif c == "ts":
            out.append(parsing.wallclock_timestamp(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def incomplete(cols=("ts", "number") + COORDS) -> Column:
    """True for a row missing a value: null anywhere, or NaN in a coordinate."""
    miss = F.lit(False)
    for c in cols:
        miss = miss | F.col(c).isNull()
        if c in COORDS:
            miss = miss | F.isnan(F.col(c))
    return miss


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.filter(~incomplete())


def booking_time_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add hour, mins, day, month, year, dayofweek (Monday 0) and epoch seconds."""
    cal = calendar.booking_calendar(F.col(ts))
    return df.select(
        "*",
        *[v.alias(k) for k, v in cal.items()],
        calendar.epoch_seconds(F.col(ts)).alias("booking_timestamp"),
    )


def booking_gaps(
    df: DataFrame,
    customer: str = "number",
    order=("ts", "seq"),
    epoch: str = "booking_timestamp",
    bucket_seconds: int = GAP_BUCKET_SECONDS,
) -> DataFrame:
    """Add the gap to the customer's previous booking in whole hours and minutes.

    Rows are ordered by ``order`` within a customer.  A customer's first
    booking takes 0 as the previous time, so its gap is its epoch time.
    """
    bucket = F.floor(F.col(epoch) / bucket_seconds).cast("bigint")
    d = df.withColumn("_gap_bucket", bucket)
    within = Window.partitionBy(customer, "_gap_bucket").orderBy(*order)
    d = d.withColumn("_gap_prev", F.lag(epoch).over(within))
    # Last epoch of each (customer, hour); the previous non-empty hour's last
    # epoch is the predecessor of an hour's first booking.
    tails = d.groupBy(customer, "_gap_bucket").agg(F.max(epoch).alias("_gap_tail"))
    across = Window.partitionBy(customer).orderBy("_gap_bucket")
    carry = tails.select(
        customer, "_gap_bucket", F.lag("_gap_tail", 1, 0).over(across).alias("_gap_carry")
    )
    d = d.join(carry, [customer, "_gap_bucket"], "inner")
    gap = F.col(epoch) - F.coalesce(F.col("_gap_prev"), F.col("_gap_carry"))
    return d.select(
        *[F.col(c) for c in df.columns],
        F.floor(gap / 3600).cast("bigint").alias("booking_time_diff_hr"),
        F.floor(gap / 60).cast("bigint").alias("booking_time_diff_min"),
    )


def with_pickup_repeats(df: DataFrame, complete: DataFrame, keys=("number", "pick_lat", "pick_lng")) -> DataFrame:
    """Add ``pickup_repeats``: rows of ``complete`` sharing the customer and exact pickup point.

    ``complete`` holds the rows of ``df`` from before its other columns were
    added, so that counting does not repeat the work behind those.
    """
    counts = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("pickup_repeats"))
    return df.join(counts, list(keys), "inner")


def fails_rebooking(max_hours: int = REBOOKING_MAX_HOURS) -> Column:
    return (F.col("pickup_repeats") > 1) & (F.col("booking_time_diff_hr") <= max_hours)


def fails_rapid_repeat(min_minutes: int = RAPID_REPEAT_MIN_MINUTES) -> Column:
    return ~(F.col("booking_time_diff_min") >= min_minutes)


def fails_short_trip(max_km: float = SHORT_TRIP_MAX_KM) -> Column:
    d = F.col("geodesic_distance")
    return d.isNull() | ~(d > max_km)


def fails_outside_region(box: Box = COUNTRY) -> Column:
    return either_end_outside(box)


def fails_far_outlier(box: Box = STATE, min_km: float = FAR_OUTLIER_MIN_KM) -> Column:
    return either_end_outside(box) & (F.col("geodesic_distance") > min_km)


def drop_rebookings(df: DataFrame, max_hours: int = REBOOKING_MAX_HOURS) -> DataFrame:
    """Drop repeat requests at a repeated pickup less than two hours after the previous booking.

    ``df`` must carry ``pickup_repeats`` (see ``with_pickup_repeats``).
    """
    return df.filter(~fails_rebooking(max_hours))


def drop_rapid_repeats(df: DataFrame, min_minutes: int = RAPID_REPEAT_MIN_MINUTES) -> DataFrame:
    return df.filter(~fails_rapid_repeat(min_minutes))


def trip_distance(df: DataFrame) -> DataFrame:
    """Add ``geodesic_distance``, the rounded trip length in km."""
    return with_trip_km(df)


def drop_short_trips(df: DataFrame, max_km: float = SHORT_TRIP_MAX_KM) -> DataFrame:
    return df.filter(~fails_short_trip(max_km))


def drop_outside_region(df: DataFrame, box: Box = COUNTRY) -> DataFrame:
    return df.filter(~fails_outside_region(box))


def drop_far_outliers(df: DataFrame, box: Box = STATE, min_km: float = FAR_OUTLIER_MIN_KM) -> DataFrame:
    return df.filter(~fails_far_outlier(box, min_km))


def parsed_complete(raw: DataFrame) -> DataFrame:
    """Keep-last, parsing and the completeness rule."""
    return raw.transform(dedup_keep_last).transform(coerce_types).transform(drop_incomplete)


def with_history(complete: DataFrame) -> DataFrame:
    """Calendar fields, gaps and pickup repeats of complete rows."""
    return with_pickup_repeats(booking_gaps(booking_time_features(complete)), complete)


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Raw booking requests to valid bookings, all rules in order."""
    from zonecast.schemas import CLEAN_COLUMNS

    return (
        raw.transform(parsed_complete)
        .transform(with_history)
        .transform(drop_rebookings)
        .transform(drop_rapid_repeats)
        .transform(trip_distance)
        .transform(drop_short_trips)
        .transform(drop_outside_region)
        .transform(drop_far_outliers)
        .select(*CLEAN_COLUMNS)
    )


STAGES = (
    (0, "raw"),
    (1, "duplicate"),
    (2, "incomplete"),
    (3, "rebooking"),
    (4, "rapid_repeat"),
    (5, "short_trip"),
    (6, "outside_country"),
    (7, "far_outlier"),
)


def _same(df: DataFrame) -> DataFrame:
    return df


def label_rejects_with_clean(raw: DataFrame, stage=_same) -> DataFrame:
    """Every raw row with ``reason``, the first rule that removes it, or null if kept.

    ``stage`` is applied to the deduplicated rows, which every later branch
    reads; pass ``workspace.materialize`` to compute them once.  The raw
    text of ``ts`` and ``number`` rides along as ``raw_ts`` and
    ``raw_number``; parsed and clean columns are filled as far as the row
    got.  The time rules run before the distance, so only rows that pass
    them pay for the ellipsoidal distance.
    """
    from zonecast.schemas import CLEAN_BOOKINGS

    text = raw.select(
        *raw.columns, F.col("ts").alias("raw_ts"), F.col("number").alias("raw_number")
    )
    last = stage(dedup_keep_last(text))
    duplicates = text.join(last.select("seq"), "seq", "left_anti").withColumn("reason", F.lit("duplicate"))
    duplicates = duplicates.select(
        "seq", "raw_ts", "raw_number", *COORDS, "reason",
        F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("number"),
    )
    parsed = coerce_types(last)
    incompletes = parsed.filter(incomplete()).withColumn("reason", F.lit("incomplete"))
    hist = with_history(parsed.filter(~incomplete()))
    timed = hist.withColumn(
        "reason",
        F.when(fails_rebooking(), F.lit("rebooking")).when(fails_rapid_repeat(), F.lit("rapid_repeat")),
    )
    timed_out = timed.filter(F.col("reason").isNotNull())
    spatial = trip_distance(timed.filter(F.col("reason").isNull()).drop("reason")).withColumn(
        "reason",
        F.when(fails_short_trip(), F.lit("short_trip"))
        .when(fails_outside_region(), F.lit("outside_country"))
        .when(fails_far_outlier(), F.lit("far_outlier")),
    )
    types = {f.name: f.dataType for f in CLEAN_BOOKINGS.fields}
    wanted = ["raw_ts", "raw_number", "reason"] + [c for c in CLEAN_BOOKINGS.fieldNames()]

    def conform(df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select(
            *[
                F.col(c) if c in have else F.lit(None).cast(types[c]).alias(c)
                for c in wanted
            ]
        )

    return (
        conform(duplicates)
        .unionByName(conform(incompletes))
        .unionByName(conform(timed_out))
        .unionByName(conform(spatial))
    )


def label_rejects(raw: DataFrame, stage=_same) -> DataFrame:
    """Raw columns of every row with ``reason`` (null for kept rows)."""
    full = label_rejects_with_clean(raw, stage)
    return full.select(
        "seq", F.col("raw_ts").alias("ts"), F.col("raw_number").alias("number"), *COORDS, "reason"
    )
