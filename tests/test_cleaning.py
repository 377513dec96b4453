from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from zonecast.operators import cleaning as C


def test_dedup_keep_last_treats_null_keys_as_equal(spark):
    rows = [
        (1, "2024-04-01 00:00:00", "5", 1.0, 1.0, 1.0, 1.0),
        (2, "2024-04-01 00:00:00", "5", 2.0, 2.0, 2.0, 2.0),
        (3, None, "5", 3.0, 3.0, 3.0, 3.0),
        (4, None, "5", 4.0, 4.0, 4.0, 4.0),
        (5, None, None, 5.0, 5.0, 5.0, 5.0),
        (6, "2024-04-01 00:00:00", "5 ", 6.0, 6.0, 6.0, 6.0),
    ]
    raw = spark.createDataFrame(rows, "seq BIGINT, ts STRING, number STRING, pick_lat DOUBLE, pick_lng DOUBLE, drop_lat DOUBLE, drop_lng DOUBLE")
    kept = sorted(r.seq for r in C.dedup_keep_last(raw).collect())
    assert kept == [2, 4, 5, 6]


def test_booking_gaps_match_a_per_customer_scan(spark):
    # Customer 1 has bookings across several hours, one hot hour and a tie on ts.
    base = datetime(2024, 4, 1, 0, 0, 0)
    offsets = [0, 59, 61, 3599, 3600, 3600, 7300, 86400 * 2 + 5]
    rows = [(i, 1, base + timedelta(seconds=s)) for i, s in enumerate(offsets)]
    rows += [(100, 2, base + timedelta(seconds=30)), (101, 2, base + timedelta(seconds=30 + 600))]
    df = spark.createDataFrame(rows, "seq BIGINT, number BIGINT, ts TIMESTAMP_NTZ")
    df = C.booking_time_features(df)
    got = {r.seq: (r.booking_time_diff_hr, r.booking_time_diff_min) for r in C.booking_gaps(df).collect()}

    pdf = pd.DataFrame(rows, columns=["seq", "number", "ts"]).sort_values(["number", "ts", "seq"])
    pdf["t"] = (pdf.ts - datetime(1970, 1, 1)).dt.total_seconds().astype("int64")
    pdf["prev"] = pdf.groupby("number").t.shift(1).fillna(0).astype("int64")
    want = {r.seq: ((r.t - r.prev) // 3600, (r.t - r.prev) // 60) for r in pdf.itertuples()}
    assert got == want


def test_rules_drop_the_rows_they_name(spark):
    df = spark.createDataFrame(
        [(1, 2, 10), (2, 1, 1), (3, 1, 7), (4, 1, 8), (5, 3, None)],
        "seq INT, pickup_repeats INT, booking_time_diff_min BIGINT",
    ).withColumn("booking_time_diff_hr", F.floor(F.col("booking_time_diff_min") / 60))
    assert sorted(r.seq for r in C.drop_rebookings(df).collect()) == [2, 3, 4]
    assert sorted(r.seq for r in C.drop_rapid_repeats(df).collect()) == [1, 4]


def test_incomplete_counts_nan_coordinates(spark):
    df = spark.createDataFrame(
        [(1, "t", 5, 1.0, 1.0, 1.0, 1.0), (2, "t", 5, float("nan"), 1.0, 1.0, 1.0), (3, "t", None, 1.0, 1.0, 1.0, 1.0)],
        "seq INT, ts STRING, number BIGINT, pick_lat DOUBLE, pick_lng DOUBLE, drop_lat DOUBLE, drop_lng DOUBLE",
    )
    assert [r.seq for r in C.drop_incomplete(df).collect()] == [1]
