"""Declared schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_BOOKINGS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("pick_lat", T.DoubleType()),
        T.StructField("pick_lng", T.DoubleType()),
        T.StructField("drop_lat", T.DoubleType()),
        T.StructField("drop_lng", T.DoubleType()),
    ]
)

# Raw export lines as they appear in CSV files, before a file-order seq exists.
RAW_EXPORT = T.StructType([f for f in RAW_BOOKINGS.fields if f.name != "seq"])

LIVE_REQUESTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("event_ts", T.TimestampNTZType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("number", T.StringType()),
        T.StructField("pick_lat", T.DoubleType()),
        T.StructField("pick_lng", T.DoubleType()),
        T.StructField("drop_lat", T.DoubleType()),
        T.StructField("drop_lng", T.DoubleType()),
    ]
)

RECENT_BOOKINGS = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("number", T.LongType()),
        T.StructField("pick_lat", T.DoubleType()),
        T.StructField("pick_lng", T.DoubleType()),
        T.StructField("drop_lat", T.DoubleType()),
        T.StructField("drop_lng", T.DoubleType()),
    ]
)

PICKUP_ZONES = T.StructType(
    [
        T.StructField("pickup_cluster", T.IntegerType(), False),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

CLEAN_COLUMNS = [
    "seq", "ts", "number", "pick_lat", "pick_lng", "drop_lat", "drop_lng",
    "geodesic_distance", "hour", "mins", "day", "month", "year", "dayofweek",
    "booking_timestamp", "booking_time_diff_hr", "booking_time_diff_min",
]

CLEAN_BOOKINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("number", T.LongType()),
        T.StructField("pick_lat", T.DoubleType()),
        T.StructField("pick_lng", T.DoubleType()),
        T.StructField("drop_lat", T.DoubleType()),
        T.StructField("drop_lng", T.DoubleType()),
        T.StructField("geodesic_distance", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("mins", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("dayofweek", T.IntegerType()),
        T.StructField("booking_timestamp", T.LongType()),
        T.StructField("booking_time_diff_hr", T.LongType()),
        T.StructField("booking_time_diff_min", T.LongType()),
    ]
)

GRID_COLUMNS = [
    "ts", "pickup_cluster", "request_count", "mins", "hour", "day", "month",
    "dayofweek", "quarter",
]

GRID = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("pickup_cluster", T.IntegerType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("mins", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("dayofweek", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)

CALENDAR_FEATURES = ["pickup_cluster", "mins", "hour", "month", "quarter", "dayofweek"]
LAG_FEATURES = CALENDAR_FEATURES + ["lag_1", "lag_2", "lag_3"]
FULL_FEATURES = LAG_FEATURES + ["rolling_mean"]

FEATURE_SETS = {
    "calendar": CALENDAR_FEATURES,
    "lag": LAG_FEATURES,
    "full": FULL_FEATURES,
}

SUPERVISED_COLUMNS = ["ts"] + FULL_FEATURES + ["request_count"]
