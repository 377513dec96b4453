"""Reading the input tables of a data folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast import schemas

_SCHEMAS = {
    "booking_requests": schemas.RAW_BOOKINGS,
    "live_requests": schemas.LIVE_REQUESTS,
    "recent_bookings": schemas.RECENT_BOOKINGS,
    "pickup_zones": schemas.PICKUP_ZONES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema.

    The schema is given to the reader, so nothing is inferred and the scan
    only decodes the columns a plan keeps.
    """
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def booking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_requests")


def live_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_requests")


def recent_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recent_bookings")


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pickup_zones")
