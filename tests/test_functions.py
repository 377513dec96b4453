from datetime import datetime

from pyspark.sql import functions as F

from zonecast.functions import calendar, geodesy, parsing


def test_customer_id_parses_integers_and_whole_numerals(spark):
    rows = [
        ("12",), (" 12 ",), ("+12",), ("-7",), ("12.0",), ("1.2e1",), ("12.5",),
        ("abc",), ("",), (None,), ("99999999999999999999",), (".5",), ("1e400",),
    ]
    df = spark.createDataFrame(rows, "t STRING")
    got = [r[0] for r in df.select(parsing.customer_id(F.col("t"))).collect()]
    assert got == [12, 12, 12, -7, 12, 12, None, None, None, None, None, None, None]


def test_wallclock_timestamp_rejects_other_shapes(spark):
    rows = [("2024-04-01 07:05:09",), ("2024-02-30 00:00:00",), ("2024-04-01T07:05:09",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t STRING")
    got = [r[0] for r in df.select(parsing.wallclock_timestamp(F.col("t"))).collect()]
    assert got == [datetime(2024, 4, 1, 7, 5, 9), None, None, None, None]


def test_floor_to_slot_and_epoch(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 4, 1, 7, 29, 59),), (datetime(2024, 4, 1, 7, 59, 59, 900000),), (datetime(1970, 1, 1, 0, 0, 1),)],
        "ts TIMESTAMP_NTZ",
    )
    got = df.select(calendar.floor_to_slot(F.col("ts")), calendar.epoch_seconds(F.col("ts"))).collect()
    assert [r[0] for r in got] == [datetime(2024, 4, 1, 7, 0), datetime(2024, 4, 1, 7, 30), datetime(1970, 1, 1)]
    assert got[2][1] == 1


def test_nearly_antipodal_distance_is_the_shortest_way_over_a_middle_meridian(spark):
    pairs = [(12.97, 77.59, -12.9, -102.3), (0.0, 0.0, 0.0, 179.7), (30.0, 10.0, -30.0, -170.0), (0.0, 0.0, 0.5, 179.7), (45.0, 0.0, -44.9, 179.9)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a double, b double, c double, d double")
    whole = geodesy.with_geodesic_metres(rows, "m", "a", "b", "c", "d")
    # Every way from one point to the other crosses the meridian halfway between them, on one side or the other.
    middle = F.col("b") + F.pmod(F.col("d") - F.col("b"), F.lit(360.0)) / 2
    ways = rows.withColumn("lat", F.explode(F.expr("transform(sequence(-4500, 4500), x -> x / 50D)"))).withColumn(
        "lng", F.explode(F.array(middle, middle + 180))
    )
    ways = geodesy.with_geodesic_metres(geodesy.with_geodesic_metres(ways, "m1", "a", "b", "lat", "lng"), "m2", "lat", "lng", "c", "d")
    shortest = {r["i"]: r["m"] for r in ways.groupBy("i").agg(F.min(F.col("m1") + F.col("m2")).alias("m")).collect()}
    for r in whole.collect():
        assert abs(r["m"] - shortest[r["i"]]) < 2, r


def test_distance_is_null_only_without_valid_coordinates(spark):
    rows = spark.createDataFrame(
        [(None, 1.0), (float("nan"), 1.0), (91.0, 1.0), (10.0, float("inf")), (10.0, 20.0)], "lat double, lng double"
    ).selectExpr("*", "10D as lat2", "20D as lng2")
    got = [r["m"] for r in geodesy.with_geodesic_metres(rows, "m", "lat", "lng", "lat2", "lng2").collect()]
    assert got == [None] * 4 + [0.0]


def test_the_plan_of_a_distance_stays_small_enough_to_be_compiled(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    far = geodesy.with_trip_km(rows, "km", "a", "b", "c", "d").where("km > 5")
    plan = far._jdf.queryExecution().executedPlan().toString()
    assert len(plan) < 5_000 and plan.count("metres(") <= 2
    assert far.first()["km"] == 111.32
