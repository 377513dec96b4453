from datetime import datetime, timedelta

import numpy as np
import pytest

from zonecast import schemas
from zonecast.operators import cleaning as C
from zonecast.operators import reports as R

MIDNIGHT = datetime(2024, 4, 1)
CITY, STATE, COUNTRY, ABROAD = (12.97, 77.59), (12.3, 76.6), (28.6139, 77.2090), (51.5, -0.1)
NEARBY = (12.93, 77.62)


def test_funnel_names_the_first_rule_that_removes_a_row(spark):
    rows = [
        (1, "2024-04-01 00:00:00", "1", *CITY, *NEARBY),  # replaced by the next row
        (2, "2024-04-01 00:00:00", "1", *CITY, *NEARBY),
        (3, "2024-04-01 00:00:00", "abc", *CITY, *NEARBY),
        (4, "2024-04-01 08:00:00", "2", *CITY, *NEARBY),
        (5, "2024-04-01 08:30:00", "2", *CITY, *NEARBY),  # the same pickup again
        (6, "2024-04-01 08:00:00", "3", *CITY, *NEARBY),
        (7, "2024-04-01 08:05:00", "3", *NEARBY, *CITY),  # five minutes later
        (8, "2024-04-01 08:00:00", "4", *CITY, *CITY),
        (9, "2024-04-01 08:00:00", "5", *CITY, *ABROAD),
        (10, "2024-04-01 08:00:00", "6", *CITY, *COUNTRY),  # over 1,700 km
    ]
    labelled = C.label_rejects_with_clean(spark.createDataFrame(rows, schemas.RAW_BOOKINGS)).persist()
    assert {r.seq: r.reason for r in labelled.collect()} == {
        1: "duplicate", 2: None, 3: "incomplete", 4: None, 5: "rebooking", 6: None, 7: "rapid_repeat",
        8: "short_trip", 9: "outside_country", 10: "far_outlier",
    }
    funnel = R.cleaning_funnel(labelled).orderBy("step").collect()
    assert [r.removed for r in funnel] == [0] + [1] * 7
    assert [r.remaining for r in funnel] == [10, 9, 8, 7, 6, 5, 4, 3]


def test_region_audit_counts_trips_and_customers(spark):
    trips = [(1, *CITY, *CITY), (1, *CITY, *STATE), (2, *COUNTRY, *CITY), (2, *ABROAD, *COUNTRY), (3, *ABROAD, *CITY)]
    df = spark.createDataFrame(trips, "number BIGINT, pick_lat DOUBLE, pick_lng DOUBLE, drop_lat DOUBLE, drop_lng DOUBLE")
    assert {r[0]: tuple(r)[1:] for r in R.region_audit(df).collect()} == {
        "country": (2, 0, 2, 2, 0), "state": (3, 1, 3, 2, 1), "city": (3, 2, 4, 2, 2),
    }


def test_null_profile_and_histograms(spark):
    df = spark.createDataFrame([(None, 1.0), ("a", float("nan")), ("b", None)], "ts STRING, pick_lat DOUBLE")
    got = {r.column_name: (r.rows, r.missing) for r in R.null_profile({"raw": df}, ("ts", "pick_lat")).collect()}
    assert got == {"ts": (3, 1), "pick_lat": (3, 2), "*": (3, 3)}
    gaps = spark.createDataFrame([(59, 0), (60, 1), (60, 1)], "booking_time_diff_min BIGINT, booking_time_diff_hr BIGINT")
    assert sorted(map(tuple, R.gap_histogram(gaps).collect())) == [("hr", 0, 1), ("hr", 1, 2), ("min", 59, 1), ("min", 60, 2)]
    trips = spark.createDataFrame([(0.0,), (0.5,), (0.5,), (0.51,), (None,)], "geodesic_distance DOUBLE")
    assert sorted(map(tuple, R.short_trip_histogram(trips).collect())) == [(0.0, 1), (0.5, 2)]


@pytest.fixture(scope="module")
def bookings(spark):
    """Zone 0: customers 1 to 12 once each and customer 1 eight times more; zone 1: one booking on the next day."""
    rows = [(MIDNIGHT + timedelta(minutes=i), c, 0, float(i + 1)) for i, c in enumerate([*range(1, 13), *[1] * 8])]
    rows.append((MIDNIGHT + timedelta(days=1), 2, 1, 5.0))
    return spark.createDataFrame(rows, "ts TIMESTAMP_NTZ, number BIGINT, pickup_cluster INT, geodesic_distance DOUBLE")


def test_customers_and_zone_loads(spark, bookings):
    top = R.busiest_customers(bookings, 3).orderBy("rank").collect()
    assert [(r.rank, r.number, r.bookings) for r in top] == [(1, 1, 9), (2, 2, 2), (3, 3, 1)]
    assert top[0].share == pytest.approx(9 / 21) and top[1].last_ts == MIDNIGHT + timedelta(days=1)

    zones = spark.createDataFrame([(0,), (1,), (2,)], "pickup_cluster INT")
    load = {r[0]: tuple(r)[1:] for r in R.zone_load_summary(bookings, zones).collect()}
    assert load == {0: (20, 12, 10.5, 20 / 21), 1: (1, 1, 5.0, 1 / 21), 2: (0, 0, None, 0.0)}

    days = {(MIDNIGHT.date(), 0, 20, 12), (MIDNIGHT.date() + timedelta(days=1), 1, 1, 1)}
    assert set(map(tuple, R.daily_zone_demand(bookings).collect())) == days
    assert set(map(tuple, R.approx_distinct_customers(bookings).collect())) == days

    quantiles = {(r.pickup_cluster, r.p): (r.n, r.distance_km) for r in R.approx_trip_distance_quantiles(bookings).collect()}
    assert quantiles[0, 0.5] == (20, 10.0) and quantiles[0, 0.9] == (20, 18.0) and quantiles[1, 0.99] == (1, 5.0)


def _grid(spark, series):
    rows = [(MIDNIGHT + timedelta(minutes=30 * i), z, v) for z, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ts TIMESTAMP_NTZ, pickup_cluster INT, request_count BIGINT")


def test_peaks_and_profile(spark):
    grid = _grid(spark, {0: [3, 5, 5, 1]}).selectExpr("*", "0 as dayofweek", "hour(ts) as hour", "0 as mins")
    peaks = R.peak_slots_per_zone(grid, 3).orderBy("rank").collect()
    assert [(r.ts.hour, r.ts.minute, r.request_count) for r in peaks] == [(0, 30, 5), (1, 0, 5), (0, 0, 3)]
    assert {r.hour: (r.slots, r.mean_requests) for r in R.demand_profile(grid).collect()} == {0: (2, 4.0), 1: (2, 3.0)}


def test_autocorrelations_by_hand(spark):
    rows = R.acf(_grid(spark, {0: [1, 2, 3, 4], 1: [6, 6, 6, 6]}), 3).persist()
    got = {(r.pickup_cluster, r.lag): r for r in rows.collect()}
    # Deviations -1.5, -0.5, 0.5, 1.5 have squares that add up to 5.
    assert [got[0, k].acf for k in range(4)] == pytest.approx([1.0, 0.25, -0.3, -0.45])
    assert [got[0, k].band for k in range(3)] == pytest.approx([0.0, 0.98, 1.96 * (1.125 / 4) ** 0.5])
    assert [got[1, k].acf for k in range(4)] == [None] * 4

    partial = {r.lag: r for r in R.pacf(rows.filter("pickup_cluster = 0")).collect()}
    r = [1.0, 0.25, -0.3, -0.45]
    for k in (1, 2, 3):
        # The last coefficient of the best linear forecast from k values.
        table = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        assert partial[k].pacf == pytest.approx(np.linalg.solve(table, r[1 : k + 1])[-1])
        assert partial[k].band == pytest.approx(0.98)
