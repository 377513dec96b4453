from datetime import datetime, timedelta

import pytest

from zonecast.operators import grid as G

BOOKINGS = "ts TIMESTAMP_NTZ, number BIGINT, pickup_cluster INT"
COUNTS = "ts TIMESTAMP_NTZ, pickup_cluster INT, request_count BIGINT"
MIDNIGHT = datetime(2024, 4, 1)


def slots(values, zone=0, start=MIDNIGHT):
    return [(start + timedelta(minutes=30 * i), zone, v) for i, v in enumerate(values)]


def test_every_zone_has_a_row_in_every_slot_of_whole_days(spark):
    rows = [
        (datetime(2024, 3, 31, 7, 29, 59), 1, 1),
        (datetime(2024, 3, 31, 7, 30), 1, 1),
        (datetime(2024, 3, 31, 7, 59, 59), 2, 1),
        (datetime(2024, 4, 1, 23, 59), 3, 0),
    ]
    grid = G.demand_grid(spark.createDataFrame(rows, BOOKINGS), [0, 1, 2]).persist()
    got = {(r.ts, r.pickup_cluster): r for r in grid.collect()}
    assert len(got) == grid.count() == 2 * 48 * 3
    assert min(got)[0] == datetime(2024, 3, 31) and max(got)[0] == datetime(2024, 4, 1, 23, 30)
    assert {k: r.request_count for k, r in got.items() if r.request_count} == {
        (datetime(2024, 3, 31, 7), 1): 1,
        (datetime(2024, 3, 31, 7, 30), 1): 2,
        (datetime(2024, 4, 1, 23, 30), 0): 1,
    }
    # A Sunday in the first quarter and a Monday in the second.
    sunday, monday = got[datetime(2024, 3, 31, 7, 30), 1], got[datetime(2024, 4, 1, 23, 30), 0]
    assert (sunday.mins, sunday.hour, sunday.day, sunday.month, sunday.dayofweek, sunday.quarter) == (30, 7, 31, 3, 6, 1)
    assert (monday.mins, monday.hour, monday.day, monday.month, monday.dayofweek, monday.quarter) == (30, 23, 1, 4, 0, 2)

    assert tuple(G.grid_check(grid).first()) == (288, 96, 3, 288, True)
    assert not G.grid_check(grid.filter("not (hour = 7 and pickup_cluster = 1)")).first().ok
    assert not G.grid_check(grid.unionByName(grid.limit(1))).first().ok


def test_forecast_grid_ends_with_the_last_future_slot(spark):
    rows = [(MIDNIGHT + timedelta(hours=h), 1, 4) for h in (1, 2, 3)]
    got = G.forecast_grid(spark.createDataFrame(rows, BOOKINGS), [4], MIDNIGHT + timedelta(hours=2), 2).collect()
    assert sorted((r.ts.hour, r.ts.minute, r.request_count) for r in got) == [(1, 0, 1), (1, 30, 0), (2, 0, 0), (2, 30, 0)]


def test_lags_and_rolling_mean_stay_in_their_zone_and_in_the_past(spark):
    grid = G.with_slot_calendar(spark.createDataFrame(slots([1, 2, 6, 4, 5]) + slots([10, 20, 60, 40, 50], zone=1), COUNTS))
    means = {(r.ts, r.pickup_cluster, r.w): r.rolling_mean for r in G.with_rolling_means(grid, (3, 4)).collect()}
    times = [t for t, _, _ in slots(range(5))]
    assert [means[t, 0, 3] for t in times] == [None, None, None, 3.0, 4.0]
    assert [means[t, 1, 4] for t in times] == [None, None, None, None, 32.5]

    lags = {r.ts: (r.lag_1, r.lag_2, r.lag_3) for r in G.lag_features(grid).filter("pickup_cluster = 0").collect()}
    assert [lags[t] for t in times[:4]] == [(None, None, None), (1, None, None), (2, 1, None), (6, 2, 1)]

    # A slot that stands twice counts once.
    doubled = grid.unionByName(grid.filter("hour = 1"))
    for frame in (grid, doubled):
        got = sorted(
            (r.pickup_cluster, r.request_count, r.lag_1, r.lag_2, r.lag_3, r.rolling_mean)
            for r in G.supervised_frame(frame, 3).collect()
        )
        assert got == [(0, 4, 6, 2, 1, 3), (0, 5, 4, 6, 2, 4), (1, 40, 60, 20, 10, 30), (1, 50, 40, 60, 20, 40)]


@pytest.mark.parametrize("w, rows", [(2, 5), (3, 5), (6, 2)])
def test_rows_without_all_features_are_left_out(spark, w, rows):
    grid = G.with_slot_calendar(spark.createDataFrame(slots(range(8)), COUNTS))
    assert G.supervised_frame(grid, w).count() == rows


def test_split_and_slices_by_time(spark):
    edge = spark.createDataFrame(slots([1, 2, 3], start=datetime(2024, 4, 23, 23, 30)), COUNTS)
    assert [r.split for r in G.split_by_day(edge).orderBy("ts").collect()] == ["train", "test", "test"]
    parts = G.time_slice(edge, datetime(2024, 4, 24), datetime(2024, 4, 24, 0, 30)).collect()
    assert sorted((r.part, r.request_count) for r in parts) == [("at", 3), ("from", 2), ("from", 3)]


def test_the_first_grid_wins_and_predictions_replace_counts(spark):
    first = spark.createDataFrame(slots([1, 2]), COUNTS)
    second = spark.createDataFrame(slots([9, 9, 9]), COUNTS)
    both = G.union_dedup(first, second)
    assert [r.request_count for r in both.orderBy("ts").collect()] == [1, 2, 9]
    predicted = spark.createDataFrame([(MIDNIGHT, 0, 7.5), (MIDNIGHT, 1, 8.5)], "ts TIMESTAMP_NTZ, pickup_cluster INT, request_count DOUBLE")
    assert [r.request_count for r in G.overwrite_slot(both, predicted).orderBy("ts").collect()] == [7.5, 2.0, 9.0]
