from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from zonecast.operators import forecast as FC

COUNTS = "ts TIMESTAMP_NTZ, pickup_cluster INT, request_count BIGINT"
ORIGIN = datetime(2024, 4, 24)


def mean_scorer(df):
    return df.withColumn("prediction", F.col("rolling_mean"))


def history(values, zone=0, end=ORIGIN):
    return [(end - timedelta(minutes=30 * (len(values) - i)), zone, v) for i, v in enumerate(values)]


def test_predictions_feed_the_next_steps(spark):
    grid = spark.createDataFrame(history([9, 2, 4, 6]) + history([0, 0, 0, 8], zone=1) + [(ORIGIN, 0, 99)], COUNTS)
    got = FC.forecast_recursive(grid, ORIGIN, 3, 3, mean_scorer).orderBy("pickup_cluster", "ts").collect()
    assert [r.request_count for r in got] == pytest.approx([4, 14 / 3, 44 / 9, 8 / 3, 32 / 9, (8 + 8 / 3 + 32 / 9) / 3])
    assert [r.ts for r in got[:3]] == [ORIGIN + timedelta(minutes=30 * k) for k in range(3)]
    assert (got[1].lag_1, got[1].lag_2, got[1].lag_3) == (4.0, 6.0, 4.0)


def test_backtest_starts_anew_each_test_day(spark):
    values = [(ORIGIN - timedelta(days=1) + timedelta(minutes=30 * i), 0, i) for i in range(3 * 48)]
    got = FC.backtest_recursive(spark.createDataFrame(values, COUNTS), 2, 3, mean_scorer).orderBy("origin", "step").collect()
    assert [(r.origin.day, r.step, r.actual) for r in got] == [(24, 0, 48), (24, 1, 49), (25, 0, 96), (25, 1, 97)]
    assert [r.forecast for r in got] == pytest.approx([46, (46 + 47 + 46) / 3, 94, (94 + 95 + 94) / 3])


def test_calendar_and_lag_rules(spark):
    got = FC.forecast_calendar(spark, [0, 32], datetime(2024, 4, 2, 7, 30), 2, FC.expression_scorer(FC.calendar_rule()))
    # A Tuesday: 0.25 + hour / 32 + 1 / 16 + zone / 64.
    assert [r.request_count for r in got.orderBy("ts", "pickup_cluster").collect()] == [0.53125, 1.03125, 0.5625, 1.0625]
    row = spark.createDataFrame([(2.0, 4.0, 8.0, 16.0)], "lag_1 DOUBLE, lag_2 DOUBLE, lag_3 DOUBLE, rolling_mean DOUBLE")
    assert FC.score_with_lags(row, FC.expression_scorer(FC.lag_rule())).first().prediction == 7.0
