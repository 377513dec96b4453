"""Forecast jobs with fixed scorers over a folder of tables.

The fixed scorers make every forecast exactly checkable; the same code runs
with a fitted model as the scorer in ``zonecast.plans.train``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import forecast as FC
from zonecast.operators import grid as G
from zonecast.plans import prepare
from zonecast.schemas import SUPERVISED_COLUMNS

ORIGIN = prepare.FORECAST_ORIGIN
HORIZON = prepare.HORIZON
WINDOW = 3


def forecast_calendar(spark: SparkSession, data_dir: str, origin: datetime = ORIGIN, horizon: int = HORIZON) -> DataFrame:
    zone_ids = [c.zone for c in prepare.zone_map(spark, data_dir)]
    return FC.forecast_calendar(spark, zone_ids, origin, horizon, FC.expression_scorer(FC.calendar_rule()))


def forecast_recursive(spark: SparkSession, data_dir: str, origin: datetime = ORIGIN, horizon: int = HORIZON) -> DataFrame:
    grid = prepare.densify_demand(spark, data_dir, origin, horizon)
    return FC.forecast_recursive(grid, origin, horizon, WINDOW, FC.expression_scorer(FC.lag_rule()))


def score_with_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = prepare.supervised_frame(spark, data_dir, WINDOW)
    return FC.score_with_lags(frame, FC.expression_scorer(FC.lag_rule())).select(*SUPERVISED_COLUMNS, "prediction")


def backtest_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = prepare.demand_grid_fixed_zones(spark, data_dir)
    return FC.backtest_recursive(grid, HORIZON, WINDOW, FC.expression_scorer(FC.lag_rule()))


def _scored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = G.split_by_day(prepare.supervised_frame(spark, data_dir, WINDOW))
    return FC.expression_scorer(FC.lag_rule())(frame)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.error_by_split(_scored_split(spark, data_dir)).select("split", "rows", "rmse")


def zone_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.error_by_split(_scored_split(spark, data_dir), by=(G.ZONE, "split")).select(
        G.ZONE, "split", "rows", "rmse", "bias", "mean_actual"
    )
