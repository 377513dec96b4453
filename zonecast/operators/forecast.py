"""Forecasting demand per zone: calendar scoring, one-step and recursive forecasts.

A *scorer* is any function that takes a DataFrame of feature columns and
returns it with a ``prediction`` column: a fixed column expression or a
fitted MLlib pipeline (see ``zonecast.operators.models.model_scorer``).

The recursive forecast keeps one row per zone (or per origin and zone in a
backtest) holding its most recent values, newest first.  Each step builds
the step's lags and rolling mean from those values, scores every zone at
once, and shifts the prediction in.  Steps depend on each other, so the
loop runs on the driver, but each step is one distributed transform over
all zones and origins.
"""

from __future__ import annotations

from datetime import datetime
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions import calendar
from zonecast.operators.grid import ZONE, ntz, with_slot_calendar
from zonecast.sources import workspace

Scorer = Callable[[DataFrame], DataFrame]

FORECAST_COLUMNS = [
    "ts", ZONE, "mins", "hour", "month", "quarter", "dayofweek",
    "lag_1", "lag_2", "lag_3", "rolling_mean", "request_count",
]


def expression_scorer(expr: Column) -> Scorer:
    """A scorer that evaluates a fixed column expression."""

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", expr.cast("double"))

    return score


def calendar_rule() -> Column:
    """A fixed calendar scorer: 0.25 + hour/32 + dayofweek/16 + zone/64."""
    return F.lit(0.25) + F.col("hour") / 32 + F.col("dayofweek") / 16 + F.col(ZONE) / 64


def lag_rule() -> Column:
    """A fixed lag scorer: 1 + lag_1/2 + lag_2/4 + lag_3/8 + 3 rolling_mean/16."""
    return (
        F.lit(1.0) + F.col("lag_1") / 2 + F.col("lag_2") / 4 + F.col("lag_3") / 8
        + 3 * F.col("rolling_mean") / 16
    )


def future_slots(spark, zone_ids: list[int], origin: datetime, horizon: int) -> DataFrame:
    """One row per zone and future slot from ``origin``, with slot calendar fields."""
    steps = spark.range(horizon).select(
        F.col("id").cast("int").alias("step"),
        calendar.add_slots(ntz(origin), F.col("id")).alias("ts"),
    )
    zones = F.array(*[F.lit(int(z)) for z in zone_ids])
    return with_slot_calendar(steps.select("step", "ts", F.explode(zones).alias(ZONE)))


def forecast_calendar(spark, zone_ids: list[int], origin: datetime, horizon: int, scorer: Scorer) -> DataFrame:
    """Score every zone's future slots from calendar fields alone."""
    scored = scorer(future_slots(spark, zone_ids, origin, horizon))
    return scored.select(
        "ts", ZONE, "mins", "hour", "day", "month", "dayofweek", "quarter",
        F.col("prediction").alias("request_count"),
    )


def score_with_lags(frame: DataFrame, scorer: Scorer) -> DataFrame:
    """One-step predictions for model rows that already carry their features."""
    return scorer(frame)


def recent_values(grid: DataFrame, origins: DataFrame, depth: int, keys=("origin",)) -> DataFrame:
    """Per origin and zone, the counts of the ``depth`` slots before the origin.

    ``origins`` has one row per origin (column ``origin``); the result has
    ``r1`` (the slot just before) to ``r<depth>``, null where the grid has
    no such slot.
    """
    wanted = origins.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("_k"),
    ).withColumn("ts", calendar.add_slots(F.col("origin"), -F.col("_k")))
    hist = grid.select("ts", ZONE, F.col("request_count").cast("double").alias("_v")).join(wanted, "ts")
    return hist.groupBy(*keys, ZONE).agg(
        *[F.max(F.when(F.col("_k") == k, F.col("_v"))).alias(f"r{k}") for k in range(1, depth + 1)]
    )


def settle(state: DataFrame) -> DataFrame:
    """Checkpoint the starting state to the shared folder, cutting its lineage.

    The state is one row per origin and zone, so the write is small, and the
    steps that follow never recompute the grid behind it.
    """
    workspace.checkpoint_root(state.sparkSession)
    return state.checkpoint(eager=True)


def recursive_steps(state: DataFrame, steps: int, w: int, scorer: Scorer, keys=("origin",)) -> DataFrame:
    """Run the recursive forecast from per-key recent values ``r1..r<depth>``.

    Step s scores slot origin + s: lag_k is the value k slots earlier and
    rolling_mean the mean of the ``w`` values before, where values from the
    origin on are earlier predictions.  Returns one row per key, zone and
    step with the features and ``request_count``, the prediction.
    """
    depth = max(3, w)
    outputs = []
    cur = state
    for s in range(steps):
        feats = cur.select(
            *keys, ZONE,
            *[F.col(f"r{k}") for k in range(1, depth + 1)],
            F.lit(s).alias("step"),
            calendar.add_slots(F.col("origin"), s).alias("ts"),
        )
        feats = with_slot_calendar(feats).select(
            "*",
            *[F.col(f"r{k}").alias(f"lag_{k}") for k in (1, 2, 3)],
            (sum((F.col(f"r{k}") for k in range(1, w + 1)), F.lit(0.0)) / w).alias("rolling_mean"),
        )
        scored = scorer(feats)
        outputs.append(scored.drop(*[f"r{k}" for k in range(1, depth + 1)]))
        cur = scored.select(
            *keys, ZONE,
            F.col("prediction").alias("r1"),
            *[F.col(f"r{k}").alias(f"r{k + 1}") for k in range(1, depth)],
        )
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out.withColumn("request_count", F.col("prediction"))


def forecast_recursive(grid: DataFrame, origin: datetime, steps: int, w: int, scorer: Scorer) -> DataFrame:
    """Forecast ``steps`` slots from ``origin`` per zone, feeding predictions back."""
    spark = grid.sparkSession
    origins = spark.range(1).select(ntz(origin).alias("origin"))
    state = settle(recent_values(grid.filter(F.col("ts") < ntz(origin)), origins, max(3, w)))
    return recursive_steps(state, steps, w, scorer).select(*FORECAST_COLUMNS)


def backtest_recursive(grid: DataFrame, steps: int, w: int, scorer: Scorer, first_test_day: int = 24) -> DataFrame:
    """Replay the recursive forecast from 00:00 of every test day and attach actuals.

    All origins run together: the state has one row per origin and zone, so
    every step is a single transform however many days are replayed.
    """
    days = grid.select(F.to_date("ts").alias("d")).distinct().filter(F.dayofmonth("d") >= first_test_day)
    origins = days.select(F.col("d").cast("timestamp_ntz").alias("origin"))
    state = settle(recent_values(grid, origins, max(3, w)))
    fc = recursive_steps(state, steps, w, scorer)
    actual = grid.select("ts", ZONE, F.col("request_count").alias("actual"))
    return fc.join(actual, ["ts", ZONE], "left").select(
        "origin", F.col("step").cast("int"), "ts", ZONE, "actual", F.col("prediction").alias("forecast")
    )


def error_by_split(scored: DataFrame, by=("split",)) -> DataFrame:
    """rows, rmse, bias and mean actual of ``prediction`` against ``request_count``."""
    err = F.col("prediction") - F.col("request_count")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.avg("request_count").alias("mean_actual"),
    )
