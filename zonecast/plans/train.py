"""Training and model-backed forecasting jobs.

Model rows (the supervised frame of a demand grid, split by day of month) are
written once per run and every fit reads that table.  Saved models, zones, grids
and forecasts are named outputs: a later job finds the current version of what
it needs, and running a job again replaces its output.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import forecast as FC
from zonecast.operators import forests as R
from zonecast.operators import grid as G
from zonecast.operators import models as M
from zonecast.operators import trees as B
from zonecast.operators import zones as Z
from zonecast.plans import clean as clean_plan
from zonecast.plans import prepare
from zonecast.sources import outputs, tables, workspace

#: Previous slots in the rolling mean of models on the given zones, and of those on fitted zones.
WINDOW, FITTED_ZONES_WINDOW = 3, 6
RUNS = (
    B.BoostedRun("calendar", "calendar", 1000, 15),
    B.BoostedRun("lag", "lag", 600, 30),
    B.BoostedRun("full", "full", 1500, 20),
)
FORESTS = (R.ForestRun("calendar", "calendar", 300, 42), R.ForestRun("lag", "lag", 500, 0))
#: The runs that forecasts use.
FORECASTERS = ("calendar", "full")
HISTORY = ("booking_requests", "pickup_zones")


def model_rows(spark: SparkSession, data_dir: str, out: str, w: int = WINDOW) -> DataFrame:
    """Supervised rows of the fixed-zone grid with their split, written under ``out`` and read back."""
    rows = G.split_by_day(G.supervised_frame(prepare.demand_grid_fixed_zones(spark, data_dir), w))
    return clean_plan.write_table(rows, f"{out}/model_rows")


def _parts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def _rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return model_rows(spark, data_dir, workspace.run_folder(spark, name))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of a least-squares fit on the calendar features."""
    train, _ = _parts(_rows(spark, data_dir, "linear"))
    feats = M.features_of("calendar")
    terms = M.linear_terms(M.fit_linear(train, feats), feats)
    return spark.createDataFrame(terms, "term STRING, coefficient DOUBLE")


def lag_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much lower the test error of a linear model is with lags and rolling mean than without."""
    rows = _rows(spark, data_dir, "gain")
    train, _ = _parts(rows)
    out = []
    for name in ("calendar", "lag", "full"):
        model = M.fit_linear(train, M.features_of(name))
        e = M.error_row(M.predict(model, rows))
        out.append((name, e["rmse_train"], e["rmse_test"]))
    base = out[0][2]
    return spark.createDataFrame(
        [(n, tr, te, 1.0 - te / base) for n, tr, te in out],
        "feature_set STRING, rmse_train DOUBLE, rmse_test DOUBLE, gain DOUBLE",
    )


def save_models(
    spark: SparkSession, rows: DataFrame, folder: str, runs: Iterable[B.BoostedRun], window: int, source: str = "rows"
) -> None:
    """Fit the runs on ``rows`` and publish each model as the current version of ``folder/<run>``.

    The fits are independent, so their stages share the cluster.  Each is saved
    after every stage under the name of its ``source`` rows, and a fit of the same
    source that was stopped goes on from there.
    """

    def fit(run: B.BoostedRun) -> None:
        unfinished = f"{folder}/{run.name}-from-{source}"
        begun = outputs.current(spark, unfinished)
        before = B.load_trees(spark, begun) if begun and outputs.holds(spark, begun, "trees") else None

        def keep(model: B.Trees) -> None:
            version = outputs.new_version(spark, unfinished)
            B.save_trees(spark, model, version)
            outputs.publish(spark, version)

        model = B.fit_boosted(*_parts(rows), M.features_of(run.feature_set), run, window, before, keep)
        version = outputs.new_version(spark, f"{folder}/{run.name}")
        B.save_trees(spark, model, version)
        outputs.publish(spark, version)
        # An empty version says that nothing is left to go on from.
        outputs.publish(spark, outputs.new_version(spark, unfinished))

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(fit, runs))


def _trained(spark: SparkSession, data_dir: str, names: tuple[str, ...], anew: bool = False) -> tuple[str, DataFrame]:
    """The folder of the models fitted on the fixed-zone grid and its model rows; fits those that no earlier job left."""
    folder = outputs.home(spark, data_dir, "models", HISTORY)
    written = outputs.current(spark, f"{folder}/rows")
    if written is None:
        written = outputs.new_version(spark, f"{folder}/rows")
        model_rows(spark, data_dir, written)
        outputs.publish(spark, written)
    rows = spark.read.parquet(f"{written}/model_rows")
    runs = [r for r in RUNS if r.name in names and (anew or outputs.current(spark, f"{folder}/{r.name}") is None)]
    save_models(spark, rows, folder, runs, WINDOW)
    return folder, rows


def _loaded(spark: SparkSession, folder: str, name: str) -> B.Trees:
    return B.load_trees(spark, outputs.required(spark, f"{folder}/{name}"))


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds and errors of the three boosted models."""
    folder, rows = _trained(spark, data_dir, tuple(r.name for r in RUNS))
    out = []
    for run in RUNS:
        model = _loaded(spark, folder, run.name)
        e = B.errors_by_split(spark, rows, model)
        out.append((run.name, run.max_rounds, run.patience, len(model), e["train"][0], e["test"][0]))
    return spark.createDataFrame(
        out, "run STRING, max_rounds INT, patience INT, best_round INT, rmse_train DOUBLE, rmse_test DOUBLE"
    )


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each feature splits a node in the trees of the boosted models, ranked."""
    folder, _ = _trained(spark, data_dir, tuple(r.name for r in RUNS))
    out = []
    for run in RUNS:
        counts = B.split_counts(spark, outputs.required(spark, f"{folder}/{run.name}")).collect()
        ranked = sorted(counts, key=lambda r: (-r["splits"], r["feature"]))
        out += [(run.name, r["feature"], r["splits"], i + 1) for i, r in enumerate(ranked)]
    return spark.createDataFrame(out, "run STRING, feature STRING, splits BIGINT, rank INT")


def _forests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[R.ForestRun, DataFrame]]:
    """Model rows of the fixed-zone grid and each forest's trees; grows those that no earlier job finished."""
    folder, rows = _trained(spark, data_dir, ())
    train, _ = _parts(rows)
    grow = lambda run: R.fit_forest(spark, train, M.features_of(run.feature_set), run, f"{folder}/forest-{run.name}")
    return rows, {run: grow(run) for run in FORESTS}


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and errors of the two random forests."""
    rows, forests = _forests(spark, data_dir)
    out = []
    for run, trees in forests.items():
        e = R.errors_by_split(trees, rows, M.features_of(run.feature_set))
        out.append((run.name, trees.count(), e["train"], e["test"]))
    return spark.createDataFrame(out, "run STRING, trees INT, rmse_train DOUBLE, rmse_test DOUBLE")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the squared error each feature's splits remove in the random forests, ranked."""
    out = []
    for run, trees in _forests(spark, data_dir)[1].items():
        shares = R.importances(trees, M.features_of(run.feature_set))
        ranked = sorted(shares.items(), key=lambda s: (-s[1], s[0]))
        out += [(run.name, name, share, i + 1) for i, (name, share) in enumerate(ranked)]
    return spark.createDataFrame(out, "run STRING, feature STRING, importance DOUBLE, rank INT")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test error of the linear, forest and boosted models on the same rows, side by side."""
    _, rows = _trained(spark, data_dir, ())
    linear = M.error_row(M.predict(M.fit_linear(_parts(rows)[0], M.features_of("calendar")), rows))
    out = [("linear", "calendar", linear["rmse_train"], linear["rmse_test"])]
    for model, report in (("forest", fit_forest), ("boosted", fit_boosted)):
        out += [(model, r["run"], r["rmse_train"], r["rmse_test"]) for r in report(spark, data_dir).collect()]
    return spark.createDataFrame(out, "model STRING, feature_set STRING, rmse_train DOUBLE, rmse_test DOUBLE")


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the calendar and the full model anew, put them in place of earlier ones and report their errors."""
    folder, rows = _trained(spark, data_dir, FORECASTERS, anew=True)
    out = []
    for name in FORECASTERS:
        model = _loaded(spark, folder, name)
        e = B.errors_by_split(spark, rows, model)
        out.append((name, len(model), e["train"][0], e["test"][0], e["train"][1]))
    return spark.createDataFrame(
        out, "model STRING, rounds INT, rmse_train DOUBLE, rmse_test DOUBLE, r2_train DOUBLE"
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved full model for the hold-out rows."""
    folder, rows = _trained(spark, data_dir, ("full",))
    model = _loaded(spark, folder, "full")
    return rows.filter(F.col("split") == "test").select(
        "ts", "pickup_cluster", "request_count", B.prediction(spark, model).alias("prediction")
    )


def run_forecast(
    spark: SparkSession, recent: DataFrame, centres: list[Z.Centre], models: str, folder: str,
    origin: datetime = prepare.FORECAST_ORIGIN, horizon: int = prepare.HORIZON,
) -> DataFrame:
    """Forecast every zone's next slots with both saved models and publish the forecasts in ``folder``.

    ``recent`` holds the clean bookings before ``origin``.  Predictions stand in
    for counts from there on.
    """
    calendar_model, full_model = (_loaded(spark, models, name) for name in FORECASTERS)
    zones = [c.zone for c in centres]
    cal = FC.forecast_calendar(spark, zones, origin, horizon, B.tree_scorer(spark, calendar_model)).select(
        F.lit("calendar").alias("method"), "ts", G.ZONE, "mins", "hour", "month", "quarter", "dayofweek",
        *[F.lit(None).cast("double").alias(c) for c in ("lag_1", "lag_2", "lag_3", "rolling_mean")],
        "request_count",
    )
    grid = G.forecast_grid(Z.assign_zones(recent, centres), zones, origin, horizon)
    rec = FC.forecast_recursive(grid, origin, horizon, full_model.window, B.tree_scorer(spark, full_model))
    version = outputs.new_version(spark, folder)
    cal.write.parquet(f"{version}/calendar")
    rec.select(F.lit("lag").alias("method"), *FC.FORECAST_COLUMNS).write.parquet(f"{version}/lag")
    outputs.publish(spark, version)
    return spark.read.parquet(f"{version}/calendar").unionByName(spark.read.parquet(f"{version}/lag"))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next three slots per zone of the given map with the saved models."""
    models, _ = _trained(spark, data_dir, FORECASTERS)
    folder = outputs.home(spark, data_dir, "forecast", (*HISTORY, "recent_bookings"))
    return run_forecast(spark, tables.recent_bookings(spark, data_dir), prepare.zone_map(spark, data_dir), models, folder)


def clean_job(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the clean bookings of the raw table as an output of ``folder``."""
    version = outputs.new_version(spark, f"{folder}/clean")
    clean_plan.write_table(clean_plan.clean_frame(spark, data_dir), f"{version}/bookings")
    outputs.publish(spark, version)


def prepare_job(spark: SparkSession, folder: str) -> None:
    """Fit zones on the clean bookings; write the zones and their demand grid as one output."""
    clean = spark.read.parquet(f"{outputs.required(spark, f'{folder}/clean')}/bookings")
    centres, _ = Z.fit_zones(clean, k=prepare.FINAL_K, seed=prepare.FINAL_SEED)
    version = outputs.new_version(spark, f"{folder}/grid")
    prepare.save_centres(spark, centres, f"{version}/zones", prepare.FINAL_K, prepare.FINAL_SEED)
    grid = prepare.write_grid(G.demand_grid(Z.assign_zones(clean, centres), [c.zone for c in centres]), f"{version}/grid")
    prepare.check_grid(grid)
    outputs.publish(spark, version)


def train_job(spark: SparkSession, folder: str, window: int = FITTED_ZONES_WINDOW) -> None:
    """Fit and save both forecasting models on the current demand grid."""
    source = outputs.required(spark, f"{folder}/grid")
    rows = workspace.materialize(G.split_by_day(G.supervised_frame(spark.read.parquet(f"{source}/grid"), window)))
    runs = [r for r in RUNS if r.name in FORECASTERS]
    save_models(spark, rows, f"{folder}/models", runs, window, source.rsplit("/", 1)[-1])


def forecast_job(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Forecast from the recent bookings with the current zones and models."""
    centres = prepare.load_centres(spark, f"{outputs.required(spark, f'{folder}/grid')}/zones")
    return run_forecast(spark, tables.recent_bookings(spark, data_dir), centres, f"{folder}/models", f"{folder}/forecast")


def raw_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four jobs from raw bookings to a forecast; each reads only what earlier ones published."""
    folder = outputs.home(spark, data_dir, "fitted-zones", ("booking_requests",))
    clean_job(spark, data_dir, folder)
    prepare_job(spark, folder)
    train_job(spark, folder)
    return forecast_job(spark, data_dir, folder)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved full model's next forecasts with the band that 95 % of its past errors stay in.

    Past errors come from replaying the forecast at every test day's start, per
    zone and step.  The band's ends are errors that occurred, without interpolation.
    """
    models, _ = _trained(spark, data_dir, FORECASTERS)
    model = _loaded(spark, models, "full")
    scorer = B.tree_scorer(spark, model)
    grid = workspace.materialize(prepare.demand_grid_fixed_zones(spark, data_dir))
    past = FC.backtest_recursive(grid, prepare.HORIZON, model.window, scorer).where("actual is not null")
    # One error per replayed day, so the lists are short however many bookings there are.
    errors = past.groupBy(G.ZONE, "step").agg(F.sort_array(F.collect_list(F.col("actual") - F.col("forecast"))).alias("e"))
    origin = prepare.FORECAST_ORIGIN
    recent = Z.assign_zones(tables.recent_bookings(spark, data_dir), centres := prepare.zone_map(spark, data_dir))
    days = G.forecast_grid(recent, [c.zone for c in centres], origin, prepare.HORIZON)
    ahead = FC.forecast_recursive(days, origin, prepare.HORIZON, model.window, scorer).select(
        "ts", G.ZONE, (F.timestamp_diff("MINUTE", G.ntz(origin), F.col("ts")) / 30).cast("int").alias("step"), "request_count"
    )
    n = F.coalesce(F.size("e"), F.lit(0))
    at = {"lower": F.ceil(n / 40), "upper": F.ceil(39 * n / 40)}
    return ahead.join(errors, [G.ZONE, "step"], "left").select(
        "ts", G.ZONE, "step", F.when(F.col("e").isNull(), 0).otherwise(n).cast("bigint").alias("n"), "request_count",
        *[F.when(F.col("e").isNotNull(), F.col("request_count") + F.get("e", i - 1)).alias(c) for c, i in at.items()],
    )
