import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from zonecast.plans import train as jobs


def _rows(spark, n=500):
    """Demand that depends on whether b is above 2 and a above 45, with noise; c says nothing."""
    rng = random.Random(4)
    made = [(rng.randint(0, 90), rng.randint(0, 12) / 3, 5) for _ in range(n)]
    return spark.createDataFrame(
        [(a, b, c, 6 * (b > 2) + 3 * (a > 45) + rng.randint(0, 2), rng.choice(["train", "test"])) for a, b, c in made],
        "a INT, b DOUBLE, c INT, request_count INT, split STRING",
    )


def _best(x, y, n, rows):
    """Least squared error that one split of ``rows`` leaves, by trying all."""
    off = lambda m: (n[m] * (y[m] - np.average(y[m], weights=n[m])) ** 2).sum()
    sides = [(rows & (x[:, f] <= v), rows & (x[:, f] > v)) for f in range(x.shape[1]) for v in np.unique(x[rows, f])[:-1]]
    return min(off(a) + off(b) for a, b in sides)


def test_models_side_by_side(spark, scratch, monkeypatch):
    """Small settings on small rows: six runs, the linear one as in the report on lag features."""
    features = jobs.M.features_of("full")
    made = [F.pmod(F.xxhash64("id", F.lit(c)), F.lit(5)).cast("int").alias(c) for c in features]
    split = F.when(F.col("id") % 4 == 0, "test").otherwise("train").alias("split")
    rows = spark.range(400).select(*made, split).withColumn("request_count", F.col("hour") + F.col("lag_1"))
    monkeypatch.setattr(jobs, "model_rows", lambda spark, data_dir, out: jobs.clean_plan.write_table(rows, f"{out}/model_rows"))
    monkeypatch.setattr(jobs, "FORESTS", tuple(replace(f, trees=2, depth=4) for f in jobs.FORESTS))
    monkeypatch.setattr(jobs, "RUNS", tuple(replace(r, max_rounds=2) for r in jobs.RUNS))
    monkeypatch.setattr(jobs.outputs, "home", lambda *args: scratch)
    got = {(r["model"], r["feature_set"]): r for r in jobs.compare_models(spark, "").collect()}
    assert list(got) == [
        ("linear", "calendar"), ("forest", "calendar"), ("forest", "lag"), ("boosted", "calendar"), ("boosted", "lag"), ("boosted", "full")
    ]
    assert got["linear", "calendar"]["rmse_test"] == pytest.approx(jobs.lag_feature_gain(spark, "").first()["rmse_test"])
    ranked = jobs.feature_importance(spark, "").where("run = 'lag'").orderBy("rank").collect()
    assert {r["feature"] for r in ranked[:2]} == {"hour", "lag_1"} and sum(r["importance"] for r in ranked) == pytest.approx(1)
