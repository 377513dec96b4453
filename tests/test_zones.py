import random

import pytest

from zonecast.operators import zones as Z


def test_the_nearest_centre_wins_and_ties_go_to_the_lower_id(spark):
    centres = [Z.Centre(7, 0.0, 2.0), Z.Centre(3, 0.0, 0.0), Z.Centre(5, 10.0, 10.0)]
    points = spark.createDataFrame([(0.0, 0.9), (0.0, 1.0), (0.0, 1.1), (8.0, 8.0)], "pick_lat DOUBLE, pick_lng DOUBLE")
    assert [r.pickup_cluster for r in Z.assign_zones(points, centres).collect()] == [3, 3, 7, 5]


def test_labels_need_no_larger_plan_for_more_centres(spark):
    points = spark.createDataFrame([(0.0, 7.2), (None, 1.0), (float("nan"), 1.0)], "pick_lat DOUBLE, pick_lng DOUBLE")
    labelled = [Z.assign_zones(points, [Z.Centre(i, 0.0, float(i)) for i in range(n)]) for n in (10, 1000)]
    few, many = (len(d._jdf.queryExecution().optimizedPlan().toString()) for d in labelled)
    assert many < few + 50
    assert [r.pickup_cluster for r in labelled[1].collect()] == [7, 0, 0]


def test_spacing_of_three_centres_on_the_equator(spark):
    zones = Z.centres_frame(spark, [Z.Centre(0, 0.0, 0.0), Z.Centre(1, 0.0, 0.01), Z.Centre(2, 0.0, 1.0)])
    got = Z.zone_spacing(zones).first()
    # A hundredth of a degree is 1,113.195 m; partners within two miles: 1, 1, 0, and beyond: 1, 1, 2.
    assert (got.zones, got.near_avg, got.far_avg, got.min_ok) == (3, 1, 2, False)
    assert got.min_miles == pytest.approx(1113.1949 / 1609.34, rel=1e-6)


def test_fitted_zones_are_the_means_of_separate_groups(spark):
    rows = [(c + d, 2 * c - d) for c in (1.0, 20.0, 40.0) for d in (-0.01, 0.0, 0.01)] + [(40.0, 80.0)]
    centres, report = Z.fit_zones(spark.createDataFrame(rows, "pick_lat DOUBLE, pick_lng DOUBLE"), k=3)
    assert [(c.zone, round(c.lat, 6), round(c.lng, 6)) for c in centres] == [(0, 1.0, 2.0), (1, 20.0, 40.0), (2, 40.0, 80.0)]
    assert [r.bookings for r in report.orderBy("pickup_cluster").collect()] == [3, 3, 4]


def test_the_sweep_reports_the_best_of_several_fits(spark):
    rng = random.Random(1)
    points = spark.createDataFrame([(rng.random(), rng.random()) for _ in range(80)], "pick_lat DOUBLE, pick_lng DOUBLE").coalesce(1)
    single, best = (
        Z.zone_spacing(Z.centres_frame(spark, Z.fit_kmeans_centres(points, 9, 0, starts=n))).first().min_miles
        for n in (1, Z.ZONE_FIT_STARTS)
    )
    assert single != pytest.approx(best)
    assert Z.zone_sweep(points, ks=(9,)).first().min_miles == pytest.approx(best)


def test_fits_of_several_sizes_share_their_passes(spark, monkeypatch):
    monkeypatch.setattr(Z, "MOST_CELLS", 50)
    rng = random.Random(3)
    made = [(rng.gauss(13, 0.1), rng.gauss(77, 0.1)) for _ in range(600)]
    points = spark.createDataFrame(made, "pick_lat DOUBLE, pick_lng DOUBLE").coalesce(2)
    passes, one_pass = [], Z._means
    monkeypatch.setattr(Z, "_means", lambda rows, fits: passes.append(set(fits)) or one_pass(rows, fits))
    fits = Z.fit_kmeans(points, (4, 7), 0, starts=3)
    assert passes[0] == {4, 7} and len(passes) <= 100
    for k, centres in fits.items():
        # Each centre is the mean of the points nearest to it, though the fit started from coarse cells.
        own = {c.zone: [] for c in centres}
        for at in made:
            own[min(centres, key=lambda c: (at[0] - c.lat) ** 2 + (at[1] - c.lng) ** 2).zone].append(at)
        assert len(centres) == k
        for c in centres:
            assert [sum(v) / len(v) for v in zip(*own[c.zone], strict=True)] == pytest.approx([c.lat, c.lng], abs=1e-6)


def test_a_pass_over_all_points_serves_several_steps(spark, monkeypatch):
    monkeypatch.setattr(Z, "MOST_CELLS", 200)
    rng = random.Random(4)
    points = spark.createDataFrame([(rng.random(), rng.random()) for _ in range(5000)], "pick_lat DOUBLE, pick_lng DOUBLE").coalesce(2)
    passes, one_pass = [], Z._means
    monkeypatch.setattr(Z, "_means", lambda rows, fits: passes.append(set(fits)) or one_pass(rows, fits))
    fitted = {}
    for between in (5000, 300):
        monkeypatch.setattr(Z, "OPEN_POINTS", between, raising=False)
        passes.clear()
        centres = Z.fit_kmeans_centres(points, 8, 0)
        fitted[between] = len(passes), [at for c in centres for at in (c.lat, c.lng)]
    # However few points a task goes on with, the steps are the same.
    assert fitted[5000][0] == 1 < fitted[300][0] < 20
    assert fitted[5000][1] == pytest.approx(fitted[300][1], abs=1e-9)
