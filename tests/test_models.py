"""Model invariants on planted signals: AUC above chance, monotone calibration, nearest centroids, fold order."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from ordersight.operators import metrics, models, segments
from ordersight.operators.ranking import with_position


def _planted(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a, b = rng.normal(size=2)
        y = int(1.5 * a - b + rng.normal() > 0.8)
        rows.append((f"r{i}", i, float(a), float(b), y))
    df = spark.createDataFrame(rows, "order_id string, t int, a double, b double, target int")
    return models.assemble(df, ["a", "b"])


def test_classifiers_beat_chance(spark):
    vec = _planted(spark)
    for spec in (models.LOGISTIC, models.ModelSpec("random_forest", num_trees=10, max_depth=4)):
        model = models.fit_classifier(vec, spec)
        auc = metrics.roc_auc(models.positive_probability(model, vec), "score").first()["auc"]
        assert auc > 0.7


@pytest.mark.parametrize("spec", [models.LOGISTIC, models.ModelSpec("random_forest", num_trees=2, max_depth=2)])
def test_a_fit_holds_no_second_copy_of_cached_rows(spec, spark, monkeypatch):
    rows = _planted(spark, 80).persist()
    rows.count()
    cached, make, seen = spark.sparkContext._jsc.getPersistentRDDs, models.make_estimator, []
    before = len(cached())
    monkeypatch.setattr(models, "make_estimator", lambda *given: seen.append(len(cached())) or make(*given))
    models.fit_classifier(rows, spec)
    assert seen == [before]


def test_isotonic_calibration_is_monotone_and_bounded(spark):
    vec = _planted(spark)
    model = models.fit_classifier(vec, models.LOGISTIC)
    scored = models.positive_margin(model, vec)
    iso = models.fit_isotonic(scored)
    out = models.calibrated(iso, scored).select("margin", "risk_score").orderBy("margin").collect()
    vals = [r["risk_score"] for r in out]
    assert all(0.0 <= v <= 1.0 for v in vals)
    assert all(a <= b + 1e-12 for a, b in zip(vals, vals[1:]))
    before = metrics.brier_score(scored, "score").first()["brier"]
    after = metrics.brier_score(models.calibrated(iso, scored)).first()["brier"]
    assert after <= before + 1e-12


def test_each_point_is_nearest_its_centroid(spark):
    vec = _planted(spark).select("features")
    km = segments.fit_kmeans(vec, 3, starts=2)
    centres = np.array(km.clusterCenters())
    pts = km.transform(vec).select("features", "cluster").collect()
    for r in pts:
        d = ((centres - r["features"].toArray()) ** 2).sum(axis=1)
        assert int(np.argmin(d)) == r["cluster"]


def test_segment_fits_share_their_passes(spark):
    rows = np.random.default_rng(3).uniform(size=(400, 2))
    vec = models.assemble(spark.createDataFrame(rows.tolist(), "a double, b double"), ["a", "b"]).select("features").persist()
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup(None))
    km = segments.fit_kmeans(vec, 4, starts=5)
    jobs = len(set(tracker.getJobIdsForGroup(None)) - earlier)
    alone = [KMeans(k=4, seed=models.SEED + i, maxIter=300, tol=1e-4).fit(vec) for i in range(5)]
    assert jobs < len(set(tracker.getJobIdsForGroup(None)) - earlier) - jobs
    best = min(alone, key=lambda model: model.summary.trainingCost)
    centres, expected = [sorted(map(tuple, model.clusterCenters())) for model in (km, best)]
    assert np.allclose(centres, expected, atol=1e-9)
    assert abs(segments.cost_of(km, vec) - best.summary.trainingCost) < 1e-3


def test_elbow_fits_share_their_passes(spark):
    rng = np.random.default_rng(3)
    blobs = np.vstack([rng.normal(centre, 0.1, (40, 2)) for centre in ((0, 0), (9, 0), (0, 9))])
    rows = spark.createDataFrame(blobs.tolist(), "a double, b double")
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup(None))
    costs = dict(segments.elbow(models.assemble(rows, ["a", "b"]).select("features"), range(2, 6), starts=5))
    assert len(set(tracker.getJobIdsForGroup(None)) - earlier) < 100
    parts = blobs.reshape(3, 40, 2)
    assert abs(costs[3] - ((parts - parts.mean(axis=1, keepdims=True)) ** 2).sum()) < 1e-6
    assert costs[2] > costs[3] > costs[4] > costs[5]


def test_elbow_of_fewer_different_points_than_centres(spark):
    rows = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0)] * 5, "a double, b double")
    assert segments.elbow(models.assemble(rows, ["a", "b"]).select("features"), range(2, 5), starts=3) == [(2, 0), (3, 0), (4, 0)]


def test_folds_train_only_on_earlier_rows(spark):
    vec = _planted(spark, 120)
    positioned = with_position(vec, ["t"])
    folds = models.time_series_cv(positioned, models.LOGISTIC, 3)
    assert [f["fold"] for f in folds] == [0, 1, 2]
    n = 120
    t = n // 4
    for f in folds:
        assert f["train_rows"] == n - (3 - f["fold"]) * t
        assert f["validation_rows"] == t
        assert 0.0 <= f["auc"] <= 1.0
    first = positioned.where(F.col("position") < folds[0]["train_rows"]).agg(F.max("t")).first()[0]
    assert first < folds[0]["train_rows"]
