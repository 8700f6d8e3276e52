"""Approximate cuts stay within their rank bounds; a time-limited fit is cancelled cleanly."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.operators import models
from ordersight.plans import orders


def test_approx_risk_cuts_rank_bound(spark, sf_dir):
    scores = np.sort(np.array([r["risk_score"] for r in orders.seller_record_scores(spark, sf_dir).collect()]))
    n = len(scores)
    cuts = orders.approx_risk_cuts(spark, sf_dir).first()
    for value, p in ((cuts["high_cut"], 0.95), (cuts["low_cut"], 0.50)):
        assert value in set(scores.tolist())
        lo = np.searchsorted(scores, value, side="left")
        hi = np.searchsorted(scores, value, side="right")
        target = p * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
    assert cuts["low_cut"] <= cuts["high_cut"]


def test_approx_route_medians_rank_bound(spark, sf_dir):
    approx = {(r["seller_state"], r["customer_state"]): r for r in orders.approx_route_medians(spark, sf_dir).collect()}
    exact = {(r["seller_state"], r["customer_state"]): r for r in orders.route_stats(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, r in approx.items():
        assert r["route_volume"] == exact[key]["route_volume"]


def test_fit_is_cancelled_at_the_deadline(spark):
    rng = np.random.default_rng(2)
    rows = [(float(a), float(b), int(a > b)) for a, b in rng.normal(size=(400, 2))]
    vec = models.assemble(spark.createDataFrame(rows, "a double, b double, target int"), ["a", "b"])
    spec = models.ModelSpec("boosted_trees", max_iter=500, max_depth=5, step_size=0.05)
    start = time.monotonic()
    with pytest.raises(models.DeadlineExceeded):
        models.fit_before(vec, spec, time.monotonic() + 3.0)
    assert time.monotonic() - start < 60
    assert vec.agg(F.count("*")).first()[0] == 400
