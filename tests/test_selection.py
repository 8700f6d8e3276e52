"""Choosing a model: search draws, watched boosting rounds, ranking, and saving any kind of model."""

from __future__ import annotations

import math
import uuid
from dataclasses import replace

import pytest

from ordersight.operators import models
from ordersight.operators.prepare import Preparation
from ordersight.operators.ranking import with_position
from tests.test_models import _planted

SMALL = {
    "logistic": models.LOGISTIC,
    "random_forest": models.ModelSpec("random_forest", num_trees=5, max_depth=3),
    "boosted_trees": models.ModelSpec("boosted_trees", max_iter=8, step_size=0.5, max_depth=3, patience=3),
}


def test_forest_draws_are_distinct_repeatable_and_keep_small_nodes_whole():
    draws = models.draw_forest_trials()
    assert len(draws) == 20 and len({tuple(d.values()) for d in draws}) == 20
    assert draws == models.draw_forest_trials() != models.draw_forest_trials(seed=7)
    for draw in draws:
        spec = models.forest_spec(**draw)
        assert spec.min_leaf >= draw["min_leaf"]
        # Two leaves of the smallest size already hold the rows that a split needs.
        assert 2 * spec.min_leaf >= draw["min_split"]


def test_equal_settings_score_alike_and_the_first_of_equals_is_best(spark):
    positioned = with_position(_planted(spark, 160), ["t"]).persist()
    other = replace(SMALL["random_forest"], max_depth=1)
    aucs = models.score_settings(positioned, [SMALL["random_forest"], other, SMALL["random_forest"]], k=2)
    assert aucs[0] == aucs[2] == models.mean_cv_auc(positioned, SMALL["random_forest"], 2)
    assert models.best_trial([dict(trial=i, mean_auc=a) for i, a in enumerate([0.5, None, 0.7, 0.7])])["trial"] == 2


def test_boosting_keeps_the_round_with_the_lowest_watched_loss(spark):
    rows = with_position(_planted(spark, 200), ["t"]).persist()
    early, late = rows.where("position < 150"), rows.where("position >= 150")
    spec = replace(SMALL["boosted_trees"], patience=8)
    losses = models.fit_classifier(early, spec).evaluateEachIteration(models.with_class_weights(late))
    assert models.rounds_watching(early, late, spec) == losses.index(min(losses)) + 1


def test_boosting_is_not_fitted_again_for_its_best_round(spark, monkeypatch):
    rows = with_position(_planted(spark, 200), ["t"]).persist()
    early, late = rows.where("position < 150"), rows.where("position >= 150")
    spec = replace(SMALL["boosted_trees"], patience=8)
    fits, fit = [], models.fit_classifier
    monkeypatch.setattr(models, "fit_classifier", lambda train, *given: fits.append(given) or fit(train, *given))
    model = models.fit_watching(early, late, spec)
    assert len(fits) == 1
    again = fit(early, replace(spec, max_iter=model.getNumTrees))
    scores = [[row["score"] for row in models.positive_probability(m, late).orderBy("position").collect()] for m in (model, again)]
    assert scores[0] == scores[1]


def test_ranking_follows_mean_auc(spark):
    board = models.ranked_models(with_position(_planted(spark, 160), ["t"]).persist(), SMALL, 2, watch_validation=True)
    assert [row["rank"] for row in board] == [1, 2, 3]
    assert [row["auc"] for row in board] == sorted((row["auc"] for row in board), reverse=True)
    rounds = {row["model"]: row["rounds"] for row in board}
    assert 1 <= rounds["boosted_trees"] <= 8 and rounds["logistic"] is None and rounds["random_forest"] is None
