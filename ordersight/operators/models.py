"""Bad-review classifiers on MLlib: class weights, fitting, scoring, folds, search, calibration.

Every fit is a distributed MLlib job over a cached frame holding the feature
vector, the label and a balanced class weight n / (2 n_class) recomputed on
each training set. Time-ordered folds are position ranges on that frame, so
a fold never trains on rows later than its validation rows.
"""

from __future__ import annotations

import itertools
import math
import random
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import SparkContext, StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.operators import metrics
from ordersight.operators.splits import fold_bounds

SEED = 42
DEEPEST = 30  # levels that an MLlib tree can have


def assemble(df: DataFrame, inputs: list[str], out: str = "features") -> DataFrame:
    """Add a dense feature vector of ``inputs`` (all numeric, no nulls)."""
    return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="error").transform(
        df.withColumns({c: F.col(c).cast("double") for c in inputs})
    )


def with_class_weights(df: DataFrame, label_col: str = "target", out: str = "weight") -> DataFrame:
    """Balanced weights n / (2 n_class), computed on ``df`` itself."""
    row = df.agg(F.count("*").alias("n"), F.sum(label_col).alias("p")).first()
    n, p = row["n"], row["p"] or 0
    q = n - p
    w1 = n / (2.0 * p) if p else 0.0
    w0 = n / (2.0 * q) if q else 0.0
    return df.withColumn(out, F.when(F.col(label_col) == 1, F.lit(w1)).otherwise(F.lit(w0)))


@dataclass
class ModelSpec:
    """Which classifier to fit and with what settings."""

    kind: str  # 'logistic', 'random_forest' or 'boosted_trees'
    c_value: float = 1.0
    penalty: str = "l2"
    max_iter: int = 1000
    num_trees: int = 100
    max_depth: int = 10
    step_size: float = 0.05
    subsample: float = 1.0
    colsample: float = 1.0
    min_leaf: int = 1
    patience: int | None = None  # boosting: stop after this many rounds without gain
    seed: int = SEED


LOGISTIC = ModelSpec("logistic")
RANDOM_FOREST = ModelSpec("random_forest", num_trees=100, max_depth=10)
BOOSTED_TREES = ModelSpec("boosted_trees", max_iter=1000, step_size=0.05, max_depth=5, patience=30)


def make_estimator(spec: ModelSpec, weight_sum: float, label_col: str = "target"):
    common = dict(featuresCol="features", labelCol=label_col, weightCol="weight")
    if spec.kind == "logistic":
        # MLlib averages the weighted loss, so C maps to a penalty of 1 / (C * sum of weights).
        return LogisticRegression(
            maxIter=spec.max_iter,
            regParam=1.0 / (spec.c_value * max(weight_sum, 1e-12)),
            elasticNetParam=1.0 if spec.penalty == "l1" else 0.0,
            standardization=False,
            tol=1e-6,
            **common,
        )
    if spec.kind == "random_forest":
        return RandomForestClassifier(
            numTrees=spec.num_trees,
            maxDepth=min(spec.max_depth, DEEPEST),
            minInstancesPerNode=spec.min_leaf,
            featureSubsetStrategy="sqrt",
            seed=spec.seed,
            # Deep forests are large; keeping each row's place saves sending them out at every level.
            cacheNodeIds=spec.max_depth > 10,
            **common,
        )
    if spec.kind == "boosted_trees":
        return GBTClassifier(
            maxIter=spec.max_iter,
            stepSize=spec.step_size,
            maxDepth=min(spec.max_depth, DEEPEST),
            subsamplingRate=spec.subsample,
            featureSubsetStrategy=str(spec.colsample) if spec.colsample < 1.0 else "all",
            minInstancesPerNode=spec.min_leaf,
            seed=spec.seed,
            # The running predictions of every round lengthen their lineage, so cut it often.
            checkpointInterval=10,
            **common,
        )
    raise ValueError(f"unknown model kind {spec.kind!r}")


def fit_classifier(train: DataFrame, spec: ModelSpec, label_col: str = "target"):
    """Fit ``spec`` on rows holding ``features`` and the label, with fresh class weights.

    Boosting runs all its rounds here; :func:`fit_in_time_order` heeds ``patience``.
    """
    # MLlib keeps these rows in its own compact form while it fits, so caching them here would hold them twice.
    weighted = with_class_weights(train.select("features", label_col), label_col)
    wsum = weighted.agg(F.sum("weight")).first()[0] or 1.0
    return make_estimator(spec, wsum, label_col).fit(weighted)


def rounds_until_no_gain(losses: list[float], patience: int) -> tuple[int, bool]:
    """Rounds up to the lowest loss, and whether ``patience`` rounds without gain follow it."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def useful_rounds(
    positioned: DataFrame,
    spec: ModelSpec,
    deadline: float | None = None,
    first_rounds: int = 60,
    label_col: str = "target",
) -> int:
    """Boosting rounds after which the loss on the latest 15% of rows stops falling."""
    n = positioned.count()
    cut = n - int(math.floor(0.15 * n))
    early, late = positioned.where(F.col("position") < cut), positioned.where(F.col("position") >= cut)
    return rounds_watching(early, late, spec, deadline, first_rounds, label_col)


def rounds_watching(train: DataFrame, watched_rows: DataFrame, spec: ModelSpec, *limits) -> int:
    """Boosting rounds on ``train`` after which the loss on ``watched_rows`` stops falling; see :func:`fit_watching`."""
    return fit_watching(train, watched_rows, spec, *limits).getNumTrees


def fit_watching(
    train: DataFrame,
    watched_rows: DataFrame,
    spec: ModelSpec,
    deadline: float | None = None,
    first_rounds: int = 60,
    label_col: str = "target",
) -> GBTClassificationModel:
    """Boosted trees fitted on ``train`` until the loss on ``watched_rows`` stops falling, as of the round with the least.

    A boosted model of n rounds starts with the trees of every shorter one, so the
    losses of all round counts come from one fit. If they still fall near its end,
    twice as many rounds are fitted, up to ``spec.max_iter``.
    """
    watched = persist(with_class_weights(watched_rows, label_col))
    rounds = min(first_rounds, spec.max_iter)
    try:
        while True:
            model = fit_before(train, replace(spec, max_iter=rounds), deadline, label_col)
            best, settled = rounds_until_no_gain(model.evaluateEachIteration(watched), spec.patience)
            if settled or rounds == spec.max_iter:
                return as_of_round(model, best)
            rounds = min(2 * rounds, spec.max_iter)
    finally:
        watched.unpersist()


def as_of_round(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """What boosting had reached after ``rounds`` rounds: the model of its first trees, without another fit."""
    jvm = SparkContext._active_spark_context._jvm
    trees, weights = model._java_obj.trees()[:rounds], model._java_obj.treeWeights()[:rounds]
    shorter = jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, trees, weights)
    return GBTClassificationModel(shorter)


def fit_in_time_order(positioned: DataFrame, spec: ModelSpec, deadline: float | None = None, label_col: str = "target"):
    """Fit ``spec`` on rows with a 0-based time ``position``.

    With ``patience``, boosting first finds its useful number of rounds and is
    then fitted on all rows for that many.
    """
    if spec.patience is not None:
        spec = replace(spec, max_iter=useful_rounds(positioned, spec, deadline, label_col=label_col))
    return fit_before(positioned, spec, deadline, label_col)


def positive_probability(model, df: DataFrame, out: str = "score") -> DataFrame:
    """Add the positive-class probability."""
    return model.transform(df).withColumn(out, vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction"
    )


def positive_margin(model, df: DataFrame, out: str = "margin") -> DataFrame:
    """Add the positive-class margin (rawPrediction[1]) and probability."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("rawPrediction")[1]).withColumn(
        "score", vector_to_array("probability")[1]
    ).drop("rawPrediction", "probability", "prediction")


def fold_metrics(scored: DataFrame, score_col: str = "score", label_col: str = "target", threshold: float = 0.5) -> dict:
    auc = metrics.roc_auc(scored, score_col, label_col).first()["auc"]
    rep = metrics.classification_report(scored, threshold, score_col, label_col).first()
    return {
        "auc": auc,
        "f1": rep["f1_1"],
        "f2": rep["f2"],
        "precision": rep["precision_1"],
        "recall": rep["recall_1"],
    }


def time_series_cv(
    positioned: DataFrame,
    spec: ModelSpec,
    k: int = 5,
    label_col: str = "target",
    parallelism: int = 5,
    watch_validation: bool = False,
) -> list[dict]:
    """Fit and score each of k expanding folds; ``positioned`` has a 0-based ``position``.

    Folds are independent, so up to ``parallelism`` of them are fitted as
    concurrent Spark jobs. With ``watch_validation``, boosting keeps the rounds that
    suit the fold's validation rows best, not the latest of its training rows.
    """
    n = positioned.count()

    def run(bounds):
        fold, first, last = bounds
        train = positioned.where(F.col("position") < first)
        valid = positioned.where((F.col("position") >= first) & (F.col("position") <= last))
        if watch_validation and spec.patience is not None:
            model = fit_watching(train, valid, spec, first_rounds=2 * spec.patience, label_col=label_col)
        else:
            model = fit_in_time_order(train, spec, label_col=label_col)
        scored = positive_probability(model, valid)
        m = fold_metrics(scored, "score", label_col)
        m.update(fold=fold, train_rows=first, validation_rows=last - first + 1)
        m.update(rounds=model.getNumTrees if spec.kind == "boosted_trees" else None)
        return m

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        return list(pool.map(run, fold_bounds(n, k)))


def cv_summary_rows(folds: list[dict]) -> list[tuple]:
    """One row for each fold, then fold -1 with their means (row counts rounded)."""
    rows = [
        (f["fold"], f["train_rows"], f["validation_rows"], f["auc"], f["f1"], f["f2"], f["precision"], f["recall"])
        for f in folds
    ]
    keys = ["auc", "f1", "f2", "precision", "recall"]
    means = []
    for key in keys:
        vals = [f[key] for f in folds if f[key] is not None]
        means.append(sum(vals) / len(vals) if vals else None)
    sizes = [round(sum(f[key] for f in folds) / len(folds)) for key in ("train_rows", "validation_rows")]
    rows.append((-1, *sizes, *means))
    return rows


def ranked_models(
    positioned: DataFrame, specs: dict[str, ModelSpec], k: int = 5, watch_validation: bool = False
) -> list[dict]:
    """Fold means of each named model, highest mean AUC first, equal ones by name. The models are fitted side by side."""

    def means(named: tuple[str, ModelSpec]) -> dict:
        name, spec = named
        folds = time_series_cv(positioned, spec, k, watch_validation=watch_validation)
        rounds = sum(f["rounds"] for f in folds) / len(folds) if spec.kind == "boosted_trees" else None
        return dict(zip(["auc", "f1", "f2", "precision", "recall"], cv_summary_rows(folds)[-1][3:]), model=name, rounds=rounds)

    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        board = list(pool.map(means, specs.items()))
    board.sort(key=lambda row: (-(row["auc"] if row["auc"] is not None else float("-inf")), row["model"]))
    return [dict(row, rank=i + 1) for i, row in enumerate(board)]


LOGISTIC_C_GRID = [10 ** (-4 + 8 * i / 19) for i in range(20)]


def draw_logistic_trials(n_iter: int = 20, seed: int = SEED) -> list[tuple[float, str]]:
    """Distinct (C, penalty) draws from 20 log-spaced C values x {l1, l2}."""
    space = [(c, p) for c in LOGISTIC_C_GRID for p in ("l1", "l2")]
    rng = random.Random(seed)
    return rng.sample(space, min(n_iter, len(space)))


def mean_cv_auc(positioned: DataFrame, spec: ModelSpec, k: int) -> float | None:
    folds = time_series_cv(positioned, spec, k)
    vals = [f["auc"] for f in folds if f["auc"] is not None]
    return sum(vals) / len(vals) if vals else None


FOREST_SPACE = {
    "num_trees": [100, 200, 300],
    "max_depth": [10, 20, 30, None],
    "min_leaf": [1, 2, 4],
    "min_split": [2, 5, 10],
}


def draw_forest_trials(n_iter: int = 20, seed: int = SEED) -> list[dict]:
    """Distinct seeded draws from :data:`FOREST_SPACE`; no ``max_depth`` means unlimited."""
    space = [dict(zip(FOREST_SPACE, values)) for values in itertools.product(*FOREST_SPACE.values())]
    return random.Random(seed).sample(space, min(n_iter, len(space)))


def forest_spec(num_trees: int, max_depth: int | None, min_leaf: int, min_split: int) -> ModelSpec:
    """A forest under MLlib's own limits.

    MLlib has no fewest rows for a split. Leaves of at least half as many rows keep
    smaller nodes whole; they also rule out very uneven splits of larger ones.
    Unlimited depth means as deep as MLlib can grow a tree.
    """
    return ModelSpec(
        "random_forest",
        num_trees=num_trees,
        max_depth=DEEPEST if max_depth is None else max_depth,
        min_leaf=max(min_leaf, math.ceil(min_split / 2)),
    )


def score_settings(positioned: DataFrame, specs: list[ModelSpec], k: int = 3, at_once: int = 4) -> list[float | None]:
    """Mean AUC of each of ``specs`` over k expanding folds.

    Settings don't depend on each other, so ``at_once`` of them run side by side.
    Equal ones are fitted once.
    """
    distinct = [spec for i, spec in enumerate(specs) if spec not in specs[:i]]
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        aucs = list(pool.map(lambda spec: mean_cv_auc(positioned, spec, k), distinct))
    return [aucs[distinct.index(spec)] for spec in specs]


def search_logistic(positioned: DataFrame, n_iter: int = 20, k: int = 3) -> list[dict]:
    """Trials of seeded (C, penalty) draws with their mean AUC over k expanding folds."""
    draws = [{"c_value": c, "penalty": penalty} for c, penalty in draw_logistic_trials(n_iter)]
    return _trials(positioned, draws, [ModelSpec("logistic", **draw) for draw in draws], k, 4)


def search_forest(positioned: DataFrame, n_iter: int = 20, k: int = 3) -> list[dict]:
    """Trials of seeded forest settings with their mean AUC over k expanding folds."""
    draws = draw_forest_trials(n_iter)
    return _trials(positioned, draws, [forest_spec(**draw) for draw in draws], k, 8)


def _trials(positioned: DataFrame, draws: list[dict], specs: list[ModelSpec], k: int, at_once: int) -> list[dict]:
    aucs = score_settings(positioned, specs, k, at_once)
    return [dict(trial=i, **draw, mean_auc=auc, spec=spec) for i, (draw, spec, auc) in enumerate(zip(draws, specs, aucs))]


def draw_boosting_trials(n_trials: int = 30, seed: int = SEED) -> list[dict]:
    """Seeded draws: rate log-uniform 0.01-0.2, depth 5-15, row/column fraction 0.5-1, min leaf 20-100."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_trials):
        out.append(
            {
                "learning_rate": math.exp(rng.uniform(math.log(0.01), math.log(0.2))),
                "max_depth": rng.randint(5, 15),
                "subsample": rng.uniform(0.5, 1.0),
                "colsample": rng.uniform(0.5, 1.0),
                "min_leaf": rng.randint(20, 100),
            }
        )
    return out


class DeadlineExceeded(Exception):
    """A fit was cancelled because the search ran out of time."""


def fit_before(train: DataFrame, spec: ModelSpec, deadline: float | None, label_col: str = "target"):
    """Fit ``spec``, cancelling its Spark jobs if ``deadline`` (a monotonic time) passes first."""
    if deadline is None:
        return fit_classifier(train, spec, label_col)
    sc = train.sparkSession.sparkContext
    group = f"fit-{uuid.uuid4().hex}"
    result: dict = {}

    def work():
        sc.setJobGroup(group, "time-limited model fit", interruptOnCancel=True)
        try:
            result["model"] = fit_classifier(train, spec, label_col)
        except Exception as err:
            result["error"] = err

    worker = threading.Thread(target=work, daemon=True)
    worker.start()
    worker.join(max(0.0, deadline - time.monotonic()))
    if worker.is_alive():
        # Cancelling only stops jobs already running, so keep cancelling until the fit gives up.
        while worker.is_alive():
            sc.cancelJobGroup(group)
            worker.join(0.2)
        raise DeadlineExceeded()
    if "error" in result:
        if time.monotonic() >= deadline:
            raise DeadlineExceeded() from result["error"]
        raise result["error"]
    return result["model"]


def tune_boosted_trees(
    positioned: DataFrame,
    n_trials: int = 30,
    time_limit_s: float = 300.0,
    k: int = 3,
    max_rounds: int = 1000,
    seed: int = SEED,
    patience: int = 30,
    trials_at_once: int = 4,
) -> list[dict]:
    """Seeded search over boosting settings within ``n_trials`` trials and ``time_limit_s`` seconds.

    Each trial's score is the mean AUC over k expanding folds, each boosted until
    ``patience`` rounds bring no gain on the fold's latest training rows. Trials
    and folds run as concurrent Spark jobs. Fits still running at the time limit
    are cancelled and their trials left out, so every reported trial has all its
    folds. The first trial alone may run on past the limit: there is always one.
    ``rounds`` of a trial is the mean number of rounds of its folds.
    """
    deadline = time.monotonic() + time_limit_s
    bounds = fold_bounds(positioned.count(), k)

    def fold(spec: ModelSpec, first: int, last: int, until: float | None) -> tuple[float | None, int]:
        model = fit_in_time_order(positioned.where(F.col("position") < first), spec, until)
        valid = positioned.where(F.col("position").between(first, last))
        return metrics.roc_auc(positive_probability(model, valid), "score").first()["auc"], model.getNumTrees

    def run(numbered: tuple[int, dict]) -> dict | None:
        i, params = numbered
        until = deadline if i else None
        if until is not None and time.monotonic() > until:
            return None
        spec = ModelSpec(
            "boosted_trees",
            max_iter=max_rounds,
            step_size=params["learning_rate"],
            max_depth=params["max_depth"],
            subsample=params["subsample"],
            colsample=params["colsample"],
            min_leaf=params["min_leaf"],
            patience=patience,
            seed=seed,
        )
        try:
            with ThreadPoolExecutor(max_workers=k) as pool:
                done = list(pool.map(lambda b: fold(spec, b[1], b[2], until), bounds))
        except DeadlineExceeded:
            return None
        aucs = [auc for auc, _ in done if auc is not None]
        return dict(
            trial=i,
            **params,
            mean_auc=sum(aucs) / len(aucs) if aucs else None,
            rounds=max(1, round(sum(rounds for _, rounds in done) / len(done))),
            spec=spec,
        )

    with ThreadPoolExecutor(max_workers=trials_at_once) as pool:
        return [t for t in pool.map(run, enumerate(draw_boosting_trials(n_trials, seed))) if t is not None]


def best_trial(trials: list[dict]) -> dict:
    """The trial with the highest mean AUC, the earliest of equals."""
    return max(trials, key=lambda t: (t["mean_auc"] if t["mean_auc"] is not None else float("-inf"), -t["trial"]))


def refit_trial(rows: DataFrame, trial: dict):
    """Refit a search trial's settings on all ``rows``; boosting, for the mean number of rounds of its folds."""
    spec = trial["spec"]
    return fit_classifier(rows, replace(spec, max_iter=trial["rounds"]) if "rounds" in trial else spec)


def fit_isotonic(valid_scored: DataFrame, margin_col: str = "margin", label_col: str = "target"):
    """Non-decreasing map from margin to probability, fitted on validation rows."""
    return IsotonicRegression(isotonic=True, featuresCol=margin_col, labelCol=label_col, predictionCol="calibrated").fit(
        valid_scored
    )


def fit_sigmoid(valid_scored: DataFrame, margin_col: str = "margin", label_col: str = "target") -> tuple[float, float]:
    """``a`` and ``b`` under which 1 / (1 + exp(-(a margin + b))) makes the labels most likely."""
    vectors = VectorAssembler(inputCols=[margin_col], outputCol="_margin").transform(valid_scored)
    model = LogisticRegression(featuresCol="_margin", labelCol=label_col, maxIter=1000, tol=1e-9).fit(vectors)
    return float(model.coefficients[0]), float(model.intercept)


def sigmoid_calibrated(curve: tuple[float, float], margin: Column) -> Column:
    """Probability that a fitted sigmoid gives to a margin."""
    a, b = curve
    return 1 / (1 + F.exp(-(a * margin + b)))


def calibrated(iso_model, scored: DataFrame, margin_col: str = "margin", out: str = "risk_score") -> DataFrame:
    """Apply an isotonic map (linear between fitted points, clipped beyond the ends)."""
    return iso_model.setFeaturesCol(margin_col).setPredictionCol(out).transform(scored)


def persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
