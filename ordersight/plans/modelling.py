"""Model jobs: preparation reports, classifiers, cross-validation, search, calibration, segments.

Each starts from the rows that :func:`ordersight.plans.training.fit_prepared`
prepares and adds only its own fits; those that report on the saved risk model
train all of it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import metrics, models, prepare, segments
from ordersight.operators.splits import tail_holdout
from ordersight.plans.features import engineer_features
from ordersight.plans.training import (
    CLUSTER_FLAGS,
    PreparedRows,
    fit_prepared,
    fit_segments,
    load_state,
    saved_model,
    score_prepared,
    train,
)
from ordersight.session import written
from ordersight.sources.manifest import read_manifest

SPEC_BY_NAME = {
    "logistic": models.LOGISTIC,
    "random_forest": models.RANDOM_FOREST,
    "boosted_trees": models.BOOSTED_TREES,
}
SEARCHED = {
    "logistic": "c_value double, penalty string",
    "random_forest": "num_trees int, max_depth int, min_leaf int, min_split int",
    "boosted_trees": "learning_rate double, max_depth int, subsample double, colsample double, min_leaf int",
}
CALIBRATIONS = ["none", "isotonic", "sigmoid"]


def _train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineer_features(spark, data_dir).table.where(F.col("split") == "train")


def imputed_test_rows(spark: SparkSession, data_dir: str) -> tuple[dict[str, object], DataFrame]:
    """Fill values learned on train rows, and the test rows with their nulls replaced by them."""
    table = engineer_features(spark, data_dir).table
    train_rows = table.where(F.col("split") == "train")
    numeric = [c for c in prepare.SKEWED + prepare.NORMAL if c in table.columns]
    categorical = [c for c in prepare.CATEGORICAL if c in table.columns]
    fill = prepare.fit_impute(train_rows, numeric, categorical)
    filled = prepare.apply_impute(table.where(F.col("split") == "test"), fill)
    return fill, written(filled, "imputed_test_rows")


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric medians and categorical modes of the train rows; the filled test rows are written to the work folder."""
    fill, _ = imputed_test_rows(spark, data_dir)
    rows = [(c, None, v) if isinstance(v, str) else (c, float(v), None) for c, v in fill.items()]
    return spark.createDataFrame(rows, "column_name string, numeric_value double, text_value string")


def cap_outliers(spark: SparkSession, data_dir: str, multiplier: float = 3.0) -> DataFrame:
    """Interquartile fences of the imputed numeric columns."""
    tr = _train_table(spark, data_dir).persist()
    numeric = [c for c in prepare.SKEWED + prepare.NORMAL if c in tr.columns]
    fill = prepare.fit_impute(tr, numeric, [])
    cap = prepare.fit_cap(prepare.apply_impute(tr, fill), numeric, multiplier)
    return spark.createDataFrame(
        [(c, *cap[c]) for c in numeric if c in cap], "column_name string, q1 double, q3 double, lower double, upper double"
    )


def _scale_rows(spark: SparkSession, values: dict) -> DataFrame:
    return spark.createDataFrame(
        [(c, float(a), float(b)) for c, (a, b) in values.items()], "column_name string, center double, scale double"
    )


def _scale_columns(tr: DataFrame) -> list[str]:
    return [c for c in prepare.NORMAL + prepare.SKEWED if c in tr.columns]


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = _train_table(spark, data_dir)
    return _scale_rows(spark, prepare.fit_standard(tr, _scale_columns(tr)))


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = _train_table(spark, data_dir)
    return _scale_rows(spark, prepare.fit_minmax(tr, _scale_columns(tr)))


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = _train_table(spark, data_dir).persist()
    return _scale_rows(spark, prepare.fit_robust(tr, _scale_columns(tr)))


def drop_collinear(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Numeric inputs that nearly duplicate an earlier one, after impute, cap and log."""
    tr = _train_table(spark, data_dir).persist()
    skewed = [c for c in prepare.SKEWED if c in tr.columns]
    numeric = skewed + [c for c in prepare.NORMAL if c in tr.columns]
    fill = prepare.fit_impute(tr, numeric, [])
    imputed = prepare.apply_impute(tr, fill)
    cap = prepare.fit_cap(imputed, numeric, 3.0)
    logged = prepare.apply_log(prepare.apply_cap(imputed, cap), skewed).persist()
    dropped = prepare.fit_collinear(logged, numeric, threshold)
    rows = [(c, i, c in dropped, dropped.get(c)) for i, c in enumerate(numeric)]
    return spark.createDataFrame(rows, "column_name string, position int, dropped boolean, because_of string")


def encode_top_n(spark: SparkSession, data_dir: str, top_n: int = 25) -> DataFrame:
    tr = _train_table(spark, data_dir).persist()
    cats = [c for c in prepare.CATEGORICAL if c in tr.columns]
    fill = prepare.fit_impute(tr, [], cats)
    codes = prepare.fit_codes(prepare.apply_impute(tr, fill), cats, top_n)
    rows = [(c, label, code) for c, m in codes.items() for label, code in m.items()]
    return spark.createDataFrame(rows, "column_name string, label string, code int")


def prepare_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value learned by the preparation fitted on train rows."""
    return prepare.fit_preparation(_train_table(spark, data_dir), prepare.PREDICTIVE).values_table(spark)


def prepare_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared model inputs of every row, long: (split, order_id, feature, value)."""
    rows = fit_prepared(spark, data_dir)
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in rows.inputs]
    return rows.table.select("split", "order_id", F.explode(F.array(*values)).alias("x")).select(
        "split", "order_id", "x.feature", "x.value"
    )


def validate_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and remaining nulls per (split, feature); fails when a model input is text."""
    rows = fit_prepared(spark, data_dir)
    text = [f.name for f in rows.table.schema.fields if f.name in rows.inputs and f.dataType.simpleString() == "string"]
    if text:
        raise ValueError(f"text model inputs: {text}")
    counts = rows.table.groupBy("split").agg(
        F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in rows.inputs]
    )
    nulls = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("null_count")) for c in rows.inputs]
    return counts.select("split", "rows", F.explode(F.array(*nulls)).alias("x")).select(
        "split", "x.feature", "rows", "x.null_count"
    )


def train_vectors(rows: PreparedRows) -> DataFrame:
    """Training rows with their feature vector and time position."""
    return models.assemble(rows.positioned_train(), rows.inputs)


def _fit_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = fit_prepared(spark, data_dir)
    train_vec = train_vectors(rows)
    model = models.fit_in_time_order(train_vec, SPEC_BY_NAME[name])
    scored = models.positive_probability(model, models.assemble(rows.test(), rows.inputs)).persist()
    auc = metrics.roc_auc(scored, "score").first()["auc"]
    brier = metrics.brier_score(scored, "score").first()["brier"]
    return spark.createDataFrame(
        [(name, train_vec.count(), scored.count(), auc, brier)],
        "model string, n_train bigint, n_test bigint, test_auc double, test_brier double",
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_report(spark, data_dir, "logistic")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_report(spark, data_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1,000 rounds, stopped once 30 bring no gain on the latest 15% of train rows."""
    return _fit_report(spark, data_dir, "boosted_trees")


CV_SCHEMA = (
    "fold int, train_rows bigint, validation_rows bigint, auc double, f1 double, f2 double, precision double, recall double"
)


def time_series_cv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five expanding time-ordered folds of the logistic model, plus their means (fold -1)."""
    folds = models.time_series_cv(train_vectors(fit_prepared(spark, data_dir)), models.LOGISTIC, k)
    return spark.createDataFrame(models.cv_summary_rows(folds), CV_SCHEMA)


def model_leaderboard(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Logistic regression, random forest and boosted trees ranked by mean fold AUC."""
    board = models.ranked_models(train_vectors(fit_prepared(spark, data_dir)), SPEC_BY_NAME, k)
    return spark.createDataFrame(
        [(r["model"], r["auc"], r["f1"], r["f2"], r["precision"], r["recall"], r["rank"]) for r in board],
        "model string, mean_auc double, mean_f1 double, mean_f2 double, mean_precision double, mean_recall double, rank int",
    )


def _fit_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fit and validation rows of the tail holdout: the latest floor(0.15 n) train rows validate."""
    train_vec = train_vectors(fit_prepared(spark, data_dir))
    n = train_vec.count()
    n_fit = n - int(math.floor(0.15 * n))
    return train_vec.where(F.col("position") < n_fit), train_vec.where(F.col("position") >= n_fit)


def trials_table(spark: SparkSession, trials: list[dict], settings: str) -> DataFrame:
    """One row for each search trial: its ``settings`` (a schema), its mean AUC and whether it is the best."""
    best = models.best_trial(trials)["trial"]
    names = [column.split()[0] for column in settings.split(", ")]
    rows = [(t["trial"], *[t[name] for name in names], t["mean_auc"], t["trial"] == best) for t in trials]
    return spark.createDataFrame(rows, f"trial int, {settings}, mean_auc double, is_best boolean")


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 20, k: int = 3) -> DataFrame:
    """20 seeded (C, penalty) draws scored by three-fold time-ordered AUC on the fit rows; best refitted."""
    fit_rows, _ = _fit_rows(spark, data_dir)
    trials = models.search_logistic(fit_rows, n_iter, k)
    models.refit_trial(fit_rows, models.best_trial(trials))
    return trials_table(spark, trials, SEARCHED["logistic"])


def tune_random_forest(spark: SparkSession, data_dir: str, n_iter: int = 20, k: int = 3) -> DataFrame:
    """20 seeded forest settings scored by three-fold time-ordered AUC on the fit rows; best refitted."""
    fit_rows, _ = _fit_rows(spark, data_dir)
    trials = models.search_forest(fit_rows, n_iter, k)
    models.refit_trial(fit_rows, models.best_trial(trials))
    return trials_table(spark, trials, SEARCHED["random_forest"])


def tune_boosted_trees(spark: SparkSession, data_dir: str, n_trials: int = 30, time_limit_s: float = 300.0) -> DataFrame:
    """Seeded boosting search within 30 trials or 300 seconds; the best is refitted on all fit rows."""
    fit_rows, _ = _fit_rows(spark, data_dir)
    trials = models.tune_boosted_trees(fit_rows, n_trials, time_limit_s)
    best = models.best_trial(trials)
    models.refit_trial(fit_rows, best)
    return trials_table(spark, trials, SEARCHED["boosted_trees"])


def calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic calibration of a frozen logistic model on the tail-holdout validation rows."""
    fit_rows, val_rows = _fit_rows(spark, data_dir)
    clf = models.fit_classifier(fit_rows, models.LOGISTIC)
    val = models.positive_margin(clf, val_rows).persist()
    iso = models.fit_isotonic(val)
    cal = models.calibrated(iso, val)
    row = cal.agg(
        F.count("*").alias("val_rows"),
        F.avg(F.pow(F.col("score") - F.col("target"), 2)).alias("brier_before"),
        F.avg(F.pow(F.col("risk_score") - F.col("target"), 2)).alias("brier_after"),
    )
    return row


def compare_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of raw, isotonic and sigmoid probabilities, on the rows that fitted the maps and on later orders."""
    rows = fit_prepared(spark, data_dir)
    ranked = tail_holdout(train_vectors(rows), positioned=True)
    model = models.fit_classifier(ranked.where("role = 'fit'"), models.LOGISTIC)
    validation = models.positive_margin(model, ranked.where("role = 'validation'")).persist()
    isotonic, curve = models.fit_isotonic(validation), models.fit_sigmoid(validation)

    def briers(part: DataFrame) -> Row:
        chances = models.calibrated(isotonic, part, out="isotonic").select(
            "target", "isotonic", F.col("score").alias("none"), models.sigmoid_calibrated(curve, F.col("margin")).alias("sigmoid")
        )
        return chances.agg(F.count("*").alias("n"), *[F.avg(F.pow(F.col(m) - F.col("target"), 2)).alias(m) for m in CALIBRATIONS]).first()

    seen, later = briers(validation), briers(models.positive_margin(model, models.assemble(rows.test(), rows.inputs)))
    return spark.createDataFrame(
        [(m, seen["n"], later["n"], seen[m], later[m]) for m in CALIBRATIONS],
        "method string, validation_rows bigint, test_rows bigint, brier_validation double, brier_test double",
    )


def hybrid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression plus segment flags, isotonic calibration and F2 threshold on recent rows."""
    rep = train(spark, data_dir).report
    return spark.createDataFrame(
        [(rep["fit_rows"], rep["val_rows"], rep["f2_threshold"], rep["val_f2"], rep["test_auc"])],
        "fit_rows bigint, val_rows bigint, threshold double, val_f2 double, test_auc double",
    )


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the risk model; one row of cuts and test metrics."""
    rep = train(spark, data_dir).report
    return spark.createDataFrame(
        [
            (
                rep["high_risk_cut"],
                rep["low_risk_cut"],
                rep["f2_threshold"],
                rep["test_auc"],
                rep["test_brier"],
                rep["red_precision"],
                rep["red_lift"],
                rep["n_features"],
            )
        ],
        "high_risk_cut double, low_risk_cut double, f2_threshold double, test_auc double, test_brier double,"
        " red_precision double, red_lift double, n_features int",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs ranked by the random forest's normalised impurity decrease."""
    rows = fit_prepared(spark, data_dir)
    model = models.fit_classifier(train_vectors(rows), models.RANDOM_FOREST)
    imp = model.featureImportances.toArray()
    pairs = sorted(zip(rows.inputs, [float(x) for x in imp]), key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame(
        [(f, v, i + 1) for i, (f, v) in enumerate(pairs)], "feature string, importance double, rank int"
    )


def _segment_points(rows: PreparedRows) -> DataFrame:
    return models.assemble(rows.positioned_train(), rows.cluster_inputs).select("features")


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four segments: size, centroid over the prepared columns and total cost."""
    rows = fit_prepared(spark, data_dir)
    train_rows = rows.positioned_train()
    km, mapping = fit_segments(train_rows, rows.cluster_inputs)
    assigned = segments.assign_segments(km, mapping, train_rows, rows.cluster_inputs)
    sizes = {r["cluster"]: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    cost = segments.cost_of(km, models.assemble(train_rows, rows.cluster_inputs))
    out = sorted(
        (mapping[raw_id], int(sizes.get(mapping[raw_id], 0)), [float(x) for x in centre], cost)
        for raw_id, centre in enumerate(km.clusterCenters())
    )
    return spark.createDataFrame(out, "cluster int, size bigint, centroid array<double>, cost double")


def kmeans_elbow(spark: SparkSession, data_dir: str, starts: int = 10) -> DataFrame:
    points = _segment_points(fit_prepared(spark, data_dir)).persist()
    return spark.createDataFrame(segments.elbow(points, range(2, 10), starts), "k int, inertia double")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fit_prepared(spark, data_dir)
    out = segments.pca_components(_segment_points(rows), len(rows.cluster_inputs), 2)
    return spark.createDataFrame(out, "component int, explained_variance_ratio double, loadings array<double>")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, on raw training values: means, bad rate, count and population share."""
    rows = fit_prepared(spark, data_dir)
    km, mapping = fit_segments(rows.positioned_train(), rows.cluster_inputs)
    raw = prepare_with_raw(rows.features.table.where(F.col("split") == "train"), rows.prep)
    seg = segments.assign_segments(km, mapping, raw, rows.cluster_inputs)
    return segments.cluster_profile(seg.select("cluster", "target", "_raw_all.*"))


def cluster_profile_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment profile with each metric min-max scaled across segments."""
    return segments.cluster_profile_scaled(cluster_profile(spark, data_dir))


def prepare_with_raw(table: DataFrame, prep: prepare.Preparation) -> DataFrame:
    raw = F.struct(
        *[F.col(c).alias(c) for c in ["total_price", "total_freight", "distance_km", "product_weight_g", "product_description_lenght"]]
    )
    return prepare.apply_preparation(table.withColumn("_raw_all", raw), prep)


def model_state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test rows with the fitted state and with the state reloaded in a new session."""
    run = train(spark, data_dir)
    reloaded = load_state(spark.newSession(), run.saved_path)
    test = run.prepared.where(F.col("split") == "test").drop("cluster", *CLUSTER_FLAGS)
    # Both copies score the same rows in one pass, so no join key is needed.
    first = (
        score_prepared(run.state, test)
        .withColumnRenamed("risk_score", "score_before")
        .withColumnRenamed("cluster", "cluster_before")
        .drop("margin", "score", *CLUSTER_FLAGS)
    )
    both = score_prepared(reloaded, first)
    return both.select(
        "order_id",
        "score_before",
        F.col("risk_score").alias("score_after"),
        "cluster_before",
        F.col("cluster").alias("cluster_after"),
    )


def model_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest written beside the latest saved model, which is trained first if there is none."""
    return read_manifest(spark, saved_model(spark, data_dir) + "/manifest").select(
        "high_risk",
        "low_risk",
        "all_features",
        "skewed_cols",
        "normal_cols",
        "categorical_cols",
        "test_auc",
        "red_precision",
    )
