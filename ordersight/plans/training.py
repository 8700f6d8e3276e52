"""Train the bad-review risk model, save it, and report on it.

Steps: feature table -> preparation fitted on train rows -> four k-means
segments on seven prepared columns -> segment flags -> class-weighted logistic
regression on the earliest 85% of train rows -> isotonic calibration and an F2
threshold on the latest 15% -> test scores, risk cuts and metrics. The fitted
state (preparation values, segment model, classifier, calibration, manifest)
is saved under the work folder so batches and streams can be scored later.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.errors import AnalysisException
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import metrics, models, prepare, segments
from ordersight.operators.quantiles import exact_percentiles
from ordersight.operators.ranking import with_position
from ordersight.plans.features import SCORING_INPUT, TrainingFeatures, engineer_features
from ordersight.session import state_dir, written

CLUSTER_FLAGS = [f"Cluster_{i}" for i in range(4)]
RAW_PROFILE = ["total_price", "distance_km", "freight_ratio"]
SAVED_MODELS = "path string, saved_at string"
TRAIN_ORDER = ["order_purchase_timestamp", "order_id", "target"]


@dataclass
class FittedState:
    """Everything needed to score rows later."""

    prep: prepare.Preparation
    inputs: list[str]
    cluster_inputs: list[str]
    kmeans: KMeansModel
    mapping: dict[int, int]
    classifier: LogisticRegressionModel
    isotonic: IsotonicRegressionModel
    threshold: float
    high_cut: float
    low_cut: float
    manifest: dict
    seller_lookup: DataFrame
    route_lookup: DataFrame
    stand_ins: dict

    @property
    def all_features(self) -> list[str]:
        return self.inputs + CLUSTER_FLAGS


@dataclass
class TrainingRun:
    features: TrainingFeatures
    prepared: DataFrame  # all rows, prepared, with cluster and flags
    positioned_train: DataFrame  # prepared train rows with position
    state: FittedState
    test_scored: DataFrame
    report: dict
    saved_path: str | None = None


def prepare_rows(table: DataFrame, prep: prepare.Preparation) -> DataFrame:
    """Prepared rows that keep the raw profile columns in a struct for segment naming."""
    with_raw = table.withColumn("_raw", F.struct(*[F.col(c).alias(c) for c in RAW_PROFILE]))
    return prepare.apply_preparation(with_raw, prep)


def score_prepared(state: FittedState, prepared: DataFrame) -> DataFrame:
    """Prepared rows -> cluster, flags, margin and calibrated ``risk_score``."""
    seg = segments.assign_segments(state.kmeans, state.mapping, prepared, state.cluster_inputs)
    flagged = segments.cluster_flags(seg)
    vec = models.assemble(flagged, state.all_features)
    margin = models.positive_margin(state.classifier, vec)
    out = models.calibrated(state.isotonic, margin, "margin", "risk_score")
    return out.drop("features")


def fit_segments(train_prepared: DataFrame, cluster_inputs: list[str], starts: int = 10):
    points = models.assemble(train_prepared, cluster_inputs).select("features", "_raw").persist()
    km = segments.fit_kmeans(points, 4, starts)
    assigned = km.transform(points).select("cluster", "_raw.*")
    prof = {
        r["cluster"]: r
        for r in assigned.groupBy("cluster")
        .agg(*[F.avg(c).alias(c) for c in RAW_PROFILE])
        .collect()
    }
    mapping = _name_segments(prof, km.getK())
    points.unpersist()
    return km, mapping


def _name_segments(prof: dict, k: int) -> dict[int, int]:
    """Highest mean price -> 2; of the rest nearest -> 3; then highest freight ratio -> 1; last -> 0."""
    if len(prof) != 4:
        return {c: c for c in range(k)}
    left = sorted(prof)
    neg = float("-inf")
    vip = max(left, key=lambda c: prof[c]["total_price"] if prof[c]["total_price"] is not None else neg)
    left.remove(vip)
    local = min(left, key=lambda c: prof[c]["distance_km"] if prof[c]["distance_km"] is not None else float("inf"))
    left.remove(local)
    freight = max(left, key=lambda c: prof[c]["freight_ratio"] if prof[c]["freight_ratio"] is not None else neg)
    left.remove(freight)
    return {vip: 2, local: 3, freight: 1, left[0]: 0}


@dataclass
class PreparedRows:
    """The feature table prepared with values learned on its training rows."""

    features: TrainingFeatures
    prep: prepare.Preparation
    table: DataFrame
    inputs: list[str]
    cluster_inputs: list[str]

    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")

    def positioned_train(self) -> DataFrame:
        """Training rows with their 0-based ``position`` in time."""
        return models.persist(with_position(self.table.where(F.col("split") == "train"), TRAIN_ORDER))


def fit_prepared(spark: SparkSession, data_dir: str) -> PreparedRows:
    """Build the features of the tables in ``data_dir`` and prepare them; fits no model."""
    return prepare_features(engineer_features(spark, data_dir))


def prepare_features(feats: TrainingFeatures) -> PreparedRows:
    """Prepare a feature table with values learned on its training rows."""
    prep = prepare.fit_preparation(feats.table.where(F.col("split") == "train"), prepare.PREDICTIVE)
    table = written(prepare_rows(feats.table, prep), "prepared_rows")
    return PreparedRows(
        feats,
        prep,
        table,
        prepare.model_inputs(table.columns, prep, SCORING_INPUT),
        prepare.model_inputs(table.columns, prep, segments.CLUSTER_FEATURES),
    )


def train(spark: SparkSession, data_dir: str, kmeans_starts: int = 10) -> TrainingRun:
    """Fit and evaluate the whole risk model on the tables in ``data_dir``; save its state."""
    rows = fit_prepared(spark, data_dir)
    feats, prep, inputs, cluster_inputs = rows.features, rows.prep, rows.inputs, rows.cluster_inputs
    train_rows = rows.positioned_train()
    km, mapping = fit_segments(train_rows, cluster_inputs, kmeans_starts)

    def segmented(part: DataFrame) -> DataFrame:
        return segments.cluster_flags(segments.assign_segments(km, mapping, part, cluster_inputs))

    all_features = inputs + CLUSTER_FLAGS
    seg_all = segmented(rows.table)
    positioned = segmented(train_rows)
    n = positioned.count()
    n_fit = int(math.floor(0.85 * n))
    vec = models.assemble(positioned, all_features)
    fit_rows = vec.where(F.col("position") < n_fit)
    val_rows = vec.where(F.col("position") >= n_fit)
    clf = models.fit_classifier(fit_rows, models.LOGISTIC)
    val_margin = models.positive_margin(clf, val_rows).persist()
    iso = models.fit_isotonic(val_margin)
    val_cal = models.calibrated(iso, val_margin)
    best = metrics.best_f2_threshold(val_cal).first()

    test_vec = models.assemble(seg_all.where(F.col("split") == "test"), all_features)
    test_scored = models.calibrated(iso, models.positive_margin(clf, test_vec)).drop("features").persist()
    cuts = exact_percentiles(test_scored, ["risk_score"], [0.95, 0.5])
    high, low = cuts[("risk_score", 0.95)], cuts[("risk_score", 0.5)]
    auc = metrics.roc_auc(test_scored).first()["auc"]
    brier = metrics.brier_score(test_scored).first()["brier"]
    agg = test_scored.agg(
        F.avg("target").alias("base"),
        F.avg(F.when(F.col("risk_score") >= F.lit(high), F.col("target"))).alias("red"),
    ).first()
    red_precision = agg["red"]
    red_lift = red_precision / agg["base"] if red_precision is not None and agg["base"] else None
    manifest = {
        "high_risk": high,
        "low_risk": low,
        "threshold": best["threshold"],
        "all_features": all_features,
        "skewed_cols": [c for c in prep.skewed if c not in prep.dropped],
        "normal_cols": [c for c in prep.normal if c not in prep.dropped],
        "categorical_cols": list(prep.categorical),
        "test_auc": auc,
        "red_precision": red_precision,
        "saved_at": datetime.now(timezone.utc).isoformat(),
    }
    state = FittedState(prep, inputs, cluster_inputs, km, mapping, clf, iso, best["threshold"], high, low, manifest, feats.seller_lookup, feats.route_lookup, feats.stand_ins)
    report = {
        "high_risk_cut": high,
        "low_risk_cut": low,
        "f2_threshold": best["threshold"],
        "val_f2": best["f2"],
        "test_auc": auc,
        "test_brier": brier,
        "red_precision": red_precision,
        "red_lift": red_lift,
        "n_features": len(all_features),
        "fit_rows": n_fit,
        "val_rows": n - n_fit,
    }
    run = TrainingRun(feats, seg_all, positioned, state, test_scored, report)
    # Each training run saves into its own new folder; nothing earlier is replaced.
    home = state_dir(spark, data_dir, "risk_model")
    path = f"{home}/{uuid.uuid4().hex}"
    save_state(state, path)
    test_scored.select("order_id", "risk_score", "cluster", "target").write.parquet(f"{path}/scored_test")
    list_saved(spark, home, path)
    run.saved_path = path
    return run


def save_state(state: FittedState, path: str) -> None:
    """Write every fitted part, seller and route history among them, plus a JSON manifest with the save time."""
    from ordersight.sources.manifest import write_json_record, write_manifest

    state.kmeans.write().save(f"{path}/segments")
    state.classifier.write().save(f"{path}/classifier")
    state.isotonic.write().save(f"{path}/calibration")
    state.seller_lookup.write.parquet(f"{path}/seller_history")
    state.route_lookup.write.parquet(f"{path}/route_stats")
    meta = {
        "prep": state.prep.to_json(),
        "inputs": state.inputs,
        "cluster_inputs": state.cluster_inputs,
        "mapping": {str(k): v for k, v in state.mapping.items()},
        "threshold": state.threshold,
        "high_cut": state.high_cut,
        "low_cut": state.low_cut,
        "stand_ins": state.stand_ins,
        "saved_at": datetime.now(timezone.utc).isoformat(),
    }
    write_json_record(f"{path}/state", meta)
    write_manifest(f"{path}/manifest", state.manifest)


def load_state(spark: SparkSession, path: str) -> FittedState:
    """Read back a saved state without refitting anything."""
    from ordersight.sources.manifest import read_json_record, read_manifest

    meta = read_json_record(spark, f"{path}/state")
    manifest = read_manifest(spark, f"{path}/manifest").first().asDict()
    return FittedState(
        prepare.Preparation.from_json(meta["prep"]),
        list(meta["inputs"]),
        list(meta["cluster_inputs"]),
        KMeansModel.read().session(spark).load(f"{path}/segments"),
        {int(k): int(v) for k, v in meta["mapping"].items()},
        LogisticRegressionModel.read().session(spark).load(f"{path}/classifier"),
        IsotonicRegressionModel.read().session(spark).load(f"{path}/calibration"),
        float(meta["threshold"]),
        float(meta["high_cut"]),
        float(meta["low_cut"]),
        manifest,
        spark.read.parquet(f"{path}/seller_history"),
        spark.read.parquet(f"{path}/route_stats"),
        meta["stand_ins"],
    )


def list_saved(spark: SparkSession, home: str, path: str) -> None:
    """List a model written to ``path`` under ``home``; called last, so that only complete models are ever found."""
    entry = spark.createDataFrame([(path, datetime.now(timezone.utc).isoformat())], SAVED_MODELS)
    entry.write.mode("append").parquet(f"{home}/saved")


def latest_model(spark: SparkSession, data_dir: str, name: str = "risk_model") -> str | None:
    """Folder of the model ``name`` last saved for ``data_dir``, by any application; None if there is none."""
    try:
        saved = spark.read.schema(SAVED_MODELS).parquet(f"{state_dir(spark, data_dir, name)}/saved")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return saved.agg(F.max_by("path", "saved_at")).first()[0]


def saved_model(spark: SparkSession, data_dir: str) -> str:
    """Folder of the latest saved model for ``data_dir``, trained first if there is none."""
    return latest_model(spark, data_dir) or train(spark, data_dir).saved_path
