"""Order segments: k-means with restarts, elbow curve, PCA, segment flags and profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.clustering import best_fits, first_centres, nearest_sums
from ordersight.operators.models import SEED, assemble, persist

CLUSTER_FEATURES = [
    "total_price",
    "total_freight",
    "freight_ratio",
    "distance_km",
    "product_photos_qty",
    "product_description_lenght",
    "product_weight_g",
]


def fit_kmeans(points: DataFrame, k: int = 4, starts: int = 10, seed: int = SEED, features_col: str = "features") -> KMeansModel:
    """Best of ``starts`` seeded k-means fits (lowest within-cluster sum of squares).

    MLlib only chooses the first centres of each; all fits then share their passes over the points.
    """
    points = persist(points.select(features_col))

    def first(i: int) -> np.ndarray:
        return np.array(KMeans(k=k, seed=seed + i, featuresCol=features_col, maxIter=0).fit(points).clusterCenters())

    try:
        with ThreadPoolExecutor(max_workers=min(starts, 4)) as pool:
            begun = list(pool.map(first, range(starts)))
        [(_, centres)] = best_fits(points.select(vector_to_array(features_col).alias("point")), [begun])
    finally:
        points.unpersist()
    return model_of(points.sparkSession, centres, features_col)


def cost_of(model: KMeansModel, points: DataFrame, features_col: str = "features") -> float:
    """Within-cluster sum of squares of ``points`` under a model."""
    rows = points.select(vector_to_array(features_col).alias("point"))
    return nearest_sums(rows, [np.array(model.clusterCenters())])[0][2]


def model_of(spark: SparkSession, centres: np.ndarray, features_col: str = "features") -> KMeansModel:
    """The MLlib model with these centres.

    MLlib makes models only by fitting. Fitted on the centres alone, k-means gives back each of them.
    """
    rows = spark.createDataFrame([(centre.tolist(),) for centre in centres], "centre array<double>")
    # A table of one row still needs a k of two.
    kmeans = KMeans(k=max(len(centres), 2), initMode="random", maxIter=1, featuresCol=features_col, predictionCol="cluster")
    return kmeans.fit(rows.select(array_to_vector("centre").alias(features_col)))


def elbow(points: DataFrame, ks: range = range(2, 10), starts: int = 10, seed: int = SEED) -> list[tuple[int, float]]:
    """Lowest within-cluster sum of squares of ``starts`` k-means fits for each k, all fitted side by side."""
    rows = persist(points.select(vector_to_array("features").alias("point")))
    try:
        return [(k, cost) for k, (cost, _) in zip(ks, best_fits(rows, first_centres(rows, ks, starts, seed)), strict=True)]
    finally:
        rows.unpersist()


def relabel(cluster: F.Column, mapping: dict[int, int]) -> F.Column:
    out = F.lit(None).cast("int")
    for src, dst in mapping.items():
        out = F.when(cluster == src, F.lit(dst)).otherwise(out)
    return out


def assign_segments(model: KMeansModel, mapping: dict[int, int], df: DataFrame, inputs: list[str]) -> DataFrame:
    """Nearest saved centroid of each row, renumbered; adds ``cluster``."""
    vec = assemble(df, inputs, "_seg_features")
    out = model.setFeaturesCol("_seg_features").setPredictionCol("_raw_cluster").transform(vec)
    return out.withColumn("cluster", relabel(F.col("_raw_cluster"), mapping)).drop("_seg_features", "_raw_cluster")


def cluster_flags(df: DataFrame, k: int = 4, cluster_col: str = "cluster") -> DataFrame:
    """Append Cluster_0 .. Cluster_{k-1}: 1 for the row's segment, else 0 (null segment: all 0)."""
    return df.withColumns(
        {f"Cluster_{i}": F.when(F.col(cluster_col) == i, F.lit(1)).otherwise(F.lit(0)) for i in range(k)}
    )


def pca_components(points: DataFrame, dims: int, k: int = 2, features_col: str = "features") -> list[tuple[int, float, list[float]]]:
    """Top-k principal components of centred points: (component, explained variance ratio, loadings).

    Loadings are signed so that their largest-magnitude entry is positive.
    The covariance matrix is d x d (d = number of columns), built distributedly.
    """
    arr = points.select(vector_to_array(features_col).alias("v"))
    means = arr.agg(*[F.avg(F.col("v")[i]).alias(f"m{i}") for i in range(dims)]).first()
    centred = arr.select(
        F.array(*[F.col("v")[i] - F.lit(means[f"m{i}"]) for i in range(dims)]).alias("c")
    )
    vecs = centred.select(array_to_vector("c").alias("features"))
    full = PCA(k=dims, inputCol="features", outputCol="pca").fit(vecs)
    ratios = list(full.explainedVariance.toArray())
    pc = full.pc.toArray()
    out = []
    for j in range(k):
        vec = [float(x) for x in pc[:, j]]
        big = max(range(dims), key=lambda i: abs(vec[i]))
        if vec[big] < 0:
            vec = [-x for x in vec]
        out.append((j + 1, float(ratios[j]), vec))
    return out


def cluster_profile(assigned: DataFrame, label_col: str = "target") -> DataFrame:
    """Per segment, on unscaled values: mean price, freight, distance, weight, description length, bad rate, count, share."""
    from pyspark.sql import Window

    per = assigned.groupBy(F.col("cluster").alias("Cluster")).agg(
        F.round(F.avg("total_price"), 2).alias("Avg_Price"),
        F.round(F.avg("total_freight"), 2).alias("Avg_Freight"),
        F.round(F.avg("distance_km"), 2).alias("Avg_Distance"),
        F.round(F.avg("product_weight_g"), 2).alias("Avg_Weight"),
        F.round(F.avg("product_description_lenght"), 2).alias("Avg_Desc_Len"),
        F.round(F.avg(label_col), 2).alias("Bad_Review_Rate"),
        F.count("*").alias("Order_Count"),
    )
    # The window spans one row per segment.
    share = F.round(F.col("Order_Count") * 100.0 / F.sum("Order_Count").over(Window.partitionBy(F.lit(1))), 1)
    return per.withColumn("Population_Pct", share).orderBy(F.desc("Bad_Review_Rate"), "Cluster")


PROFILE_METRICS = ["Avg_Price", "Avg_Freight", "Avg_Distance", "Avg_Weight", "Avg_Desc_Len", "Bad_Review_Rate"]


def cluster_profile_scaled(profile: DataFrame) -> DataFrame:
    """Min-max scale each profile metric across segments (count and share stay as they are).

    A metric equal on every segment scales to null. The windows span one row per segment.
    """
    from pyspark.sql import Window

    everything = Window.partitionBy(F.lit(1))
    cols = {}
    for m in PROFILE_METRICS:
        lo, hi = F.min(m).over(everything), F.max(m).over(everything)
        cols[m] = F.try_divide(F.col(m) - lo, hi - lo)
    return profile.withColumns(cols)
