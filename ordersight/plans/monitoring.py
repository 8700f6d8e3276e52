"""Watch what a saved risk model is given to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordersight.operators.ranking import with_total_before
from ordersight.plans.features import build_training_features
from ordersight.session import written
from ordersight.sources.tables import load_tables

VALUE = ["feature", "number", "label"]


def value_counts(rows: DataFrame, features: list[str], text: set[str], name: str) -> DataFrame:
    """How often each value of each feature occurs: ``number`` (6 decimals) or ``label``, both null for nulls and NaN."""

    def value(c: str):
        number = F.lit(None).cast("double") if c in text else F.round(F.col(c).cast("double"), 6)
        label = F.col(c) if c in text else F.lit(None).cast("string")
        return F.struct(F.lit(c).alias("feature"), F.when(~F.isnan(number), number).alias("number"), label.alias("label"))

    exploded = rows.select(F.explode(F.array(*[value(c) for c in features])).alias("v")).select("v.*")
    return exploded.groupBy(*VALUE).agg(F.count("*").alias(name))


def feature_drift(train: DataFrame, uploads: DataFrame, features: list[str]) -> DataFrame:
    """One row for each feature: how far its values in ``uploads`` have moved from those in ``train``.

    ``distance`` is the largest gap between the two running shares for numbers,
    and half the summed difference of the label shares for text. Only counts of
    distinct values are compared. Distance and unseen share are null when either
    side has no value.
    """
    text = {f.name for f in uploads.schema.fields if isinstance(f.dataType, StringType)}
    sides = value_counts(train, features, text, "train").unionByName(
        value_counts(uploads, features, text, "upload"), allowMissingColumns=True
    )
    counts = written(
        sides.groupBy(*VALUE).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("train", "upload")]), "value_counts"
    )
    given = F.col("number").isNotNull() | F.col("label").isNotNull()
    known = F.when(F.col("train") > 0, F.col("number"))
    totals = counts.groupBy("feature").agg(
        F.sum("train").alias("train_rows"),
        F.sum("upload").alias("upload_rows"),
        F.coalesce(F.sum(F.when(given, F.col("train"))), F.lit(0)).alias("train_values"),
        F.coalesce(F.sum(F.when(given, F.col("upload"))), F.lit(0)).alias("upload_values"),
        F.min(known).alias("lowest"),
        F.max(known).alias("highest"),
    )

    # Values in order, each with the rows of either side before it. A feature's own count starts at its first value.
    placed = counts.where(given)
    for side in ("train", "upload"):
        placed = with_total_before(placed, VALUE, side, f"{side}_before")
    starts = placed.groupBy("feature").agg(*[F.min(f"{n}_before").alias(f"{n}_start") for n in ("train", "upload")])
    compared = placed.join(starts, "feature").join(totals, "feature").where("train_values > 0 and upload_values > 0")

    def up_to_here(side: str):
        return (F.col(f"{side}_before") - F.col(f"{side}_start") + F.col(side)) / F.col(f"{side}_values")

    is_text = F.col("label").isNotNull()
    share_gap = F.abs(F.col("train") / F.col("train_values") - F.col("upload") / F.col("upload_values"))
    unseen = F.when(is_text, F.col("train") == 0).otherwise(
        (F.col("number") < F.col("lowest")) | (F.col("number") > F.col("highest"))
    )
    moved = compared.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(is_text, share_gap)) / 2, F.max(F.abs(up_to_here("train") - up_to_here("upload")))).alias("distance"),
        (F.sum(F.when(unseen, F.col("upload")).otherwise(0)) / F.max("upload_values")).alias("unseen_share"),
    )

    def null_share(side: str):
        nulls = F.col(f"{side}_rows") - F.col(f"{side}_values")
        return F.when(F.col(f"{side}_rows") > 0, nulls / F.col(f"{side}_rows")).alias(f"{side}_null_share")

    listed = uploads.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return (
        listed.join(totals, "feature", "left")
        .join(moved, "feature", "left")
        .select("feature", null_share("train"), null_share("upload"), "distance", "unseen_share")
    )


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`feature_drift` between the training rows and the uploaded rows of ``data_dir``."""
    uploads = load_tables(spark, data_dir, ["score_requests"])["score_requests"]
    train = build_training_features(spark, data_dir).where("split = 'train'")
    return feature_drift(train, uploads, [c for c in uploads.columns if c not in ("order_id", "seller_id")])
