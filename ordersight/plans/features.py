"""The predictive feature table: row features, point-in-time history and the time split.

Seller and route history are fitted on the training part only and applied to
every row, so test rows never influence a lookup value.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.features import calendar_columns, pricing_columns
from ordersight.operators import geo, history, splits
from ordersight.plans.common import FACT_TABLES, population_of
from ordersight.session import written
from ordersight.sources.tables import load_tables, parse_review_dates

# The engineered order features a model may use, in their fixed order.
PREDICTIVE_FEATURES = [
    "num_items",
    "total_price",
    "total_freight",
    "customer_zip_code_prefix",
    "customer_state",
    "seller_zip_code_prefix",
    "seller_state",
    "product_category_name",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
    "product_description_lenght",
    "product_category_name_english",
    "purchase_month",
    "purchase_day",
    "purchase_hour",
    "purchase_dayofweek",
    "is_weekend",
    "is_month_end",
    "distance_km",
    "freight_ratio",
    "is_high_freight",
    "desc_len_log",
    "has_enough_photos",
    "seller_recent_defect_rate",
    "seller_risk_score",
    "seller_orders",
    "is_new_seller",
    "route_median_days",
    "route_std_days",
    "route_volume",
    "days_estimated",
    "gap_promise_vs_reality",
    "is_optimistic_promise",
]

# Scoring input: the predictive features plus weight_log (no ids, no label).
SCORING_INPUT = PREDICTIVE_FEATURES + ["weight_log"]

TRAINING_FEATURE_COLUMNS = ["order_id", "order_purchase_timestamp", "seller_id", "split", "target"] + [
    c for c in SCORING_INPUT if c not in ("seller_id",)
]


@dataclass
class TrainingFeatures:
    """The feature table, the lookups fitted on its training rows, and the means that stand in for missing values."""

    table: DataFrame
    seller_lookup: DataFrame
    route_lookup: DataFrame
    stand_ins: dict


# Facts of an order that only the after-the-fact diagnosis reads, if anything: free text, names and later times.
UNUSED_FACTS = [
    "customer_id",
    "order_status",
    "order_approved_at",
    "order_delivered_carrier_date",
    "review_score",
    "review_comment_message",
    "review_creation_date",
    "product_id",
    "customer_city",
    "seller_city",
]

DIAGNOSTIC_FACTS = [
    "di_delay_days",
    "di_approval_days",
    "di_carrier_handover_days",
    "di_review_length",
    "int_delay_x_price",
    "int_freight_per_km",
]


def order_features(
    rows: DataFrame, geolocation: DataFrame, seller_reviews: DataFrame, window_days: int = 60, stand_ins: dict | None = None
) -> tuple[DataFrame, dict]:
    """Add to fact rows what no training teaches: distance, calendar, prices and the seller's recent defect rate.

    ``seller_reviews`` has each review once for each seller of its order. Also returns the means that stand in for missing coordinates and rates.
    Pass those of an earlier call as ``stand_ins`` to use them again; each row
    then depends on no other.
    """
    # Written first: its real size, not that of all points, then tells whether it can be broadcast.
    centroids = written(geo.zip_centroids(geolocation), "zip_centroids")
    means = stand_ins["coordinates"] if stand_ins else geo.coordinate_means(rows, centroids)
    rows = geo.distance_between(rows, centroids, means)
    cal = calendar_columns(F.col("order_purchase_timestamp"))
    price = pricing_columns(
        F.col("total_price"),
        F.col("total_freight"),
        F.col("product_photos_qty"),
        F.col("product_description_lenght"),
        F.col("product_weight_g"),
    )
    rows = rows.select("*", *[c.alias(n) for n, c in cal.items()], *[c.alias(n) for n, c in price.items()])
    daily = history.zero_fill_days(history.daily_review_counts(seller_reviews))
    rates = history.seller_rolling_reviews(daily, window_days).persist()
    mean_rate = stand_ins["recent_defect_rate"] if stand_ins else history.mean_recent_rate(rates)
    rows = history.asof_seller_rate(rows, rates, window_days, mean_rate=mean_rate)
    return rows, {"coordinates": means, "recent_defect_rate": mean_rate}


def engineer_features(spark: SparkSession, data_dir: str, **options) -> TrainingFeatures:
    """:func:`features_of` the tables in ``data_dir``."""
    tables = load_tables(spark, data_dir, [*FACT_TABLES, "geolocation"])
    return features_of(population_of(tables), tables["geolocation"], seller_reviews_of(tables), **options)


def seller_reviews_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Each review once for each seller of its order."""
    return history.reviews_by_seller(parse_review_dates(tables["order_reviews"]), tables["order_items"])


def features_of(
    population: DataFrame,
    geolocation: DataFrame,
    seller_reviews: DataFrame,
    test_size: float = 0.2,
    window_days: int = 60,
    with_diagnostics: bool = False,
    cut: datetime | None = None,
) -> TrainingFeatures:
    """Delivered, reviewed orders -> predictive features, split by purchase time.

    Adds calendar parts, distance, pricing features, the target and the
    point-in-time seller defect rate; splits at ``cut``, or else by the test share; fits
    seller and route history on train rows and applies both to every row.
    With ``with_diagnostics`` the after-the-fact delivery facts are kept too.
    """
    # Each join below moves every column that is still there.
    base = (population if with_diagnostics else population.drop(*UNUSED_FACTS)).persist()
    pop, stand_ins = order_features(base, geolocation, seller_reviews, window_days)
    if with_diagnostics:
        from ordersight.plans.orders import diagnostic_columns

        pop = diagnostic_columns(pop)
    # Cut the long join-and-window lineage once: later fits run many small jobs on these rows.
    pop = written(pop, "population")
    base.unpersist()
    split = splits.temporal_split(pop, test_size=test_size, cut=cut)
    train = split.where(F.col("split") == "train")
    seller_lookup = history.fit_seller_history(train).persist()
    route_lookup = history.fit_route_stats(train).persist()
    table = history.apply_route_stats(history.apply_seller_history(split, seller_lookup), route_lookup)
    extra = DIAGNOSTIC_FACTS if with_diagnostics else []
    table = written(table.select(*TRAINING_FEATURE_COLUMNS, *extra), "feature_table")
    return TrainingFeatures(table, seller_lookup, route_lookup, stand_ins)


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictive feature table, one row per delivered, reviewed order row."""
    return engineer_features(spark, data_dir).table


def write_training_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write train and test feature tables and the fitted lookups under ``out_dir``."""
    feats = engineer_features(spark, data_dir)
    feats.table.write.partitionBy("split").parquet(f"{out_dir}/features")
    feats.seller_lookup.write.parquet(f"{out_dir}/seller_lookup")
    feats.route_lookup.write.parquet(f"{out_dir}/route_lookup")
    return spark.read.parquet(f"{out_dir}/features").select(*feats.table.columns)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, target and the scoring-input columns: no ids, dates or free text."""
    table = build_training_features(spark, data_dir)
    return table.select("split", "target", *SCORING_INPUT)
