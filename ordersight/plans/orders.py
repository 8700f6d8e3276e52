"""Jobs over the order fact table: rollups, filters, splits, history and tiers.

Every function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected except small fitted values (a mean, a cut).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.dates import days_between
from ordersight.functions.features import (
    bad_review,
    calendar_columns,
    delay_bucket,
    delay_bucket_order,
    pricing_columns,
)
from ordersight.operators import decisions, geo, history, metrics, relational, splits
from ordersight.operators.quantiles import exact_percentile, grouped_exact_percentiles
from ordersight.operators.ranking import with_position
from ordersight.plans.common import build_fact, parsed_reviews, population, split_population
from ordersight.sources.tables import load_tables, parse_review_dates

log = logging.getLogger(__name__)


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id of the lines: count, first product and seller, totals."""
    return relational.order_item_rollup(load_tables(spark, data_dir, ["order_items"])["order_items"])


def build_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact table: one row per order per review."""
    return build_fact(spark, data_dir)


def write_order_fact(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the order fact table as Parquet to ``out_dir`` and return it read back."""
    build_fact(spark, data_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def parse_review_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids with both date texts parsed and a flag for unreadable creation text."""
    reviews = load_tables(spark, data_dir, ["order_reviews"])["order_reviews"]
    return parse_review_dates(reviews).select(
        "review_id", "order_id", "review_creation_date", "review_answer_timestamp", "bad_creation_text"
    )


def filter_by_conditions(spark: SparkSession, data_dir: str, conditions: dict | None = None) -> DataFrame:
    """Fact rows that meet every condition on a known column (default: delivered orders).

    The default also asks for credit-card payments, a column the fact table
    lacks, which is ignored. The number of rows removed is logged (one small
    aggregate over the fact table).
    """
    conds = conditions or {"order_status": ["delivered"], "payment_type": ["credit_card"]}
    fact = build_fact(spark, data_dir)
    kept, ignored = relational.filter_by_conditions(fact, conds)
    _, report = relational.filter_with_report(fact, conds)
    r = report.first()
    log.info("filter_by_conditions: %s of %s rows removed; ignored conditions on %s", r["rows_removed"], r["rows_before"], ignored)
    return kept


def filter_report(spark: SparkSession, data_dir: str, conditions: dict | None = None) -> DataFrame:
    """Rows before, after and removed by :func:`filter_by_conditions`."""
    conds = conditions or {"order_status": ["delivered"], "payment_type": ["credit_card"]}
    _, report = relational.filter_with_report(build_fact(spark, data_dir), conds)
    return report


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that have a review score."""
    return relational.drop_incomplete(build_fact(spark, data_dir))


def review_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of negative (score <= 2) and positive (score 5) reviews."""
    fact = build_fact(spark, data_dir)
    slice_ = F.when(F.col("review_score") <= 2, F.lit("negative")).when(F.col("review_score") == 5, F.lit("positive"))
    return (
        fact.where(F.col("review_comment_message").isNotNull())
        .select(slice_.alias("slice"), "order_id", "review_score", "review_comment_message")
        .where(F.col("slice").isNotNull())
    )


def quantile_trim(spark: SparkSession, data_dir: str, pct: float = 99) -> DataFrame:
    """Fact rows with total_price strictly below its exact ``pct`` percentile."""
    fact = build_fact(spark, data_dir).persist()
    cut = exact_percentile(fact, "total_price", pct / 100.0)
    if cut is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("total_price") < F.lit(cut))


def merge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders left-joined to their payments, then to customers."""
    t = load_tables(spark, data_dir, ["shop_orders", "order_payments", "shop_customers"])
    return relational.merge_tables(
        t["shop_orders"], [t["order_payments"], t["shop_customers"]], ["order_id", "customer_id"], "left"
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every order's purchase time."""
    orders = load_tables(spark, data_dir, ["shop_orders"])["shop_orders"]
    cols = calendar_columns(F.col("order_purchase_timestamp"))
    return orders.select("order_id", *[c.alias(n) for n, c in cols.items()])


def pricing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight ratio, flags and log sizes per fact row."""
    fact = build_fact(spark, data_dir)
    cols = pricing_columns(
        F.col("total_price"),
        F.col("total_freight"),
        F.col("product_photos_qty"),
        F.col("product_description_lenght"),
        F.col("product_weight_g"),
    )
    return fact.select("order_id", *[cols[n].alias(n) for n in ["freight_ratio", "is_high_freight", "has_enough_photos", "desc_len_log", "weight_log"]])


def risk_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-review label (score <= 3) of every fact row."""
    fact = build_fact(spark, data_dir)
    return fact.select("order_id", "review_score", bad_review(F.col("review_score")).alias("target"))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.zip_centroids(load_tables(spark, data_dir, ["geolocation"])["geolocation"])


def _population_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    g = load_tables(spark, data_dir, ["geolocation"])["geolocation"]
    return geo.geo_distance(population(spark, data_dir), g)


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-to-seller centroid distance for each population row."""
    return _population_with_distance(spark, data_dir).select(
        "order_id", "customer_zip_code_prefix", "seller_zip_code_prefix", "distance_km"
    )


def diagnostic_columns(df: DataFrame) -> DataFrame:
    """After-the-fact delivery facts; needs ``distance_km``."""
    delay = days_between(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    return (
        df.withColumn("di_delay_days", delay)
        .withColumn("di_approval_days", days_between(F.col("order_purchase_timestamp"), F.col("order_approved_at")))
        .withColumn(
            "di_carrier_handover_days", days_between(F.col("order_approved_at"), F.col("order_delivered_carrier_date"))
        )
        .withColumn("di_review_length", F.char_length(F.coalesce(F.col("review_comment_message"), F.lit(""))))
        .withColumn("int_delay_x_price", F.col("di_delay_days") * F.col("total_price"))
        .withColumn("int_freight_per_km", F.col("total_freight") / (F.col("distance_km") + 1))
    )


def diagnostic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostic_columns(_population_with_distance(spark, data_dir)).select(
        "order_id",
        "di_delay_days",
        "di_approval_days",
        "di_carrier_handover_days",
        "di_review_length",
        "int_delay_x_price",
        "int_freight_per_km",
    )


def risk_by_delay_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-review rate per delay bucket, plus an 'all' row over the whole population."""
    pop = population(spark, data_dir).withColumn(
        "_b",
        delay_bucket(days_between(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))),
    )
    rolled = pop.rollup("_b").agg(
        F.count("*").alias("rows"), F.avg("target").alias("bad_rate"), F.grouping("_b").alias("_g")
    )
    return (
        rolled.where((F.col("_g") == 1) | F.col("_b").isNotNull())
        .select(
            F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("_b")).alias("delay_bucket"),
            "rows",
            "bad_rate",
            F.coalesce(delay_bucket_order(F.col("_b")), F.lit(0)).alias("_o"),
        )
        .orderBy("_o")
        .drop("_o")
    )


def seller_scorecard(spark: SparkSession, data_dir: str, prior_weight: float = 10.0) -> DataFrame:
    """Per seller: volume, bad rate, late share, median delivery days, smoothed score."""
    pop = population(spark, data_dir)
    m = pop.agg(F.avg("target").alias("m")).first()["m"] or 0.0
    delivered = F.col("order_delivered_customer_date")
    late = F.when(delivered.isNotNull(), (delivered > F.col("order_estimated_delivery_date")).cast("int"))
    days = days_between(F.col("order_purchase_timestamp"), delivered)
    rows = pop.where(F.col("seller_id").isNotNull()).withColumn("_days", days)
    medians = grouped_exact_percentiles(rows, ["seller_id"], "_days", [0.5]).select(
        "seller_id", F.col("p_0").alias("median_delivery_days")
    )
    return (
        rows.groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("target").alias("_bad"),
            F.avg(late).alias("late_share"),
        )
        .join(medians, "seller_id", "left")
        .select(
            "seller_id",
            "orders",
            (F.col("_bad") / F.col("orders")).alias("bad_rate"),
            "late_share",
            "median_delivery_days",
            ((F.col("_bad") + F.lit(prior_weight * m)) / (F.col("orders") + F.lit(prior_weight))).alias(
                "smoothed_score"
            ),
        )
    )


def lateness_star_effect(spark: SparkSession, data_dir: str, cap_days: int = 30) -> DataFrame:
    """Share of one-star reviews per whole day of lateness (0 = on time, capped at 30)."""
    pop = population(spark, data_dir)
    delay = days_between(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    late_days = F.least(F.greatest(F.ceil(delay), F.lit(0)), F.lit(cap_days)).cast("int")
    per_day = (
        pop.where(F.col("order_delivered_customer_date").isNotNull())
        .groupBy(late_days.alias("late_days"))
        .agg(F.count("*").alias("rows"), F.avg((F.col("review_score") == 1).cast("double")).alias("one_star_share"))
    )
    # The on-time share is one of at most 31 rows.
    from pyspark.sql import Window

    base = F.max(F.when(F.col("late_days") == 0, F.col("one_star_share"))).over(Window.partitionBy(F.lit(1)))
    return per_day.select(
        "late_days",
        "rows",
        "one_star_share",
        F.when(base > 0, F.col("one_star_share") / base).alias("ratio"),
    ).orderBy("late_days")


def reviews_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    return history.reviews_by_seller(parsed_reviews(spark, data_dir), items)


def seller_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    return history.seller_daily_reviews(parsed_reviews(spark, data_dir), items)


def seller_rolling_reviews(spark: SparkSession, data_dir: str, window_days: int = 60) -> DataFrame:
    return history.seller_rolling_reviews(seller_daily_reviews(spark, data_dir), window_days)


def seller_recent_defect_rate(spark: SparkSession, data_dir: str, window_days: int = 60) -> DataFrame:
    """Point-in-time seller defect rate at each population row's purchase time."""
    items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    rows = population(spark, data_dir).select("order_id", "seller_id", "order_purchase_timestamp")
    return history.seller_recent_defect_rate(rows, parsed_reviews(spark, data_dir), items, window_days)


def time_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's 0-based position in (purchase time, order id) order."""
    orders = load_tables(spark, data_dir, ["shop_orders"])["shop_orders"]
    return with_position(
        orders.select("order_id", "order_purchase_timestamp"), ["order_purchase_timestamp", "order_id"]
    ).select("order_id", "order_purchase_timestamp", "position")


def temporal_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    return split_population(spark, data_dir, test_size).select("order_id", "order_purchase_timestamp", "split", "cut")


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = split_population(spark, data_dir)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return history.fit_seller_history(train)


def apply_seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    return history.apply_seller_history(test, history.fit_seller_history(train)).select(
        "order_id", "seller_id", "seller_risk_score", "seller_orders", "is_new_seller"
    )


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return history.fit_route_stats(train)


def approx_route_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    return history.approx_route_medians(train).select(
        "seller_state", "customer_state", "route_volume", "approx_median_days"
    )


def apply_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    return history.apply_route_stats(test, history.fit_route_stats(train)).select(
        "order_id",
        "route_median_days",
        "route_std_days",
        "route_volume",
        "days_estimated",
        "gap_promise_vs_reality",
        "is_optimistic_promise",
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows that found no seller history or no route statistics."""
    train, test = _train_test(spark, data_dir)
    sellers = history.fit_seller_history(train).select("seller_id", F.lit(True).alias("_seen_seller"))
    routes = history.fit_route_stats(train).select("seller_state", "customer_state", F.lit(True).alias("_seen_route"))
    marked = test.join(sellers, "seller_id", "left").join(routes, ["seller_state", "customer_state"], "left")
    counts = marked.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_seen_seller").isNull()).alias("seller_misses"),
        F.count_if(F.col("_seen_route").isNull()).alias("route_misses"),
    )
    stacked = counts.select(
        "rows",
        F.explode(
            F.array(
                F.struct(F.lit("seller").alias("lookup"), F.col("seller_misses").alias("misses")),
                F.struct(F.lit("route").alias("lookup"), F.col("route_misses").alias("misses")),
            )
        ).alias("x"),
    )
    return stacked.select(
        "x.lookup",
        "rows",
        "x.misses",
        F.coalesce(F.try_divide(F.col("x.misses"), F.col("rows")), F.lit(0.0)).alias("miss_share"),
    )


def seller_risk_trend(spark: SparkSession, data_dir: str, window_days: int = 60) -> DataFrame:
    """Recent seller defect rate minus the learned lifetime score, per test row."""
    items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    train, test = _train_test(spark, data_dir)
    scored = history.apply_seller_history(test, history.fit_seller_history(train))
    recent = history.seller_recent_defect_rate(scored, parsed_reviews(spark, data_dir), items, window_days)
    return recent.select(
        "order_id",
        "seller_recent_defect_rate",
        "seller_risk_score",
        (F.col("seller_recent_defect_rate") - F.col("seller_risk_score")).alias("seller_risk_trend"),
    )


def seller_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by their seller's training-period smoothed bad-review rate."""
    train, test = _train_test(spark, data_dir)
    scored = history.apply_seller_history(test, history.fit_seller_history(train))
    return scored.select("order_id", F.col("seller_risk_score").alias("risk_score"), "target").persist()


def seller_record_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders tiered at the 95th/50th percentile of their seller-record score."""
    scored = seller_record_scores(spark, data_dir)
    return decisions.risk_tiers(scored, 95, 50).select("order_id", "risk_score", "target", "tier")


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller-record scores tiered at the 95th/70th percentile."""
    return decisions.risk_tiers(seller_record_scores(spark, data_dir), 95, 70).select(
        "order_id", "risk_score", "tier", "high", "low"
    )


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.tier_summary(seller_record_tiers(spark, data_dir))


def tier_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.tier_lift(seller_record_tiers(spark, data_dir))


def approx_risk_cuts(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th and 50th percentile cuts (rank error at most n / accuracy)."""
    scored = seller_record_scores(spark, data_dir)
    return scored.agg(
        F.percentile_approx("risk_score", F.array(F.lit(0.95), F.lit(0.5)), accuracy).alias("c")
    ).select(F.col("c")[0].alias("high_cut"), F.col("c")[1].alias("low_cut"))


def best_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_f2_threshold(seller_record_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    return metrics.classification_report(seller_record_scores(spark, data_dir), threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(seller_record_scores(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.brier_score(seller_record_scores(spark, data_dir))


def tail_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.15) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    rows = train.select("order_id", "order_purchase_timestamp", "review_score")
    return splits.tail_holdout(rows, fraction, ["order_purchase_timestamp", "order_id", "review_score"]).select(
        "order_id", "order_purchase_timestamp", "role"
    )


def expanding_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    positioned = with_position(
        train.select("order_id", "order_purchase_timestamp"), ["order_purchase_timestamp", "order_id"]
    )
    return splits.expanding_folds(positioned, k)
