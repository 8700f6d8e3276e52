"""Seller and route history: fitted lookups and point-in-time seller features.

Fits run on training rows only and return small lookup frames; applying one is
a left join plus fallbacks. Reviews are first reduced to one row per seller
and day (partial aggregation), so the trailing window - partitioned by seller -
sees at most one row per seller-day, not one per review, and the as-of lookup
is an equi-join on (seller, day) that AQE can split for a hot seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.dates import days_between
from ordersight.functions.features import bad_review, flag
from ordersight.operators.quantiles import grouped_exact_percentiles
from ordersight.operators.sizing import broadcast_if_small

UNSEEN_SELLER_SCORE = 0.15
NEW_SELLER_ORDERS = 5
PRIOR_WEIGHT = 10.0
UNSEEN_ROUTE_MEDIAN_DAYS = 7.0


def fit_seller_history(train: DataFrame, target_col: str = "target", prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Per seller: smoothed bad-review rate (sum y + w m) / (n + w) and row count n.

    m is the mean target over all training rows; rows without a seller count
    toward m but form no group.
    """
    m = train.agg(F.avg(F.col(target_col).cast("double")).alias("m")).first()["m"] or 0.0
    return (
        train.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count("*").alias("seller_orders"), F.sum(target_col).alias("_bad"))
        .select(
            "seller_id",
            ((F.col("_bad") + F.lit(prior_weight * m)) / (F.col("seller_orders") + F.lit(prior_weight))).alias(
                "seller_risk_score"
            ),
            "seller_orders",
        )
    )


def apply_seller_history(df: DataFrame, lookup: DataFrame, fallback: float = UNSEEN_SELLER_SCORE) -> DataFrame:
    """Attach seller_risk_score, seller_orders and is_new_seller (< 5 orders).

    A null or unseen seller gets ``fallback`` and 0 orders.
    """
    joined = df.join(broadcast_if_small(lookup.select("seller_id", "seller_risk_score", "seller_orders")), "seller_id", "left")
    return joined.withColumn(
        "seller_risk_score", F.coalesce(F.col("seller_risk_score"), F.lit(fallback))
    ).withColumn("seller_orders", F.coalesce(F.col("seller_orders"), F.lit(0).cast("bigint"))).withColumn(
        "is_new_seller", flag(F.col("seller_orders") < NEW_SELLER_ORDERS)
    )


def route_days(train: DataFrame) -> DataFrame:
    """Purchase-to-delivery days of training rows with a delivery time and both states."""
    return train.where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("seller_state").isNotNull()
        & F.col("customer_state").isNotNull()
    ).select(
        "seller_state",
        "customer_state",
        days_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias("days"),
    )


def fit_route_stats(train: DataFrame) -> DataFrame:
    """Per (seller_state, customer_state): exact median, sample deviation and volume of delivery days.

    Routes are bounded by the number of state pairs, so the exact medians come
    from the distributed order-statistic search rather than one buffer per route.
    """
    days = route_days(train)
    stats = days.groupBy("seller_state", "customer_state").agg(
        F.stddev_samp("days").alias("route_std_days"), F.count("*").alias("route_volume")
    )
    medians = grouped_exact_percentiles(days, ["seller_state", "customer_state"], "days", [0.5])
    return stats.join(
        medians.select("seller_state", "customer_state", F.col("p_0").alias("route_median_days")),
        ["seller_state", "customer_state"],
        "left",
    ).select("seller_state", "customer_state", "route_median_days", "route_std_days", "route_volume")


def approx_route_medians(train: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route: exact volume and an approximate median (rank error about volume / accuracy)."""
    return route_days(train).groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("route_volume"),
        F.percentile_approx("days", 0.5, accuracy).alias("approx_median_days"),
    )


def apply_route_stats(df: DataFrame, lookup: DataFrame, fallback_median: float = UNSEEN_ROUTE_MEDIAN_DAYS) -> DataFrame:
    """Attach route statistics and the promise gap.

    An unseen route (or a null state) gets median ``fallback_median``, a null
    deviation and volume 0. days_estimated is purchase to estimate in days;
    gap_promise_vs_reality = days_estimated - route median;
    is_optimistic_promise = gap < -2.
    """
    joined = df.join(broadcast_if_small(lookup), ["seller_state", "customer_state"], "left")
    est = days_between(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))
    return (
        joined.withColumn("route_median_days", F.coalesce(F.col("route_median_days"), F.lit(fallback_median)))
        .withColumn("route_volume", F.coalesce(F.col("route_volume"), F.lit(0).cast("bigint")))
        .withColumn("days_estimated", est)
        .withColumn("gap_promise_vs_reality", F.col("days_estimated") - F.col("route_median_days"))
        .withColumn("is_optimistic_promise", flag(F.col("gap_promise_vs_reality") < -2))
    )


def reviews_by_seller(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Each review row joined to every distinct seller of its order, with is_bad (score <= 3)."""
    pairs = items.select("order_id", "seller_id").distinct()
    return reviews.select("order_id", "review_score", "review_creation_date").join(pairs, "order_id").select(
        "order_id", "seller_id", "review_score", "review_creation_date", bad_review(F.col("review_score")).alias("is_bad")
    )


def daily_review_counts(by_seller: DataFrame) -> DataFrame:
    """Bad and total reviews per seller per review day (days with reviews only)."""
    return (
        by_seller.where(F.col("review_creation_date").isNotNull())
        .groupBy("seller_id", F.to_date("review_creation_date").alias("review_day"))
        .agg(F.sum("is_bad").cast("bigint").alias("bad_reviews"), F.count("*").alias("total_reviews"))
    )


def zero_fill_days(counts: DataFrame) -> DataFrame:
    """Add 0-count rows for every day between each seller's first and last review day.

    ``counts`` has one row per seller and day. Each is followed by the days up to the seller's
    next one, so only days with reviews are shuffled. Reviews without a seller count as 0.
    """
    by_day = Window.partitionBy("seller_id").orderBy("review_day")
    until = F.coalesce(F.date_sub(F.lead("review_day").over(by_day), 1), F.col("review_day"))
    days = counts.select("*", until.alias("_until")).select("*", F.explode(F.sequence("review_day", "_until")).alias("_day"))
    counted = (F.col("_day") == F.col("review_day")) & F.col("seller_id").isNotNull()
    return days.select(
        "seller_id",
        F.col("_day").alias("review_day"),
        *[F.coalesce(F.when(counted, F.col(c)), F.lit(0).cast("bigint")).alias(c) for c in ("bad_reviews", "total_reviews")],
    )


def seller_daily_reviews(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller and day, bad and total reviews, zero-filled between first and last review day."""
    return zero_fill_days(daily_review_counts(reviews_by_seller(reviews, items)))


def seller_rolling_reviews(daily: DataFrame, window_days: int = 60) -> DataFrame:
    """Trailing ``window_days`` sums per seller-day and the smoothed rate (bad + 1) / (total + 5).

    A trailing sum is what the seller has had so far less what it had before the window, so each
    day is added up once, however long the window is.
    """
    by_day = Window.partitionBy("seller_id").orderBy(F.unix_date("review_day"))
    so_far = by_day.rangeBetween(Window.unboundedPreceding, 0)
    before = by_day.rangeBetween(Window.unboundedPreceding, -window_days)

    def trailing(count: str) -> F.Column:
        return F.sum(count).over(so_far) - F.coalesce(F.sum(count).over(before), F.lit(0))

    return daily.select(
        "seller_id",
        "review_day",
        trailing("bad_reviews").alias("bad_w"),
        trailing("total_reviews").alias("total_w"),
    ).withColumn("seller_recent_defect_rate", (F.col("bad_w") + 1) / (F.col("total_w") + 5))


def mean_recent_rate(history: DataFrame) -> float | None:
    """Mean rate over all seller-days, for orders whose seller has no recent history."""
    return history.agg(F.avg("seller_recent_defect_rate").alias("m")).first()["m"]


def asof_seller_rate(
    rows: DataFrame,
    history: DataFrame,
    tolerance_days: int = 60,
    ts_col: str = "order_purchase_timestamp",
    lag_days: int = 0,
    mean_rate: float | None = None,
) -> DataFrame:
    """Point-in-time seller rate: the latest history day D (as midnight) with D <= t and t - D <= tolerance.

    The history has one row for every day between a seller's first and last
    review day, so the as-of match is an equi-join: D = min(date(t), last day),
    kept when D >= first day and t - D <= tolerance. That needs one row per
    seller (its span) and one equi-join on (seller, day); no window runs over
    order rows, so a seller holding a third of all orders is split by AQE's
    skew-join handling like any other hot key. No match (or a null seller)
    gives ``mean_rate``, or else that over all history rows. ``lag_days`` moves history
    later, keeping reviews written later on the purchase day out of reach.
    """
    history = history.persist()
    if mean_rate is None:
        mean_rate = mean_recent_rate(history)
    hist = history.select(
        "seller_id",
        F.date_add("review_day", lag_days).alias("_d"),
        F.col("seller_recent_defect_rate").alias("_rate"),
    )
    span = hist.groupBy("seller_id").agg(F.min("_d").alias("_first"), F.max("_d").alias("_last"))
    day = F.to_date(F.col(ts_col))
    with_span = rows.join(broadcast_if_small(span), "seller_id", "left")
    match_day = F.least(day, F.col("_last"))
    in_reach = (
        (match_day >= F.col("_first"))
        & (F.col(ts_col) <= F.timestamp_add("DAY", F.lit(tolerance_days), match_day.cast("timestamp_ntz")))
    )
    keyed = with_span.withColumn("_d", F.when(in_reach, match_day))
    joined = keyed.join(hist, ["seller_id", "_d"], "left")
    out_cols = [c for c in rows.columns]
    return joined.select(
        *out_cols, F.coalesce(F.col("_rate"), F.lit(mean_rate)).alias("seller_recent_defect_rate")
    )


def seller_recent_defect_rate(
    rows: DataFrame, reviews: DataFrame, items: DataFrame, window_days: int = 60, lag_days: int = 0
) -> DataFrame:
    """Reviews -> seller-day counts -> trailing rate -> as-of lookup at each row's purchase time."""
    rolling = seller_rolling_reviews(seller_daily_reviews(reviews, items), window_days)
    return asof_seller_rate(rows, rolling, window_days, lag_days=lag_days)
