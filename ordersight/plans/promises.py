"""Delivery times to promise, and what support should know before it contacts a buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.functions.dates import days_between
from ordersight.operators.quantiles import grouped_exact_percentiles
from ordersight.plans.common import split_population
from ordersight.plans.open_orders import OPEN_STATUSES
from ordersight.sources.tables import load_tables

ROUTE = ["seller_state", "customer_state"]


def route_promises(deliveries: DataFrame, kept_share: float = 0.95) -> DataFrame:
    """For each route, the promise made so far and the one that ``kept_share`` of earlier deliveries would keep.

    ``deliveries`` has one row for each delivered order with ``split``, the two
    states, and the ``days`` it took and was ``promised``. Only 'train' rows set
    the promises; 'test' rows show how often each was or would have been broken.
    """
    earlier = deliveries.where("split = 'train'")
    promised = grouped_exact_percentiles(earlier, ROUTE, "promised", [0.5]).withColumnRenamed("p_0", "promised_days")
    needed = grouped_exact_percentiles(earlier, ROUTE, "days", [kept_share]).withColumnRenamed("p_0", "needed_days")
    routes = earlier.groupBy(*ROUTE).agg(F.count("*").alias("route_volume")).join(promised, ROUTE).join(needed, ROUTE)
    later = (
        deliveries.where("split = 'test'")
        .join(routes.select(*ROUTE, "needed_days"), ROUTE)
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("test_rows"),
            F.avg((F.col("days") > F.col("promised")).cast("int")).alias("late_share"),
            F.avg((F.col("days") > F.col("needed_days")).cast("int")).alias("late_share_needed"),
        )
    )
    return routes.join(later, ROUTE, "left").select(
        *ROUTE,
        "route_volume",
        "promised_days",
        "needed_days",
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        "late_share",
        "late_share_needed",
    )


def delivery_promise_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`route_promises` of the delivered, reviewed orders, split by purchase time."""
    bought = F.col("order_purchase_timestamp")
    rows = split_population(spark, data_dir).select(
        *ROUTE,
        "split",
        days_between(bought, F.col("order_delivered_customer_date")).alias("days"),
        days_between(bought, F.col("order_estimated_delivery_date")).alias("promised"),
    )
    return route_promises(rows.dropna(subset=["days", *ROUTE]))


def buyer_context(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each order under way with its delay so far and its buyer's earlier orders, late deliveries and bad reviews.

    Delay is counted up to the latest purchase in ``orders``. A buyer's orders are
    first summed for each purchase time, so orders placed at the same instant
    don't count as earlier than each other.
    """
    bad = reviews.where("review_score <= 3").select("order_id").distinct().withColumn("_bad", F.lit(1))
    buyers = customers.select("customer_id", "customer_unique_id")
    known = orders.join(buyers, "customer_id", "left").join(bad, "order_id", "left")
    under_way = F.col("order_status").isin(OPEN_STATUSES)
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    at_a_time = (
        known.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id", "order_purchase_timestamp")
        .agg(F.count("*").alias("_orders"), F.count_if(late).alias("_late"), F.count("_bad").alias("_bad"))
    )
    before = (
        Window.partitionBy("customer_unique_id")
        .orderBy("order_purchase_timestamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = at_a_time.select(
        "customer_unique_id",
        "order_purchase_timestamp",
        F.sum("_orders").over(before).alias("previous_orders"),
        F.sum("_late").over(before).alias("previous_late"),
        F.sum("_bad").over(before).alias("previous_bad"),
        F.max("order_purchase_timestamp").over(before).alias("last_purchase"),
    )
    now = F.lit(orders.agg(F.max("order_purchase_timestamp")).first()[0]).cast("timestamp_ntz")
    counts = ["previous_orders", "previous_late", "previous_bad"]
    return (
        known.where(under_way)
        .join(earlier, ["customer_unique_id", "order_purchase_timestamp"], "left")
        .select(
            "order_id",
            "customer_unique_id",
            days_between(F.col("order_estimated_delivery_date"), now).alias("delay_days"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
            "last_purchase",
        )
    )


def outreach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`buyer_context` of the tables in ``data_dir``."""
    tables = load_tables(spark, data_dir, ["shop_orders", "shop_customers", "order_reviews"])
    return buyer_context(tables["shop_orders"], tables["shop_customers"], tables["order_reviews"])
