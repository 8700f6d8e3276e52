"""Finds records that would silently distort the order fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import written
from ordersight.sources.tables import load_tables

#: Columns that name a row of each checked table in the report.
KEYS = {
    "order_items": ["order_id", "order_item_id"],
    "order_reviews": ["review_id", "order_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "shop_orders": ["order_id"],
    "shop_customers": ["customer_id"],
    "shop_sellers": ["seller_id"],
}
#: Check, checked table and its column, and the table and column that must hold the same value.
REFERENCES = [
    ("line_without_order", "order_items", "order_id", "shop_orders", "order_id"),
    ("line_without_product", "order_items", "product_id", "products", "product_id"),
    ("line_without_seller", "order_items", "seller_id", "shop_sellers", "seller_id"),
    ("review_without_order", "order_reviews", "order_id", "shop_orders", "order_id"),
    ("payment_without_order", "order_payments", "order_id", "shop_orders", "order_id"),
    ("order_without_customer", "shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_without_lines", "shop_orders", "order_id", "order_items", "order_id"),
    ("order_without_review", "shop_orders", "order_id", "order_reviews", "order_id"),
    ("customer_zip_without_point", "shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("seller_zip_without_point", "shop_sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def audit(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Run every check; returns its row counts, and the keys of the rows that fail it.

    A null key refers to nothing, so it fails. A review that equals an earlier
    one in all columns is a repeat. Of the second table, ``rows`` says how many
    rows of a key fail.
    """
    checked, failing = [], []

    def add(check: str, table: str, rows: DataFrame, bad: DataFrame, times: Column | None = None) -> None:
        checked.append(rows.agg(F.lit(check).alias("check_name"), F.count("*").alias("rows_checked")))
        key = F.concat_ws("/", *KEYS[table]).alias("key")
        failing.append(bad.select(F.lit(check).alias("check_name"), key, (F.lit(1) if times is None else times).cast("bigint").alias("rows")))

    for check, table, column, other, other_column in REFERENCES:
        known = tables[other].select(F.col(other_column).alias("_known"))
        rows = tables[table]
        add(check, table, rows, rows.join(known, F.col(column) == F.col("_known"), "left_anti"))

    reviews = tables["order_reviews"]
    repeats = reviews.groupBy(*reviews.columns).agg(F.count("*").alias("_copies")).where("_copies > 1")
    add("repeated_review", "order_reviews", reviews, repeats, F.col("_copies") - 1)

    delivered = tables["shop_orders"].where("order_status = 'delivered'")
    arrived = F.col("order_delivered_customer_date")
    add("delivered_without_time", "shop_orders", delivered, delivered.where(arrived.isNull()))
    early = delivered.where(arrived < F.col("order_delivered_carrier_date"))
    add("delivered_before_handover", "shop_orders", delivered, early)

    failures = written(reduce(DataFrame.unionByName, failing), "audit_failures")
    failed = failures.groupBy("check_name").agg(F.sum("rows").alias("rows_failed"))
    counts = reduce(DataFrame.unionByName, checked).join(failed, "check_name", "left").fillna(0, ["rows_failed"])
    return counts, failures


def audit_marketplace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each check, with the rows it goes over and those that fail; failing keys are written besides."""
    return audit(load_tables(spark, data_dir))[0]
