"""Shared steps of the jobs: the order fact table, the population and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.features import bad_review
from ordersight.operators.relational import delivered_reviewed, order_fact
from ordersight.operators.splits import temporal_split
from ordersight.sources.tables import load_tables, parse_review_dates


def parsed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir, ["order_reviews"])
    return parse_review_dates(tables["order_reviews"])


FACT_TABLES = ["shop_orders", "order_reviews", "order_items", "shop_customers", "shop_sellers", "products", "category_names"]


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact table of the tables in ``data_dir``."""
    return fact_of(load_tables(spark, data_dir, FACT_TABLES))


def fact_of(t: dict[str, DataFrame]) -> DataFrame:
    """The order fact table of the given tables; without reviews, one row for each order."""
    reviews = parse_review_dates(t["order_reviews"]) if "order_reviews" in t else None
    return order_fact(
        t["shop_orders"],
        reviews,
        t.get("order_items"),
        t.get("shop_customers"),
        t.get("shop_sellers"),
        t.get("products"),
        t.get("category_names"),
    )


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered, reviewed fact rows with the bad-review target."""
    return population_of(load_tables(spark, data_dir, FACT_TABLES))


def population_of(t: dict[str, DataFrame]) -> DataFrame:
    """:func:`population` of the given tables."""
    return delivered_reviewed(fact_of(t)).withColumn("target", bad_review(F.col("review_score")))


def split_population(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """The population with ``split`` and ``cut``, persisted for the several jobs that read it."""
    pop = population(spark, data_dir).persist()
    return temporal_split(pop, test_size=test_size)
