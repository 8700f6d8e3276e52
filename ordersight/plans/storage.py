"""Jobs that write tables: cleaned inputs, the order fact, features, scored batches, CSV samples.

Each takes the folder of input tables and writes under the session's shared
work folder, into a new folder per run, so no earlier output is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.plans import features, orders, scoring
from ordersight.session import fresh_dir
from ordersight.sources import tables


def load_marketplace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean copies of every table plus quarantined review rows; one count row per table."""
    return tables.load_marketplace_tables(spark, data_dir, fresh_dir(spark, "clean_tables"))


def write_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.write_order_fact(spark, data_dir, fresh_dir(spark, "order_fact"))


def write_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.write_training_features(spark, data_dir, fresh_dir(spark, "training_features"))


def export_sample_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four seeded 100-row CSV samples of unprocessed test-period features."""
    return scoring.export_sample_csv(spark, data_dir, fresh_dir(spark, "sample_csv"))


def write_scored_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.write_scored_batch(spark, data_dir, fresh_dir(spark, "scored_uploads"))
