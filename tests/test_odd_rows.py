"""Jobs on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordersight.plans import exploration, orders
from ordersight.plans.common import build_fact
from ordersight.sources.tables import load_marketplace_tables, load_tables, parse_review_dates
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table folder")
    return path


def test_fact_row_count_law(spark, odd_dir):
    t = load_tables(spark, odd_dir, ["shop_orders", "order_reviews"])
    reviews_per_order = t["order_reviews"].groupBy("order_id").count()
    want = (
        t["shop_orders"].join(reviews_per_order, "order_id", "left")
        .select(F.sum(F.greatest(F.coalesce("count", F.lit(0)), F.lit(1)))).first()[0]
    )
    assert build_fact(spark, odd_dir).count() == want


def test_quarantine_law(spark, odd_dir, tmp_path):
    counts = load_marketplace_tables(spark, odd_dir, str(tmp_path / "clean")).collect()
    for r in counts:
        assert r["rows_read"] == r["rows_kept"] + r["rows_quarantined"]
        if r["table_name"] != "order_reviews":
            assert r["rows_quarantined"] == 0
    reviews = load_tables(spark, odd_dir, ["order_reviews"])["order_reviews"]
    bad = parse_review_dates(reviews).where(F.col("bad_creation_text") | F.col("bad_answer_text")).count()
    assert [r["rows_quarantined"] for r in counts if r["table_name"] == "order_reviews"] == [bad]


def test_reports_run_on_odd_rows(spark, odd_dir):
    for job in (orders.seller_record_tiers, orders.tier_summary, orders.seller_daily_reviews, exploration.catalog_profile, exploration.order_trend):
        job(spark, odd_dir).collect()
