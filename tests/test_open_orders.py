"""Open orders are scored one by one from saved state; a backtested month knows nothing of later orders."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from ordersight.operators import models
from ordersight.plans import audit
from ordersight.plans.common import FACT_TABLES
from ordersight.plans.open_orders import OPEN_STATUSES, score_open
from ordersight.plans.training import load_state
from ordersight.sources.tables import load_tables


def test_open_orders_do_not_affect_each_other(spark, small_dir, trained):
    state = load_state(spark, trained.saved_path)
    tables = load_tables(spark, small_dir, [*FACT_TABLES, "geolocation"])
    orders = tables["shop_orders"]
    # Delivered orders, some with several reviews, pass for open ones, and one order has no lines.
    more = orders.withColumn("order_status", F.when(F.col("order_id") < "3", "shipped").otherwise(F.col("order_status")))
    lone = orders.limit(1).withColumns({"order_id": F.lit("no lines"), "order_status": F.lit("created")})
    few = {r.order_id: r for r in score_open(tables, state).collect()}
    many = score_open({**tables, "shop_orders": more.unionByName(lone)}, state).collect()
    found = {r.order_id: r for r in many}
    assert len(found) == len(many) == more.where(F.col("order_status").isin(OPEN_STATUSES)).count() + 1 > len(few)
    assert all(found[key] == row for key, row in few.items())
    assert found["no lines"].seller_id is None
    assert all(0 <= r.risk_score <= 1 for r in many)


def test_sigmoid_is_the_likeliest(spark):
    draw = np.random.default_rng(3)
    margins = draw.normal(size=500) * 2
    labels = (draw.random(500) < 1 / (1 + np.exp(0.7 - 0.5 * margins))).astype(int)
    rows = spark.createDataFrame(list(zip(margins.tolist(), labels.tolist(), strict=True)), "margin double, target int")
    a, b = models.fit_sigmoid(rows)

    def loss(a, b):
        return np.log1p(np.exp(-(2 * labels - 1) * (a * margins + b))).sum()

    assert all(loss(a, b) < loss(a + x, b + y) for x in (-0.01, 0, 0.01) for y in (-0.01, 0, 0.01) if x or y)
    got = rows.select(models.sigmoid_calibrated((a, b), F.col("margin"))).toPandas().iloc[:, 0]
    assert np.allclose(got, 1 / (1 + np.exp(-(a * margins + b))))


def test_each_check_finds_its_row(spark, small_dir):
    tables = load_tables(spark, small_dir)
    before = {r.check_name: r.rows_failed for r in audit.audit(tables)[0].collect()}

    def changed(name: str, **values) -> None:
        row = tables[name].limit(1).withColumns({c: F.lit(v).cast(tables[name].schema[c].dataType) for c, v in values.items()})
        tables[name] = tables[name].unionByName(row)

    # Rows made up for this test.
    changed("order_items", order_id="x1", order_item_id=7, product_id=None, seller_id="x")
    changed("order_reviews", order_id="x2")
    tables["order_reviews"] = tables["order_reviews"].unionByName(tables["order_reviews"].where("order_id = 'x2'"))
    changed("order_payments", order_id=None)
    changed("shop_orders", order_id="x3", order_status="delivered", customer_id="x", order_delivered_customer_date=None)
    late = {"order_delivered_carrier_date": "2018-01-02 00:00:00", "order_delivered_customer_date": "2018-01-01 00:00:00"}
    changed("shop_orders", order_id="x4", order_status="delivered", **late)
    changed("shop_customers", customer_id="x5", customer_zip_code_prefix=-1)
    changed("shop_sellers", seller_id="x6", seller_zip_code_prefix=None)
    counts, failures = audit.audit(tables)
    more = {r.check_name: r.rows_failed - before[r.check_name] for r in counts.collect()}
    twice = {"order_without_lines", "order_without_review", "review_without_order"}
    assert more == {name: 2 if name in twice else 1 for name in before}
    assert {r.key for r in failures.where("check_name = 'line_without_order'").collect()} >= {"x1/7"}
