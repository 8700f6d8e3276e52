"""Scores the orders that are still under way, from the marketplace tables and a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import history
from ordersight.operators.decisions import action_plan
from ordersight.plans.common import FACT_TABLES, fact_of
from ordersight.plans.features import order_features, seller_reviews_of
from ordersight.plans.scoring import score_features
from ordersight.plans.training import FittedState, load_state, saved_model
from ordersight.session import written
from ordersight.sources.tables import load_tables

OPEN_STATUSES = ["created", "approved", "invoiced", "processing", "shipped"]


def score_open(tables: dict[str, DataFrame], state: FittedState) -> DataFrame:
    """Risk, tier and support action of every order under way.

    Nothing is learned here: seller and route history, the means that stand in
    for missing values and the models all come from ``state``. So an order's row
    depends on its own lines, its seller's reviews before the purchase and the
    saved state, never on other open orders.
    """
    open_orders = tables["shop_orders"].where(F.col("order_status").isin(OPEN_STATUSES))
    # Without reviews, the fact table has one row for each order.
    facts = fact_of({**{n: t for n, t in tables.items() if n != "order_reviews"}, "shop_orders": open_orders})
    rows, _ = order_features(facts, tables["geolocation"], seller_reviews_of(tables), stand_ins=state.stand_ins)
    rows = history.apply_seller_history(rows, state.seller_lookup)
    rows = history.apply_route_stats(rows, state.route_lookup)
    kept = [F.col(c) for c in ("order_id", "order_purchase_timestamp", "seller_id")]
    return action_plan(score_features(rows, state, *kept), state.high_cut, state.low_cut)


def score_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return :func:`score_open` of ``data_dir`` under its latest saved model (trained first if there is none)."""
    state = load_state(spark, saved_model(spark, data_dir))
    return written(score_open(load_tables(spark, data_dir, [*FACT_TABLES, "geolocation"]), state), "scored_open_orders")
