"""Small hand-computed cases for the operators, built from rows made here."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.functions.features import bad_review, calendar_columns, delay_bucket, haversine_km
from ordersight.operators import history, prepare, quantiles, relational, splits
from ordersight.operators.ranking import with_position, with_total_before
from ordersight.plans import features


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_rollup_and_fact_fan_out(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", ts("2018-01-01 10:00:00"), None, None, None, ts("2018-01-10 00:00:00"))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,"
        " order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz,"
        " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    items = spark.createDataFrame(
        [("o1", 2, "p2", "B", 20.0, 3.0), ("o1", 1, "p1", "A", 10.0, 2.0), ("ghost", 1, "p9", "Z", 1.0, 1.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double",
    )
    reviews = spark.createDataFrame(
        [("o1", 5, None, None), ("o1", 1, "ruim", None)],
        "order_id string, review_score int, review_comment_message string, review_creation_date timestamp_ntz",
    )
    roll = {r["order_id"]: r for r in relational.order_item_rollup(items).collect()}
    assert roll["o1"]["num_items"] == 2 and roll["o1"]["seller_id"] == "A" and roll["o1"]["product_id"] == "p1"
    assert roll["o1"]["total_price"] == 30.0 and roll["o1"]["total_freight"] == 5.0
    assert "ghost" in roll
    fact = relational.order_fact(orders, reviews, items).collect()
    assert len(fact) == 2
    assert {r["seller_id"] for r in fact} == {"A"} and {r["total_price"] for r in fact} == {30.0}
    assert all(r["product_photos_qty"] == 0 for r in fact)


def test_seller_history_and_fallback(spark):
    rows = [("A", t) for t in (1, 1, 0, 0)] + [("B", 0)] * 6
    train = spark.createDataFrame(rows, "seller_id string, target int")
    hist = {r["seller_id"]: r for r in history.fit_seller_history(train).collect()}
    assert math.isclose(hist["A"]["seller_risk_score"], 2 / 7)
    assert math.isclose(hist["B"]["seller_risk_score"], 1 / 8)
    test = spark.createDataFrame([("A",), ("B",), ("C",), (None,)], "seller_id string")
    applied = {r["seller_id"]: r for r in history.apply_seller_history(test, history.fit_seller_history(train)).collect()}
    assert applied["A"]["is_new_seller"] == 1 and applied["B"]["is_new_seller"] == 0
    assert applied["C"]["seller_risk_score"] == 0.15 and applied["C"]["seller_orders"] == 0
    assert applied[None]["seller_risk_score"] == 0.15


def test_route_stats_and_unseen_route(spark):
    start = ts("2018-01-01 00:00:00")
    rows = [("SP", "RJ", start, start + dt.timedelta(days=d), start + dt.timedelta(days=10)) for d in (2, 4, 9)]
    schema = (
        "seller_state string, customer_state string, order_purchase_timestamp timestamp_ntz,"
        " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    )
    train = spark.createDataFrame(rows, schema)
    stats = history.fit_route_stats(train).collect()
    assert len(stats) == 1
    r = stats[0]
    assert r["route_median_days"] == 4 and math.isclose(r["route_std_days"], math.sqrt(13)) and r["route_volume"] == 3
    test = spark.createDataFrame([("MG", "BA", start, None, start + dt.timedelta(days=3))], schema)
    out = history.apply_route_stats(test, history.fit_route_stats(train)).first()
    assert out["route_median_days"] == 7 and out["route_std_days"] is None and out["route_volume"] == 0
    assert math.isclose(out["gap_promise_vs_reality"], -4) and out["is_optimistic_promise"] == 1


def _review_history(spark):
    reviews = spark.createDataFrame(
        [("o1", 1, ts("2018-01-01 00:00:00")), ("o2", 5, ts("2018-01-02 00:00:00")), ("o3", 2, ts("2018-01-05 00:00:00"))],
        "order_id string, review_score int, review_creation_date timestamp_ntz",
    )
    items = spark.createDataFrame([("o1", "S"), ("o2", "S"), ("o3", "S")], "order_id string, seller_id string")
    return reviews, items


def test_rolling_rate_window_three_days(spark):
    reviews, items = _review_history(spark)
    daily = history.seller_daily_reviews(reviews, items)
    rolled = history.seller_rolling_reviews(daily, 3).orderBy("review_day").collect()
    got = [r["seller_recent_defect_rate"] for r in rolled]
    assert len(got) == 5
    for g, want in zip(got, [1 / 3, 2 / 7, 2 / 7, 1 / 6, 1 / 3]):
        assert math.isclose(g, want)


def test_rolling_sums_do_not_add_up_each_window_again(spark):
    """Every frame starts with a seller's first day, so that Spark keeps a running sum."""
    days = spark.sql(
        "SELECT 's' AS seller_id, day AS review_day, 1L AS bad_reviews, 2L AS total_reviews"
        " FROM VALUES (DATE'2018-01-01'), (DATE'2018-01-02'), (DATE'2018-01-09') AS t(day)"
    )
    rolled = history.seller_rolling_reviews(days, 3)
    assert [(r["bad_w"], r["total_w"]) for r in rolled.orderBy("review_day").collect()] == [(1, 2), (2, 4), (1, 2)]
    frames = re.findall(r"RangeFrame, ([^,]+),", rolled._jdf.queryExecution().optimizedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}


def test_empty_days_are_filled_without_a_join(spark):
    counts = spark.sql(
        "SELECT * FROM VALUES ('a', DATE'2018-01-01', 1L, 2L), ('a', DATE'2018-01-04', 0L, 1L), ('b', DATE'2018-01-02', 1L, 1L),"
        " (NULL, DATE'2018-01-01', 1L, 1L), (NULL, DATE'2018-01-02', 1L, 1L) AS t(seller_id, review_day, bad_reviews, total_reviews)"
    )
    filled = history.zero_fill_days(counts)
    assert "Join" not in filled._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((r[0] or "", r[1].day, r[2], r[3]) for r in filled.collect())
    assert got == [("", 1, 0, 0), ("", 2, 0, 0), ("a", 1, 1, 2), ("a", 2, 0, 0), ("a", 3, 0, 0), ("a", 4, 0, 1), ("b", 2, 1, 1)]


def test_features_carry_no_facts_that_they_do_not_read(spark, monkeypatch):
    class Seen(Exception):
        pass

    def first_step(rows, *_):
        raise Seen(rows.columns)

    monkeypatch.setattr(features, "order_features", first_step)
    facts = spark.createDataFrame([], "order_id string, review_comment_message string, customer_city string, target int")
    with pytest.raises(Seen) as seen:
        features.features_of(facts, None, None)
    assert seen.value.args[0] == ["order_id", "target"]


def test_point_in_time_rate(spark):
    reviews, items = _review_history(spark)
    rows = spark.createDataFrame(
        [
            ("a", "S", ts("2017-12-31 12:00:00")),
            ("b", "S", ts("2018-01-04 10:00:00")),
            ("c", "S", ts("2018-01-08 00:00:00")),
            ("d", "S", ts("2018-01-08 00:00:01")),
            ("e", None, ts("2018-01-04 10:00:00")),
        ],
        "order_id string, seller_id string, order_purchase_timestamp timestamp_ntz",
    )
    out = {r["order_id"]: r["seller_recent_defect_rate"] for r in history.seller_recent_defect_rate(rows, reviews, items, 3).collect()}
    mean = 59 / 210
    assert math.isclose(out["a"], mean) and math.isclose(out["b"], 1 / 6)
    assert math.isclose(out["c"], 1 / 3) and math.isclose(out["d"], mean) and math.isclose(out["e"], mean)


def test_temporal_split_cut_goes_to_test(spark):
    days = [1, 2, 3, 4, 4]
    df = spark.createDataFrame([(str(i), ts(f"2018-01-0{d} 00:00:00")) for i, d in enumerate(days)], "order_id string, order_purchase_timestamp timestamp_ntz")
    out = splits.temporal_split(df, test_size=0.2).collect()
    assert sum(r["split"] == "train" for r in out) == 3 and sum(r["split"] == "test" for r in out) == 2
    assert out[0]["cut"] == ts("2018-01-04 00:00:00")


def test_fold_bounds_and_holdouts(spark):
    assert [(f, a, b) for f, a, b in splits.fold_bounds(10, 3)] == [(0, 4, 5), (1, 6, 7), (2, 8, 9)]
    df = spark.createDataFrame([(str(i), ts("2018-01-01 00:00:00") + dt.timedelta(hours=i)) for i in range(10)], "order_id string, order_purchase_timestamp timestamp_ntz")
    roles = [r["role"] for r in splits.tail_holdout(df, 0.15).collect()]
    assert roles.count("fit") == 9
    roles = [r["role"] for r in splits.head_split(df, 0.85).collect()]
    assert roles.count("fit") == 8


def test_positions_match_a_sort(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 500)
    df = spark.createDataFrame([(f"id{i:04d}", int(v)) for i, v in enumerate(vals)], "order_id string, v int").repartition(7)
    got = {r["order_id"]: r["position"] for r in with_position(df, ["v", "order_id"], partitions=5).collect()}
    want = sorted(range(len(vals)), key=lambda i: (vals[i], f"id{i:04d}"))
    assert [got[f"id{i:04d}"] for i in want] == list(range(len(vals)))


def test_calendar_distance_target_and_buckets(spark):
    df = spark.createDataFrame([(ts("2024-03-31 23:00:00"),)], "t timestamp_ntz")
    row = df.select(*[c.alias(n) for n, c in calendar_columns(F.col("t")).items()]).first()
    assert row["purchase_dayofweek"] == 6 and row["is_weekend"] == 1 and row["is_month_end"] == 1
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()["d"]
    assert abs(d - 111.194927) < 1e-6
    scores = spark.createDataFrame([(3,), (4,), (None,)], "s int")
    assert [r["t"] for r in scores.select(bad_review(F.col("s")).alias("t")).collect()] == [1, 0, 0]
    delays = spark.createDataFrame([(float(x),) for x in (-100, -5, 0, 3, 7, 100, 101)], "d double")
    got = [r["b"] for r in delays.select(delay_bucket(F.col("d")).alias("b")).collect()]
    assert got == [None, "(-100, -5]", "(-5, 0]", "(0, 3]", "(3, 7]", "(7, 100]", None]


def test_cap_scale_and_encode(spark):
    fit = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    cap = prepare.fit_cap(fit, ["x"], 3.0)
    assert cap["x"][3] == 10.0
    applied = prepare.apply_cap(spark.createDataFrame([(100.0,), (-50.0,), (None,)], "x double"), cap).collect()
    assert [r["x"] for r in applied] == [10.0, -50.0, None]
    sc = prepare.fit_standard(spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "x double"), ["x"])
    assert abs((1 - sc["x"][0]) / sc["x"][1] - (-1.341641)) < 1e-6
    labels = ["SP"] * 4 + ["RJ"] * 3 + ["MG"] * 2 + ["AC"]
    codes = prepare.fit_codes(spark.createDataFrame([(x,) for x in labels], "s string"), ["s"], 3)["s"]
    assert codes == {"MG": 0, "Other": 1, "RJ": 2, "SP": 3}
    enc = prepare.apply_codes(spark.createDataFrame([("AC",), (None,), ("XX",), ("SP",)], "s string"), {"s": codes}).collect()
    assert [r["s"] for r in enc] == [1.0, 1.0, 1.0, 3.0]


@pytest.mark.parametrize("n", [1, 2, 7, 400])
def test_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.lognormal(3, 1, n), 2)
    vals[: n // 3] = vals[0]
    df = spark.createDataFrame([(float(v), float(-v)) for v in vals], "a double, b double")
    got = quantiles.exact_percentiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.95, 1.0])
    for p in [0.0, 0.25, 0.5, 0.95, 1.0]:
        assert math.isclose(got[("a", p)], float(np.percentile(vals, p * 100)), rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(got[("b", p)], float(np.percentile(-vals, p * 100)), rel_tol=1e-12, abs_tol=1e-9)
    k = n // 2
    assert quantiles.kth_smallest(df, "a", k) == float(np.sort(vals)[k])
    assert quantiles.kth_smallest(df, "a", n) is None


def test_quantiles_rank_only_values_near_them(spark, monkeypatch):
    ranked = []

    def watched(df, *rest):
        ranked.append(df.count())
        return with_total_before(df, *rest)

    monkeypatch.setattr(quantiles, "with_total_before", watched)
    df = spark.range(20_001).select(F.col("id").cast("double").alias("a"), (-F.col("id")).alias("b"))
    got = quantiles.exact_percentiles(df, ["a", "b"], [0.25, 0.5])
    assert got == {("a", 0.25): 5_000.0, ("a", 0.5): 10_000.0, ("b", 0.25): -15_000.0, ("b", 0.5): -10_000.0}
    assert sum(ranked) < 1_000


def test_quantiles_beyond_the_sketch_are_found(spark):
    """Where the two ends miss a percentile, it isn't reported from between them."""
    df = spark.range(101).select(F.col("id").cast("double").alias("a"))
    found = quantiles._percentiles_between(df, [F.col("a")], [101], [0.5, 0.9], {(0, 0): (60.0, 70.0), (0, 1): (85.0, 95.0)})
    assert found == {(0, 1): 90.0}


def test_grouped_quantiles_match_numpy(spark):
    """One group, whose key is null, holds most rows, and half of those share one value."""
    rng = np.random.default_rng(11)
    values = {
        "a": np.round(rng.normal(10, 3, 37), 3),
        "b": np.array([4.0]),
        None: np.append(np.round(rng.normal(10, 3, 2000), 3), np.full(2000, 9.5)),
    }
    rows = [(g, float(v)) for g, some in values.items() for v in some]
    rows += [("a", None), ("b", float("nan")), ("without values", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r for r in quantiles.grouped_exact_percentiles(df, ["g"], "v", [0.5, 0.99]).collect()}
    assert set(got) == set(values)
    for g, some in values.items():
        assert math.isclose(got[g]["p_0"], float(np.percentile(some, 50)), rel_tol=1e-12)
        assert math.isclose(got[g]["p_1"], float(np.percentile(some, 99)), rel_tol=1e-12)


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([], "a double")
    assert quantiles.exact_percentiles(df, ["a"], [0.5]) == {("a", 0.5): None}
    assert quantiles.kth_smallest(df, "a", 0) is None
