"""Preparation is learned on training rows only and applied row by row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.operators import prepare
from ordersight.plans.features import engineer_features
from ordersight.plans.modelling import imputed_test_rows


def test_test_rows_do_not_change_learned_values(spark, small_dir):
    feats = engineer_features(spark, small_dir)
    table = feats.table
    train = table.where(F.col("split") == "train")
    fitted = prepare.fit_preparation(train)
    scrambled = table.where(F.col("split") == "test").withColumn("total_price", F.lit(1e9))
    refit = prepare.fit_preparation(scrambled.unionByName(train).where(F.col("split") == "train"))
    assert fitted.to_json() == refit.to_json()
    seller_a = {r["seller_id"]: r["seller_risk_score"] for r in feats.seller_lookup.collect()}
    assert all(0.0 <= v <= 1.0 for v in seller_a.values())


def test_apply_is_row_local(spark, small_dir):
    table = engineer_features(spark, small_dir).table
    prep = prepare.fit_preparation(table.where(F.col("split") == "train"))
    test = table.where(F.col("split") == "test")
    whole = prepare.apply_preparation(test, prep).orderBy("order_id", "target").collect()
    one = test.limit(1)
    alone = prepare.apply_preparation(one, prep).first()
    match = [r for r in whole if r["order_id"] == alone["order_id"] and r["target"] == alone["target"]]
    assert match and match[0].asDict() == alone.asDict()
    nulls = prepare.apply_preparation(table, prep).select(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ["total_price", "seller_state", "route_std_days"]]
    ).first()
    assert all(v == 0 for v in nulls)


def test_learned_fills_replace_only_nulls_of_test_rows(spark, small_dir):
    fill, filled = imputed_test_rows(spark, small_dir)
    test = engineer_features(spark, small_dir).table.where(F.col("split") == "test")
    before = test.select(F.count("*"), *[F.count_if(F.col(c).isNull() | (F.col(c) == v)) for c, v in fill.items()]).first()
    after = filled.select(F.count("*"), *[F.count_if(F.col(c) == v) for c, v in fill.items()]).first()
    assert before == after
    assert filled.dropna(subset=list(fill)).count() == before[0] > 0


def test_correlations_share_one_aggregate(spark):
    """Pairs use the rows that have both values; a constant column or a single common row has none."""
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.0, 5.0, None), (3.0, None, 5.0, 1.0), (4.0, 1.0, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = prepare.correlations(df, ["a", "b", "c", "d"])
    assert got.pop(("a", "b")) == pytest.approx(float(np.corrcoef([1, 2, 4], [2, 4, 1])[0, 1]))
    assert got == {pair: None for pair in [("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")]}
    plan = prepare.pair_correlations(df, ["a", "b", "c", "d"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("covar_samp(") == 1
