"""Small hand-made cases: date text, samples, upload keys, AUC at scale, fold means, boosting patience."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordersight.functions.dates import parse_strict_timestamp
from ordersight.operators import metrics, models
from ordersight.operators.relational import order_item_rollup
from ordersight.plans.training import latest_model


def test_only_real_times_are_read(spark):
    texts = [
        (" 2018-01-01 10:00:59 ", True),
        ("2018-01-01 10:00:60", False),
        ("2018-01-01 10:00:00\n", False),
        ("2018-02-30 10:00:00", False),
        (None, False),
    ]
    rows = spark.createDataFrame(texts, "t string, ok boolean")
    assert rows.where(parse_strict_timestamp(F.col("t")).isNotNull() != F.col("ok")).count() == 0


def test_auc_of_scores_that_all_differ(spark):
    rows = spark.range(2000).select((F.col("id") / 2000).alias("score"), (F.col("id") % 3 == 0).cast("int").alias("target"))
    pairs = rows.where("target = 1").select(F.col("score").alias("p")).crossJoin(rows.where("target = 0").select("score"))
    want = pairs.agg(F.avg((F.col("p") > F.col("score")).cast("int"))).first()[0]
    assert metrics.roc_auc(rows, "score").first()["auc"] == pytest.approx(want)


def test_auc_of_counts_beyond_64_bits(spark):
    counts = spark.createDataFrame([(0.2, 10**9, 3 * 10**10), (0.7, 3 * 10**9, 10**10)], "s double, pos bigint, neg bigint")
    want = (1 * 1.5 + 3 * 3.5) / (4 * 4)
    assert metrics.auc_of_counts(counts).first()["auc"] == pytest.approx(want)


def test_last_fold_row_holds_means():
    folds = [
        dict(fold=i, train_rows=10 * (i + 1), validation_rows=10, auc=a, f1=0.5, f2=0.5, precision=0.5, recall=0.5)
        for i, a in enumerate([0.6, None, 0.8])
    ]
    assert models.cv_summary_rows(folds)[-1][:4] == (-1, 20, 10, pytest.approx(0.7))


def test_boosting_patience():
    falling = [1 / (i + 1) for i in range(50)]
    assert models.rounds_until_no_gain(falling, 30) == (50, False)
    assert models.rounds_until_no_gain(falling + [0.5] * 29, 30) == (50, False)
    assert models.rounds_until_no_gain(falling + [0.5] * 30 + [0.0], 30) == (50, True)


def test_rollup_keeps_small_digits(spark):
    items = spark.createDataFrame(
        [("o", 1, "p", "s", 1.005, 0.0), ("o", 2, "p", "s", 2.003, 0.125)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double",
    )
    row = order_item_rollup(items).first()
    assert (row["total_price"], row["total_freight"]) == (3.008, 0.125)


def test_saved_model_is_found_by_a_new_session(spark, small_dir, trained):
    assert latest_model(spark.newSession(), small_dir) == trained.saved_path
    assert latest_model(spark, small_dir + "/absent") is None
