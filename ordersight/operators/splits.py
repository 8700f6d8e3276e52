"""Time-ordered splits: train/test cut, tuning holdout and expanding folds.

The cut of a temporal split is one order statistic of the purchase time, found
exactly without a global sort. Holdouts and folds need each training row's
position in (purchase time, order id, review id) order, which comes from the
range-partitioned ranking in :mod:`ordersight.operators.ranking`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.dates import epoch_micros, from_epoch_micros
from ordersight.operators.quantiles import kth_smallest
from ordersight.operators.ranking import with_position

TIME_ORDER = ["order_purchase_timestamp", "order_id"]


def split_cut(df: DataFrame, ts_col: str = "order_purchase_timestamp", test_size: float = 0.2):
    """The purchase time at 0-based position floor(n (1 - test_size)) of the sorted times.

    n counts every row (a null time counts toward n but has no place in the
    order). Returns a Python datetime, or None for an empty frame.
    """
    n = df.count()
    if n == 0:
        return None
    k = int(math.floor(n * (1 - test_size)))
    micros = kth_smallest(df.select(epoch_micros(F.col(ts_col)).alias("t")), "t", min(k, n - 1))
    if micros is None:
        return None
    spark = df.sparkSession
    return spark.range(1).select(from_epoch_micros(F.lit(int(micros))).alias("cut")).first()["cut"]


def temporal_split(df: DataFrame, ts_col: str = "order_purchase_timestamp", test_size: float = 0.2, cut=None) -> DataFrame:
    """Add ``split`` ('train' before the cut, 'test' at or after it) and ``cut``.

    Rows tied with the cut go to test; a null time gets a null split.
    """
    if cut is None:
        cut = split_cut(df, ts_col, test_size)
    cut_col = F.lit(cut).cast("timestamp_ntz")
    split = F.when(F.col(ts_col) < cut_col, F.lit("train")).when(F.col(ts_col) >= cut_col, F.lit("test"))
    return df.withColumn("split", split).withColumn("cut", cut_col)


def tail_holdout(train: DataFrame, fraction: float = 0.15, order_cols: list[str] | None = None, positioned: bool = False) -> DataFrame:
    """Add ``role``: the first n - floor(fraction n) rows in time order are 'fit', the rest 'validation'."""
    ranked = train if positioned else with_position(train, order_cols or TIME_ORDER, "position")
    n = ranked.count()
    n_fit = n - int(math.floor(fraction * n))
    return ranked.withColumn(
        "role", F.when(F.col("position") < n_fit, F.lit("fit")).otherwise(F.lit("validation"))
    )


def head_split(train: DataFrame, fraction: float = 0.85, order_cols: list[str] | None = None, positioned: bool = False) -> DataFrame:
    """Add ``role``: the first floor(fraction n) rows in time order are 'fit', the rest 'validation'."""
    ranked = train if positioned else with_position(train, order_cols or TIME_ORDER, "position")
    n = ranked.count()
    n_fit = int(math.floor(fraction * n))
    return ranked.withColumn(
        "role", F.when(F.col("position") < n_fit, F.lit("fit")).otherwise(F.lit("validation"))
    )


def fold_bounds(n: int, k: int) -> list[tuple[int, int, int]]:
    """(fold, first validation position, last validation position) of k expanding folds.

    With t = n // (k + 1), fold i validates t rows from n - (k - i) t and
    trains on every earlier position.
    """
    t = n // (k + 1)
    return [(i, n - (k - i) * t, n - (k - i) * t + t - 1) for i in range(k)]


def expanding_folds(positioned: DataFrame, k: int = 5, ts_col: str = "order_purchase_timestamp") -> DataFrame:
    """One row per fold: sizes, validation positions and the times on both sides of the boundary."""
    n = positioned.count()
    bounds = fold_bounds(n, k)
    spark = positioned.sparkSession
    spec = spark.createDataFrame(bounds, "fold int, first_validation_position bigint, last_validation_position bigint")
    edges = (
        positioned.join(
            F.broadcast(spec.select("fold", (F.col("first_validation_position") - 1).alias("position"))), "position"
        )
        .groupBy("fold")
        .agg(F.max(ts_col).alias("last_train_time"))
    )
    firsts = (
        positioned.join(F.broadcast(spec.select("fold", F.col("first_validation_position").alias("position"))), "position")
        .groupBy("fold")
        .agg(F.min(ts_col).alias("first_validation_time"))
    )
    return (
        spec.join(edges, "fold", "left")
        .join(firsts, "fold", "left")
        .select(
            "fold",
            F.col("first_validation_position").alias("train_rows"),
            (F.col("last_validation_position") - F.col("first_validation_position") + 1).alias("validation_rows"),
            "first_validation_position",
            "last_validation_position",
            "last_train_time",
            "first_validation_time",
        )
        .orderBy("fold")
    )
