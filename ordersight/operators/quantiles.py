"""Exact order statistics and percentiles without gathering a column in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here equal values of a group are first counted together,
which shrinks the data before any shuffle and keeps a frequent value from
filling one task. The counted values are then sorted over range partitions with
a running total, so each knows which ranks it covers, and only the values at
the wanted ranks are kept. A group may hold any share of the rows. Percentiles
of whole columns need even less: an approximate sketch shows which few values
have to be ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.operators.ranking import with_total_before

#: A sketch misses the rank of a percentile by at most one in so many rows.
SKETCH_ACCURACY = 1000


def _placed_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct values ``_v`` of each group ``_g0``, ... with ``_rows`` and the rows ``_before`` them in (group, value) order.

    Null and NaN values are left out.
    """
    keys = [f"_g{i}" for i in range(len(group_cols))]
    counted = (
        df.select(*[F.col(c).alias(k) for c, k in zip(group_cols, keys, strict=True)], F.col(value_col).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count("*").alias("_rows"))
    )
    return with_total_before(counted, [*keys, "_v"], "_rows", "_before")


def _covers(start: Column, rank: Column) -> Column:
    return (start <= rank) & (rank < start + F.col("_rows"))


def grouped_exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Exact percentiles of ``value_col`` per group, as columns ``p_0``, ``p_1``, ...

    Position (n - 1) p, interpolated between neighbours. Null group keys form
    groups of their own; groups without a value are left out.
    """
    placed = _placed_values(df, group_cols, value_col)
    keys = [f"_g{i}" for i in range(len(group_cols))]
    groups = placed.groupBy(*[F.col(k).alias(f"_of{k}") for k in keys]).agg(
        F.min("_before").alias("_first"), F.sum("_rows").alias("_n")
    )
    start = F.col("_before") - F.col("_first")
    found = []
    for i, p in enumerate(probs):
        place = (F.col("_n") - 1) * F.lit(float(p))
        for name, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            found.append(F.max(F.when(_covers(start, rank), F.col("_v"))).alias(f"_{name}{i}"))
        found.append(F.max(place - F.floor(place)).alias(f"_part{i}"))
    same_group = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in keys])
    ends = placed.join(groups, same_group).groupBy(*keys).agg(*found)
    return ends.select(
        *[F.col(k).alias(c) for k, c in zip(keys, group_cols, strict=True)],
        *[
            F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}"))
            .otherwise(F.col(f"_low{i}") + F.col(f"_part{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}")))
            .alias(f"p_{i}")
            for i in range(len(probs))
        ],
    )


def exact_percentiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> dict[tuple[str, float], float | None]:
    """Exact interpolated percentiles of several columns at once; None for a column without values.

    A first pass over the rows finds two values of each column between which a
    percentile must lie, a second one ranks only the values between them.
    """
    if not columns:
        return {}
    numbers = [F.when(~F.isnan(c), c) for c in (F.col(c).cast("double") for c in columns)]
    around = [min(max(p + side * 2 / SKETCH_ACCURACY, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketches = df.select(*[n.alias(f"_v{i}") for i, n in enumerate(numbers)]).agg(
        *[F.count(f"_v{i}").alias(f"n{i}") for i in range(len(columns))],
        *[F.percentile_approx(f"_v{i}", around, SKETCH_ACCURACY).alias(f"around{i}") for i in range(len(columns))],
    )
    sketch = sketches.first()
    sizes = [sketch[f"n{i}"] for i in range(len(columns))]
    ends = {
        (i, j): (sketch[f"around{i}"][2 * j], sketch[f"around{i}"][2 * j + 1])
        for i, n in enumerate(sizes)
        for j in range(len(probs))
        if n
    }
    found = _percentiles_between(df, numbers, sizes, probs, ends)
    missed = {at: (-math.inf, math.inf) for at in ends if at not in found}
    if missed:
        found |= _percentiles_between(df, numbers, sizes, probs, missed)
    return {(c, p): found.get((i, j)) for i, c in enumerate(columns) for j, p in enumerate(probs)}


def _percentiles_between(
    df: DataFrame,
    numbers: Sequence[Column],
    sizes: Sequence[int],
    probs: Sequence[float],
    ends: dict[tuple[int, int], tuple[float, float]],
) -> dict[tuple[int, int], float]:
    """Percentiles ``j`` of columns ``i`` that lie between the two values ``ends[i, j]``; others are left out.

    Lower values are only counted, as one null that sorts before the others; higher ones are dropped.
    """
    if not ends:
        return {}
    wanted = list(ends)
    near = []
    for k, (i, j) in enumerate(wanted):
        low, high = ends[i, j]
        value = F.when(numbers[i] >= F.lit(low), numbers[i])
        near.append(F.when(numbers[i] <= F.lit(high), F.struct(F.lit(k).alias("_k"), value.alias("_v"))))
    counted = (
        df.select(F.explode(F.array(*near)).alias("_near"))
        .where(F.col("_near").isNotNull())
        .groupBy("_near._k", "_near._v")
        .agg(F.count("*").alias("_rows"))
    )
    placed = with_total_before(counted, ["_k", "_v"], "_rows", "_before")
    firsts = placed.groupBy(F.col("_k").alias("_of")).agg(F.min("_before").alias("_first"))
    places = [(sizes[i] - 1) * float(probs[j]) for i, j in wanted]
    start = F.col("_before") - F.col("_first")

    def value_at(ranks: list[int]) -> Column:
        return F.max(F.when(_covers(start, F.element_at(F.lit(ranks), F.col("_k") + 1)), F.col("_v")))

    lows, highs = [math.floor(place) for place in places], [math.ceil(place) for place in places]
    rows = placed.join(F.broadcast(firsts), F.col("_k") == F.col("_of")).groupBy("_k").agg(
        value_at(lows).alias("low"), value_at(highs).alias("high")
    )
    out = {}
    for row in rows.collect():
        k, low, high = row["_k"], row["low"], row["high"]
        if low is not None and high is not None:
            out[wanted[k]] = low if low == high else low + (places[k] - lows[k]) * (high - low)
    return out


def exact_percentile(df: DataFrame, column: str, p: float) -> float | None:
    return exact_percentiles(df, [column], [p])[(column, p)]


def kth_smallest(df: DataFrame, column: str, k: int) -> float | None:
    """Exact 0-based k-th smallest value of one numeric column; None if it has no more than k."""
    row = _placed_values(df, [], column).where(_covers(F.col("_before"), F.lit(k))).first()
    return row["_v"] if row else None
