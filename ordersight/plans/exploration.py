"""Exploration reports over the marketplace tables and the order fact.

Each report is a small aggregate: null profiles, a monthly trend, top values,
box-plot numbers, a histogram with a density estimate, correlations and review
word counts. Quantiles are exact and found without a global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.functions.text import GLOSSARY, STOP_WORDS, comment_tokens
from ordersight.operators.quantiles import exact_percentiles
from ordersight.plans.common import build_fact
from ordersight.plans.orders import quantile_trim, review_slices
from ordersight.sources.schemas import TABLE_SCHEMAS
from ordersight.sources.tables import load_tables


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column with nulls: null count and share of rows, plus the table's shape, in one pass."""
    cols = df.columns
    counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(f"n{i}").alias("null_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("x"),
    ).select("_rows", "x.*")
    out = long.where(F.col("null_count") > 0).select(
        *([F.lit(table_name).alias("table_name")] if table_name else []),
        "column_name",
        "data_type",
        "null_count",
        (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_pct"),
        F.col("_rows").alias("table_rows"),
        F.lit(len(cols)).alias("table_columns"),
    )
    return out


def table_profile(spark: SparkSession, data_dir: str, table: str = "products") -> DataFrame:
    """Null profile of one table, ranked by null count (descending) then column name."""
    df = load_tables(spark, data_dir, [table])[table]
    prof = null_profile(df)
    # One row per column of the table, so this window is tiny.
    w = Window.orderBy(F.desc("null_count"), "column_name")
    return prof.select(
        F.row_number().over(w).alias("rank"),
        "column_name",
        "data_type",
        "null_count",
        "null_pct",
        "table_rows",
        "table_columns",
    )


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null profile of every table present, in one result."""
    tables = load_tables(spark, data_dir, list(TABLE_SCHEMAS))
    parts = [
        null_profile(df, name).select("table_name", "column_name", "null_count", "null_pct", "table_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per purchase month, every month between the first and last shown (0 if none)."""
    orders = load_tables(spark, data_dir, ["shop_orders"])["shop_orders"]
    per_month = orders.groupBy(F.last_day("order_purchase_timestamp").alias("month_end")).agg(
        F.count("*").alias("orders")
    )
    span = per_month.agg(F.min("month_end").alias("a"), F.max("month_end").alias("b"))
    months = span.select(
        F.explode(F.sequence(F.trunc("a", "month"), F.trunc("b", "month"), F.expr("interval 1 month"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    return months.join(per_month, "month_end", "left").select(
        "month_end", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders")
    ).orderBy("month_end")


def box_stats_of(values: DataFrame, col: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count of one column."""
    q = exact_percentiles(values, [col], [0.25, 0.5, 0.75])
    q1, med, q3 = q[(col, 0.25)], q[(col, 0.5)], q[(col, 0.75)]
    if q1 is None:
        return values.sparkSession.createDataFrame(
            [(0, None, None, None, None, None, 0)],
            "rows bigint, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outliers bigint",
        )
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col(col)
    return values.where(v.isNotNull()).agg(
        F.count("*").alias("rows"),
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.min(F.when(v >= F.lit(lo), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.lit(hi), v)).alias("upper_whisker"),
        F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias("outliers"),
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of order value after trimming the top 1%."""
    return box_stats_of(quantile_trim(spark, data_dir).select("total_price").persist(), "total_price")


def histogram_density_of(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] (max in the last bin) and a Gaussian density at each bin centre.

    Bandwidth h = s n^(-1/5) with s the sample deviation. The density sum runs
    over all values but only for ``bins`` centres: each value adds its kernel
    to every centre in one projection, then one aggregate sums them.
    """
    v = F.col(col)
    data = values.where(v.isNotNull()).select(v.cast("double").alias("x"))
    st = data.agg(F.count("*").alias("n"), F.min("x").alias("a"), F.max("x").alias("b"), F.stddev_samp("x").alias("s")).first()
    n, a, b, s = st["n"], st["a"], st["b"], st["s"]
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, count bigint, density double"
    if not n:
        return spark.createDataFrame([], schema)
    w = (b - a) / bins
    idx = F.when(F.lit(w) == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("x") - F.lit(a)) / F.lit(w)).cast("int"), F.lit(bins - 1)))
    h = (s or 0.0) * n ** (-1 / 5)
    centres = [a + (i + 0.5) * w for i in range(bins)]
    if h > 0:
        norm = 1.0 / (h * math.sqrt(2 * math.pi))
        kern = [F.sum(F.exp(-F.pow((F.lit(c) - F.col("x")) / F.lit(h), 2) / 2)).alias(f"k{i}") for i, c in enumerate(centres)]
        ksum = data.agg(*kern).first()
        dens = [float(ksum[f"k{i}"]) * norm / n for i in range(bins)]
    else:
        dens = [None] * bins
    counts = {r["bin"]: r["count"] for r in data.groupBy(idx.alias("bin")).agg(F.count("*").alias("count")).collect()}
    rows = [(i, a + i * w, a + (i + 1) * w, int(counts.get(i, 0)), dens[i]) for i in range(bins)]
    return spark.createDataFrame(rows, schema)


def histogram_density(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return histogram_density_of(quantile_trim(spark, data_dir).select("total_price").persist(), "total_price", bins)


CORRELATION_COLUMNS = ["total_price", "total_freight", "product_photos_qty", "product_weight_g", "review_score"]


def correlation_matrix(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Pearson r of every ordered pair (diagonal included) after zero-filling; null for a constant column."""
    cols = cols or CORRELATION_COLUMNS
    fact = build_fact(spark, data_dir).select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    exprs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            r = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
            exprs.append(r.alias(f"r_{i}_{j}"))
    row = fact.agg(*exprs).first()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"r_{min(i, j)}_{max(i, j)}"
            val = row[key]
            rows.append((a, b, None if val is None or (isinstance(val, float) and math.isnan(val)) else float(val)))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def top_values(df: DataFrame, col: str, n: int | None) -> DataFrame:
    """The n most frequent non-null values of a column (count desc, then value as text)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(
        F.count("*").alias("count")
    )
    ordered = counts.orderBy(F.desc("count"), "value")
    top = ordered.limit(n) if n else ordered
    # At most n rows remain (or the distinct values of a low-cardinality column).
    w = Window.orderBy(F.desc("count"), "value")
    return top.select(F.lit(col).alias("column_name"), F.row_number().over(w).alias("rank"), "value", "count")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 customer states, top 15 categories and every review score among fact rows."""
    fact = build_fact(spark, data_dir).persist()
    return (
        top_values(fact, "customer_state", 10)
        .unionByName(top_values(fact, "product_category_name_english", 15))
        .unionByName(top_values(fact, "review_score", None))
    )


def review_term_frequency(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Top words of negative and positive comments, translated, without stop words."""
    slices = review_slices(spark, data_dir)
    glossary = spark.createDataFrame(list(GLOSSARY.items()), "token string, word string")
    stops = spark.createDataFrame([(w,) for w in STOP_WORDS], "word string")
    tokens = slices.select("slice", F.explode(comment_tokens(F.col("review_comment_message"))).alias("token"))
    words = tokens.join(F.broadcast(glossary), "token", "left").select(
        "slice", F.coalesce("word", "token").alias("word")
    )
    counts = words.join(F.broadcast(stops), "word", "left_anti").groupBy("slice", "word").agg(F.count("*").alias("count"))
    counts = counts.persist()
    # A distributed top-k per slice; the ranking window then spans at most top_n rows.
    parts = [
        counts.where(F.col("slice") == s).orderBy(F.desc("count"), "word").limit(top_n)
        for s in ("negative", "positive")
    ]
    top = parts[0].unionByName(parts[1])
    w = Window.partitionBy("slice").orderBy(F.desc("count"), "word")
    return top.withColumn("rank", F.row_number().over(w)).select("slice", "rank", "word", "count")


def explore_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long exploration report: section, item, metric, value.

    Sections: table null profiles, monthly orders, top values, order-value box
    numbers, correlations and the ten most frequent review words per slice.
    """
    parts = []
    prof = catalog_profile(spark, data_dir)
    parts.append(
        prof.select(
            F.lit("null_profile").alias("section"),
            F.concat_ws(".", "table_name", "column_name").alias("item"),
            F.lit("null_pct").alias("metric"),
            F.col("null_pct").alias("value"),
        )
    )
    trend = order_trend(spark, data_dir)
    parts.append(trend.select(F.lit("monthly_orders"), F.col("month_end").cast("string"), F.lit("orders"), F.col("orders").cast("double")))
    tops = top_categories(spark, data_dir)
    parts.append(tops.select(F.lit("top_values"), F.concat_ws("=", "column_name", "value"), F.lit("count"), F.col("count").cast("double")))
    box = box_stats(spark, data_dir)
    parts.append(
        box.select(
            F.lit("order_value_box"),
            F.lit("total_price"),
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("m"), F.col(c).cast("double").alias("v")) for c in ["rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]]
                )
            ).alias("x"),
        ).select("*", "x.m", "x.v").drop("x")
    )
    corr = correlation_matrix(spark, data_dir)
    parts.append(corr.select(F.lit("correlation"), F.concat_ws("~", "col_a", "col_b"), F.lit("r"), F.col("r")))
    terms = review_term_frequency(spark, data_dir, 10)
    parts.append(terms.select(F.lit("review_words"), F.concat_ws(":", "slice", "word"), F.lit("count"), F.col("count").cast("double")))
    out = None
    for p in parts:
        p = p.toDF("section", "item", "metric", "value")
        out = p if out is None else out.unionByName(p)
    return out
