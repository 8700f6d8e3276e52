"""Joins, filters and the order fact table.

The fact table has one row per order per review: orders left-joined to every
review row, to a one-row-per-order rollup of the lines, to the customer, to the
order's first seller and first product, and to the category translation.
Orders, reviews and the line rollup all join on ``order_id``, so Spark hashes
each side once and the two joins share one partitioning. The category list is
small and broadcast behind a size check, and so are sellers and products
while their estimated size stays under the bound; beyond it they are joined
by key and AQE splits the partitions of a hot seller or product instead of
sending them to one task. Customers (one per order) are always joined by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.sizing import broadcast_if_small

ORDER_FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "review_score",
    "review_comment_message",
    "review_creation_date",
    "num_items",
    "product_id",
    "seller_id",
    "total_price",
    "total_freight",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "seller_zip_code_prefix",
    "seller_city",
    "seller_state",
    "product_category_name",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
    "product_description_lenght",
    "product_category_name_english",
]


def money_sum(col: str) -> F.Column:
    """Sum of a money column as double, added up in decimals so that row order doesn't matter."""
    return F.sum(F.col(col).cast("decimal(28,10)")).cast("double")


def order_item_rollup(items: DataFrame) -> DataFrame:
    """One row per order id of the lines: count, first product and seller, totals.

    The first product and seller come from the lowest ``order_item_id``; lines
    that share an id within an order are copies. Aggregation is partial
    (map-side), so a very busy order or seller does not load one task.
    """
    first = F.when(F.col("order_item_id").isNotNull(), F.col("order_item_id"))
    return items.groupBy("order_id").agg(
        F.count("*").alias("num_items"),
        F.min_by("product_id", first).alias("product_id"),
        F.min_by("seller_id", first).alias("seller_id"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
    )


def order_fact(
    orders: DataFrame,
    reviews: DataFrame | None = None,
    items: DataFrame | None = None,
    customers: DataFrame | None = None,
    sellers: DataFrame | None = None,
    products: DataFrame | None = None,
    categories: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Build the order fact table; any table but ``orders`` may be absent.

    ``reviews`` must already carry parsed ``review_creation_date`` timestamps.
    Null photo counts and description lengths become 0. Absent tables leave
    their columns null so the schema stays fixed.
    """
    fact = orders
    if reviews is not None:
        fact = fact.join(
            reviews.select("order_id", "review_score", "review_comment_message", "review_creation_date"),
            "order_id",
            how,
        )
    if items is not None:
        fact = fact.join(order_item_rollup(items), "order_id", how)
    if customers is not None:
        fact = fact.join(
            customers.select("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
            "customer_id",
            how,
        )
    if sellers is not None and "seller_id" in fact.columns:
        fact = fact.join(
            broadcast_if_small(sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
            "seller_id",
            how,
        )
    if products is not None and "product_id" in fact.columns:
        fact = fact.join(
            broadcast_if_small(
                products.select(
                    "product_id",
                    "product_category_name",
                    "product_weight_g",
                    "product_length_cm",
                    "product_height_cm",
                    "product_width_cm",
                    "product_photos_qty",
                    "product_description_lenght",
                )
            ),
            "product_id",
            how,
        )
    if categories is not None and "product_category_name" in fact.columns:
        fact = fact.join(broadcast_if_small(categories), "product_category_name", "left")
    types = {
        "review_score": "int",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "num_items": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "total_price": "double",
        "total_freight": "double",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
        "product_photos_qty": "int",
        "product_description_lenght": "int",
        "product_category_name_english": "string",
    }
    cols = []
    for name in ORDER_FACT_COLUMNS:
        if name in fact.columns:
            c = F.col(name)
        else:
            c = F.lit(None).cast(types[name])
        if name in ("product_photos_qty", "product_description_lenght"):
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias(name))
    return fact.select(*cols)


def filter_by_conditions(df: DataFrame, conditions: dict[str, list]) -> tuple[DataFrame, list[str]]:
    """Keep rows where every known column takes one of its allowed values.

    Conditions on columns the frame does not have are ignored and returned, so
    a caller can report them. A null never matches.
    """
    known = [(c, v) for c, v in conditions.items() if c in df.columns]
    ignored = [c for c in conditions if c not in df.columns]
    if not known:
        return df, ignored
    cond = reduce(lambda a, b: a & b, [F.coalesce(F.col(c).isin(list(v)), F.lit(False)) for c, v in known])
    return df.where(cond), ignored


def filter_with_report(df: DataFrame, conditions: dict[str, list]) -> tuple[DataFrame, DataFrame]:
    """:func:`filter_by_conditions` plus a one-row report of rows before, after and removed."""
    kept, _ = filter_by_conditions(df, conditions)
    known = [(c, v) for c, v in conditions.items() if c in df.columns]
    cond = reduce(
        lambda a, b: a & b,
        [F.coalesce(F.col(c).isin(list(v)), F.lit(False)) for c, v in known],
        F.lit(True),
    )
    report = df.agg(F.count("*").alias("rows_before"), F.count_if(cond).alias("rows_after")).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )
    return kept, report


def drop_incomplete(fact: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep rows whose listed columns are all non-null (default: the review score)."""
    cols = subset or ["review_score"]
    return fact.na.drop(how="any", subset=cols)


def delivered_reviewed(fact: DataFrame) -> DataFrame:
    """The modelling population: delivered orders that have a review score."""
    return fact.where((F.col("order_status") == "delivered") & F.col("review_score").isNotNull())


def merge_tables(base: DataFrame, tables: list[DataFrame], keys: list, how: str | list[str] = "left") -> DataFrame:
    """Fold equi-joins over a list of tables; keys may be single names or lists.

    ``how`` is one join type for all, or one per table. Clashing non-key
    column names get suffixes ``_x`` (left) and ``_y`` (right).
    """
    hows = how if isinstance(how, list) else [how] * len(tables)
    out = base
    for table, key, kind in zip(tables, keys, hows):
        key_cols = [key] if isinstance(key, str) else list(key)
        clash = [c for c in table.columns if c in out.columns and c not in key_cols]
        if clash:
            out = out.select(*[F.col(c).alias(f"{c}_x") if c in clash else F.col(c) for c in out.columns])
            table = table.select(*[F.col(c).alias(f"{c}_y") if c in clash else F.col(c) for c in table.columns])
        out = out.join(table, key_cols, kind)
    return out


def align_columns(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Conform to an ordered column list: present columns copied, absent ones integer 0."""
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(0).alias(c) for c in wanted])


def clean_column_names(df: DataFrame) -> DataFrame:
    """Replace every non-word character in column names with ``_``."""
    import re

    return df.toDF(*[re.sub(r"\W", "_", c) for c in df.columns])
