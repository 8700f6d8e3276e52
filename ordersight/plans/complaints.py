"""What bad reviews have in common: how buyers paid, and the words they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.functions.features import bad_review
from ordersight.functions.text import comment_tokens
from ordersight.operators.relational import money_sum
from ordersight.operators.sizing import broadcast_if_small
from ordersight.sources.tables import load_tables


def payment_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-review rate, its lift and the mean paid value of delivered orders by type of their first payment.

    Payments and reviews are each reduced to one row an order before they meet,
    so several payments never multiply an order's reviews.
    """
    t = load_tables(spark, data_dir, ["shop_orders", "order_reviews", "order_payments"])
    delivered = t["shop_orders"].where("order_status = 'delivered'").select("order_id")
    reviews = t["order_reviews"].where("review_score is not null").groupBy("order_id").agg(
        F.count("*").alias("n"), F.sum(bad_review(F.col("review_score"))).alias("bad")
    )
    payments = t["order_payments"].groupBy("order_id").agg(
        F.min_by("payment_type", "payment_sequential").alias("payment_type"), money_sum("payment_value").alias("paid")
    )
    types = delivered.join(reviews, "order_id").join(payments, "order_id", "left").groupBy("payment_type").agg(
        F.sum("n").alias("review_rows"),
        F.sum("bad").cast("bigint").alias("bad_reviews"),
        (F.sum(F.col("paid") * F.col("n")) / F.sum(F.when(F.col("paid").isNotNull(), F.col("n")))).alias("mean_paid"),
    )
    everything = Window.partitionBy(F.lit(1))  # a handful of payment types
    overall = F.sum("bad_reviews").over(everything) / F.sum("review_rows").over(everything)
    rate = F.col("bad_reviews") / F.col("review_rows")
    return types.select(
        "payment_type", "review_rows", "bad_reviews", rate.alias("bad_rate"), F.try_divide(rate, overall).alias("lift"), "mean_paid"
    )


def complaint_words(comments: DataFrame, glossary: DataFrame, stop_words: DataFrame, most: int = 100) -> DataFrame:
    """The most frequent words of each category's comments; ties go by the word.

    ``comments`` has ``product_category_name`` and ``review_comment_message``.
    Words are runs of letters, in lower case, with their accents. Those in
    ``glossary`` (``token``, ``word``) are translated, then those in
    ``stop_words`` (``word``) are dropped. A null category is 'Unknown'.
    """
    category = F.coalesce("product_category_name", F.lit("Unknown")).alias("product_category_name")
    tokens = comments.select(category, F.explode(comment_tokens(F.col("review_comment_message"))).alias("token"))
    # Counted before the joins, a frequent word is one row.
    counted = tokens.groupBy("product_category_name", "token").agg(F.count("*").alias("n"))
    words = counted.join(broadcast_if_small(glossary), "token", "left").withColumn("word", F.coalesce("word", "token"))
    kept = words.join(broadcast_if_small(stop_words), "word", "left_anti")
    totals = kept.groupBy("product_category_name", "word").agg(F.sum("n").alias("count"))
    # Spark cuts every partition to the first ranks before it brings a category together.
    rank = F.row_number().over(Window.partitionBy("product_category_name").orderBy(F.desc("count"), "word"))
    return totals.withColumn("rank", rank).where(F.col("rank") <= most).select("product_category_name", "rank", "word", "count")
