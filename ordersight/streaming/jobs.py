"""Structured Streaming jobs: score uploads as they arrive; keep seller-day review counts current.

Both jobs keep their progress in a checkpoint folder under the shared work
folder and can be stopped and restarted at any point:

* Upload scoring is a stateless projection into a Parquet file sink, which
  records committed files in its own log, so every row lands exactly once.
* Seller-day review counts are a streaming aggregation with no watermark, as a
  review that arrives months late still counts. Spark keeps its state as a keyed
  table of one row per seller-day: each micro-batch updates the rows it changes
  in place, a replayed batch starts from the version before it, and versions no
  longer needed are cleaned up. The job's result is read from that table, so no
  run reads what earlier batches wrote.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.history import zero_fill_days
from ordersight.plans.scoring import score_uploads
from ordersight.plans.training import load_state, saved_model
from ordersight.session import state_dir
from ordersight.sources.manifest import read_json_record, write_json_record
from ordersight.sources.schemas import ORDER_REVIEWS, SCORE_REQUESTS
from ordersight.sources.tables import load_tables, parse_review_dates, table_path


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema, bytes_per_batch: int = 4 << 30) -> DataFrame:
    """Open a table as a stream of appended files.

    Batches are bounded by their size, not their number of files: each batch
    also reads the tables that the stream is joined to, so many small ones
    would read those over and over.

    A table stored as a folder of part files is watched as that folder; a
    table stored as a single file is watched through its parent folder with a
    file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_upload_scoring(stream: DataFrame, out_dir: str, checkpoint: str, state):
    """Start scoring an upload stream into a Parquet sink (process what is there, then stop)."""
    scored = score_uploads(stream, state)
    return (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )


def _model_of_stream(spark: SparkSession, data_dir: str, record: str) -> str:
    """The model folder noted in ``record``; at a stream's first start the latest saved one."""
    try:
        return read_json_record(spark, record)["path"]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    path = saved_model(spark, data_dir)
    write_json_record(record, {"path": path})
    return path


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the upload table as a stream; return the sink table.

    A stream that is resumed, also by another application, goes on with the
    model it started with.
    """
    base = state_dir(spark, data_dir, "streams/score_uploads")
    state = load_state(spark, _model_of_stream(spark, data_dir, f"{base}/model"))
    stream = read_table_stream(spark, data_dir, "score_requests", SCORE_REQUESTS)
    q = start_upload_scoring(stream, f"{base}/out", f"{base}/checkpoint", state)
    _run_to_end(q)
    return spark.read.parquet(f"{base}/out")


def review_day_counts(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Streaming or batch: bad and total reviews per (seller, review day) for reviews with a readable time."""
    parsed = parse_review_dates(reviews).where(F.col("review_creation_date").isNotNull())
    joined = parsed.join(pairs, "order_id")
    return joined.groupBy("seller_id", F.to_date("review_creation_date").alias("review_day")).agg(
        F.sum(F.when(F.col("review_score") <= 3, 1).otherwise(0)).cast("bigint").alias("bad_reviews"),
        F.count("*").alias("total_reviews"),
    )


def start_review_counts(stream: DataFrame, items: DataFrame, checkpoint: str):
    """Start the seller-day counting stream, whose table is kept under ``checkpoint``."""
    counts = review_day_counts(stream, items.select("order_id", "seller_id").distinct())
    # The table is the stream's own state, so nothing is written besides.
    return (
        counts.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_review_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The seller-day table as of the last finished batch, zero-filled between a seller's first and last review day."""
    counts = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    return zero_fill_days(counts.toDF("seller_id", "review_day", "bad_reviews", "total_reviews"))


def stream_seller_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-seller daily review counts current from the review table read as a stream."""
    items = load_tables(spark, data_dir, ["order_items"])["order_items"]
    checkpoint = f"{state_dir(spark, data_dir, 'streams/seller_daily_reviews')}/checkpoint"
    stream = read_table_stream(spark, data_dir, "order_reviews", ORDER_REVIEWS)
    _run_to_end(start_review_counts(stream, items, checkpoint))
    return current_review_counts(spark, checkpoint)
