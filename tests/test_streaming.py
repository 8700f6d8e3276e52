"""Streams stopped and restarted over growing input end with the batch result, no row lost or repeated."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from ordersight.operators import history
from ordersight.sources.schemas import ORDER_REVIEWS
from ordersight.sources.tables import parse_review_dates
from ordersight.streaming import jobs
from tests.frames import assert_same_rows


def _split_table(src: str, dst: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files (row slices) and return their paths in order."""
    table = pq.read_table(src)
    n = table.num_rows
    step = max(1, -(-n // parts))
    paths = []
    for i in range(parts):
        piece = table.slice(i * step, step)
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_review_counts_survive_restarts(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-reviews-")
    staged = os.path.join(work, "all")
    os.makedirs(staged)
    parts = _split_table(os.path.join(small_dir, "order_reviews.parquet"), staged, 4)
    incoming = os.path.join(work, "in")
    os.makedirs(incoming)
    items = spark.read.parquet(os.path.join(small_dir, "order_items.parquet"))
    ckpt = os.path.join(work, "ckpt")
    for batch in (parts[:1], parts[1:3], parts[3:], []):
        for p in batch:
            shutil.copy(p, incoming)
        stream = spark.readStream.schema(ORDER_REVIEWS).option("maxFilesPerTrigger", 1).parquet(incoming)
        jobs.start_review_counts(stream, items, ckpt).awaitTermination()
    got = jobs.current_review_counts(spark, ckpt)
    reviews = parse_review_dates(spark.read.schema(ORDER_REVIEWS).parquet(os.path.join(small_dir, "order_reviews.parquet")))
    want = history.seller_daily_reviews(reviews, items)
    assert_same_rows(got.select("seller_id", "review_day", "bad_reviews", "total_reviews"), want.toPandas())


def test_many_small_files_are_one_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-files-")
    os.makedirs(os.path.join(work, "order_reviews.parquet"))
    _split_table(os.path.join(small_dir, "order_reviews.parquet"), os.path.join(work, "order_reviews.parquet"), 5)
    items = spark.read.parquet(os.path.join(small_dir, "order_items.parquet"))
    stream = jobs.read_table_stream(spark, work, "order_reviews", ORDER_REVIEWS)
    query = jobs.start_review_counts(stream, items, os.path.join(work, "ckpt"))
    query.awaitTermination()
    assert sum(batch["numInputRows"] > 0 for batch in query.recentProgress) == 1
