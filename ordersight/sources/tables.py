"""Reading, cleaning and writing the marketplace tables."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.dates import is_unreadable_text, parse_strict_timestamp
from ordersight.sources.schemas import MARKETPLACE_TABLES, TABLE_SCHEMAS

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema, binding columns by name.

    ``fmt`` is ``parquet`` or ``csv`` (header row, quoted multi-line text).
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("enforceSchema", False)
            .csv(path)
        )
    return spark.read.schema(schema).parquet(path)


def try_read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """Like :func:`read_table`, but ``None`` when the table is absent."""
    try:
        return read_table(spark, data_dir, name, fmt)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def load_tables(
    spark: SparkSession, data_dir: str, names: list[str] | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Lazily open the named tables (all marketplace tables by default).

    Unknown names and absent tables are skipped and logged, so callers can check
    which tables they got.
    """
    wanted = names if names is not None else MARKETPLACE_TABLES
    out: dict[str, DataFrame] = {}
    for name in wanted:
        if name not in TABLE_SCHEMAS:
            continue
        df = try_read_table(spark, data_dir, name, fmt)
        if df is not None:
            out[name] = df
    absent = [name for name in wanted if name not in out]
    if absent:
        log.warning("tables not found in %s: %s", data_dir, ", ".join(absent))
    return out


def parse_review_dates(reviews: DataFrame) -> DataFrame:
    """Turn review date text into timestamps; unreadable text becomes null.

    Adds ``bad_creation_text`` / ``bad_answer_text`` flags that are true when the
    text is non-empty after trimming but is not a valid ``yyyy-MM-dd HH:mm:ss``
    time. Every row is kept, exact repeats included.
    """
    created = parse_strict_timestamp(F.col("review_creation_date"))
    answered = parse_strict_timestamp(F.col("review_answer_timestamp"))
    return reviews.select(
        *[c for c in reviews.columns if c not in ("review_creation_date", "review_answer_timestamp")],
        F.col("review_creation_date").alias("review_creation_text"),
        F.col("review_answer_timestamp").alias("review_answer_text"),
        created.alias("review_creation_date"),
        answered.alias("review_answer_timestamp"),
    ).select(
        "*",
        is_unreadable_text(F.col("review_creation_text"), F.col("review_creation_date")).alias("bad_creation_text"),
        is_unreadable_text(F.col("review_answer_text"), F.col("review_answer_timestamp")).alias("bad_answer_text"),
    )


def clean_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into (clean rows with parsed times, quarantined bad-date rows).

    A quarantined row carries the review id, order id, the column whose text
    could not be read and the raw text; a row with both texts unreadable is
    reported once per column.
    """
    parsed = parse_review_dates(reviews)
    bad = F.col("bad_creation_text") | F.col("bad_answer_text")
    clean = parsed.where(~bad).drop("review_creation_text", "review_answer_text", "bad_creation_text", "bad_answer_text")
    quarantine = (
        parsed.where(bad)
        .select(
            "review_id",
            "order_id",
            F.explode(
                F.array(
                    F.when(
                        F.col("bad_creation_text"),
                        F.struct(F.lit("review_creation_date").alias("column_name"), F.col("review_creation_text").alias("raw_text")),
                    ),
                    F.when(
                        F.col("bad_answer_text"),
                        F.struct(F.lit("review_answer_timestamp").alias("column_name"), F.col("review_answer_text").alias("raw_text")),
                    ),
                )
            ).alias("issue"),
        )
        .where(F.col("issue").isNotNull())
        .select("review_id", "order_id", "issue.column_name", "issue.raw_text")
    )
    return clean, quarantine


def load_marketplace_tables(
    spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Read every marketplace table, quarantine unreadable review dates, write clean tables.

    Writes ``<out_dir>/<table>`` for each table read (reviews with parsed
    timestamps) and ``<out_dir>/review_quarantine``. Returns one row per table
    read: rows_read, rows_kept, rows_quarantined. A review row with an
    unreadable creation or answer text is quarantined; every other row of
    every table is kept unchanged.
    """
    tables = load_tables(spark, data_dir, fmt=fmt)
    stats = []
    for name, df in tables.items():
        if name == "order_reviews":
            flagged = parse_review_dates(df).persist()
            bad = F.col("bad_creation_text") | F.col("bad_answer_text")
            counts = flagged.agg(F.count("*").alias("n"), F.count_if(bad).alias("q")).first()
            clean, quarantine = clean_reviews(df)
            clean.write.parquet(f"{out_dir}/{name}")
            quarantine.write.parquet(f"{out_dir}/review_quarantine")
            flagged.unpersist()
            n, q = counts["n"], counts["q"]
        else:
            df.write.parquet(f"{out_dir}/{name}")
            n = spark.read.parquet(f"{out_dir}/{name}").count()
            q = 0
        stats.append((name, int(n), int(n) - int(q), int(q)))
    return spark.createDataFrame(
        stats, "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint"
    )
