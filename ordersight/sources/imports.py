"""Imports CSV exports of the marketplace into typed tables."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.schemas import MARKETPLACE_TABLES, TABLE_SCHEMAS
from ordersight.sources.tables import table_path

log = logging.getLogger(__name__)


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One exported table with its declared column types, bound by the names in the header line.

    Fields are parted by commas. Quotes stand around text that holds commas,
    quotes or line breaks; inner quotes are doubled, and a backslash is plain
    text. An empty field is null, quoted or not; words such as NA stay text.
    Columns that the export lacks are null and further ones are left out. A value
    that doesn't fit its column's type fails the import rather than vanish.

    Text with line breaks keeps Spark from splitting a file, so large exports
    should come as a folder of several files, each with the same header.
    """
    text = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', nullValue="", emptyValue="")
    given = {name.strip(): name for name in text.columns}

    def typed(name: str, kind: str):
        if name not in given:
            return F.lit(None).cast(kind).alias(name)
        value = F.col(f"`{given[name]}`")
        return F.when(value != "", value).cast(kind).alias(name)

    return text.select(*[typed(f.name, f.dataType.simpleString()) for f in TABLE_SCHEMAS[table].fields])


def import_csv_exports(spark: SparkSession, export_dir: str, out_dir: str) -> list[str]:
    """Write every marketplace table exported to ``export_dir`` as ``<out_dir>/<table>.parquet``; returns their names.

    ``out_dir`` is then a folder that any job can read. Absent exports are skipped and logged.
    """
    found = []
    for name in MARKETPLACE_TABLES:
        try:
            table = read_csv_export(spark, table_path(export_dir, name, "csv"), name)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no export of %s in %s", name, export_dir)
            continue
        table.write.parquet(table_path(out_dir, name))
        found.append(name)
    return found


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """A row for each column of a table: its rows, nulls and different values."""
    counts = [F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_distinct(c).alias("values")).alias(c) for c in table.columns]
    row = table.agg(F.count("*").alias("row_count"), F.array(*[F.struct(F.lit(c.name).alias("column_name"), n.alias("n")) for c, n in zip(table.schema, counts, strict=True)]).alias("columns"))
    return row.select(F.lit(name).alias("table_name"), "row_count", F.explode("columns").alias("c")).select(
        "table_name",
        "c.column_name",
        "row_count",
        F.col("c.n.nulls").alias("null_count"),
        F.col("c.n.values").alias("distinct_count"),
    )
