"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the work folder and read it back.

    This cuts lineage: a lost executor costs the tasks that were running, not
    the steps before, and what a task drew or numbered stays as it was written.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, name: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with the name free for a working column, and the columns that give it back as it was."""
    aside = f"{name}_as_given"
    return df.withColumnRenamed(name, aside), [F.col(aside).alias(name) if c == name else F.col(c) for c in df.columns]
