"""Global positions in a total order, without an unpartitioned window.

A window with no partition key sends every row to one task. Instead the rows
are range-partitioned and sorted on the order key, the sorted frame is
checkpointed to the shared work folder (so positions stay fixed even if an
executor is lost), each partition's row count is taken (one small row per
partition), and a row's position is its partition's offset plus its index
within the partition. The only driver-side data is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.session import work_dir

_INDEX_BITS = 33


def _in_order(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted, with ``_mid`` rising in that order and ``_part``."""
    work_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    # Without a number Spark fits the partitions to the data, so small tables need few tasks.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = ranged.sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True).withColumn("_part", F.shiftright("_mid", _INDEX_BITS))


def _with_offset(tagged: DataFrame, amount: F.Column) -> DataFrame:
    """Add ``_offset``: the total ``amount`` of all earlier partitions."""
    totals = tagged.groupBy("_part").agg(amount.alias("_n"))
    # One row per partition: a running sum over a table bounded by the partition count.
    offsets = totals.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part")


def with_position(df: DataFrame, order_cols: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in ascending order of ``order_cols`` (nulls first).

    Rows equal in every order column are exact ties; they get consecutive
    positions in an arbitrary but fixed order.
    """
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return (
        _with_offset(_in_order(df, order_cols, partitions), F.count("*"))
        .withColumn(name, (F.col("_offset") + index).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def with_total_before(
    df: DataFrame, order_cols: list[str], value_col: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add the sum of ``value_col`` over all rows that come earlier in order of ``order_cols``."""
    earlier = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return (
        _with_offset(_in_order(df, order_cols, partitions), F.sum(value_col))
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value_col).over(earlier), F.lit(0)))
        .drop("_mid", "_part", "_offset")
    )
