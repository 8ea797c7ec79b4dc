"""Positional steps: consecutive row numbers and first-n previews.

Row numbers are assigned without funnelling rows through one task: the
table is range-partitioned and sorted, each row gets its partition and
position inside it, the sorted table is checkpointed so those stay fixed,
and a per-partition offset (one row per partition, a bounded table) is
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.session import shared_root

_LOW_BITS = (1 << 33) - 1


def with_row_index(
    df: DataFrame,
    order_cols: Sequence[str],
    index_col: str = "row_index",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``index_col`` = 0, 1, 2, ... in the order of ``order_cols`` (no gaps).

    Rows tied on ``order_cols`` get consecutive numbers in an unspecified
    order.  ``tiebreak`` columns (for example a row's file and position,
    see ``scan_position``) are sorted on last and dropped: they let the range
    partitioner split a large group of tied rows over many tasks.
    """
    shared_root(df.sparkSession)
    keys = [*order_cols, *tiebreak]
    ordered = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    located = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_pid")
    kept = [c for c in df.columns if c not in tiebreak]
    return numbered.select((F.col("_offset") + F.col("_pos")).alias(index_col), *kept)


def scan_position(df: DataFrame, file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Add each row's source file and position in it (from a file scan's
    hidden metadata): a deterministic, unique tiebreak for sorting."""
    return df.withColumn(file_col, F.col("_metadata.file_path")).withColumn(row_col, F.col("_metadata.row_index"))


def smallest_values(df: DataFrame, column: str, n: int, position_col: str = "position") -> DataFrame:
    """The ``n`` smallest values of a column in ascending order, repeats kept,
    numbered 1..n (a per-partition top-n merged once: no full sort)."""
    top = df.select(column).orderBy(column).limit(n)
    return top.select(F.row_number().over(Window.orderBy(column)).cast("int").alias(position_col), column)
