"""Table profiles: frequencies, shapes, missing values and repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupanel.functions.columns import percent


def with_share_of_total(counts: DataFrame, count_col: str, share_col: str, digits: int = 2) -> DataFrame:
    """Add each row's percent of the column total.

    The total is a one-row aggregate joined back on a constant key, so it is
    a broadcast of a single row, not a cross product.
    """
    total = counts.agg(F.sum(count_col).alias("_all")).withColumn("_k", F.lit(1))
    keyed = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return keyed.withColumn(share_col, percent(count_col, "_all", digits)).drop("_k", "_all")


def frequency_table(df: DataFrame, column: str, digits: int = 2) -> DataFrame:
    """Rows per value of ``column`` (NULL is a group) with their percent of
    all rows, most frequent first."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    shares = with_share_of_total(counts, "count", "prop", digits)
    return shares.select(column, "count", "prop").orderBy(F.desc("count"), column)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, rows, columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def missingness_profile(df: DataFrame, columns: Sequence[str] | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per column (and group): missing values, rows and their share.

    NULL is missing, and so is NaN in floating columns; empty text is not.
    One aggregation computes every column's count.
    """
    group_cols = list(group_cols)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in group_cols]
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}

    def missing(c: str):
        cond = F.col(c).isNull()
        if c in floating:
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    aggs = [F.count(F.lit(1)).alias("n_rows")] + [missing(c).alias(f"_m{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(*group_cols).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(columns)]
    long = wide.select(*group_cols, "n_rows", F.inline(F.array(*entries)))
    return long.select(*group_cols, "column_name", "n_missing", "n_rows", (F.col("n_missing") / F.col("n_rows")).alias("share"))


def repeat_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows (all columns; NULL equals NULL, NaN equals NaN) and
    repeated rows of a table.  The distinct count is one hash aggregation on
    all columns; each distinct row is then counted once."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    totals = per_row.agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return totals.select(
        F.lit(name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("long").alias("n_repeated"),
    )
