"""Writers for staged tables, per-key extracts and delimited reports.

Each writer returns the table read back from storage, so callers act on the
written data (and a later action does not recompute the upstream plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by the output partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution cluster each folder's rows
    into few files while splitting a folder with an outsized share of the
    rows into advisory-sized pieces, so neither small files nor one huge task
    result.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists", row_group_bytes: int | None = None) -> DataFrame:
    """Write Parquet, optionally one folder per partition value; read it back.

    A file is read by at most one task per row group: small ``row_group_bytes``
    let more tasks share it.

    An existing folder is an error unless ``mode`` says otherwise: jobs write
    to new folders and never remove what they were pointed at.
    """
    writer = clustered(df, partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
    return reread_parquet(df, path)


def reread_parquet(df: DataFrame, path: str) -> DataFrame:
    """Read a table written from ``df`` with ``df``'s column order and types."""
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: str, values: Sequence) -> DataFrame:
    """Write ``df`` over ``path`` replacing the partitions of ``values``, and
    return those partitions.

    Replacing is the point here: a rerun for some years rewrites those
    years' folders and leaves the other years' folders untouched.  A year that
    has rows in ``path`` but none in ``df`` any more becomes empty.
    """
    try:
        stored = reread_parquet(df, path).filter(F.col(partition_by).isin(list(values)))
        stale = {r[0] for r in stored.select(partition_by).distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stale = set()
    if stale:
        stale -= {r[0] for r in df.select(partition_by).distinct().collect()}
    (
        clustered(df, [partition_by])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    for value in stale:
        df.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")
    return reread_parquet(df, path).filter(F.col(partition_by).isin(list(values)))


def write_csv_per_key(df: DataFrame, path: str, key: str) -> DataFrame:
    """One delimited table with a header per value of ``key`` (``key=<value>/``)."""
    clustered(df, [key]).write.mode("errorifexists").partitionBy(key).option("header", True).csv(path)
    schema = T.StructType([f for f in df.schema.fields if f.name != key] + [df.schema[key]])
    back = df.sparkSession.read.schema(schema).option("header", True).csv(path)
    return back.select(*df.columns)


def split_by_reasons(checked: DataFrame, path: str, keys: Sequence[str], reasons_col: str = "reasons") -> DataFrame:
    """Write rows that break no rule and rows that break some apart, in one
    pass: ``<path>/rows/status=clean`` and ``<path>/rows/status=quarantine``
    (rows with their reasons), then the quarantine as one row per key and
    broken rule at ``<path>/quarantine``, which is returned.
    """
    status = F.when(F.size(reasons_col) == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = checked.withColumn("status", status)
    rows.write.mode("errorifexists").partitionBy("status").parquet(f"{path}/rows")
    try:
        held = checked.sparkSession.read.schema(checked.schema).parquet(f"{path}/rows/status=quarantine")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        held = checked.limit(0)
    exploded = held.select(*keys, F.explode(reasons_col).alias("reason"))
    return write_parquet(exploded, f"{path}/quarantine")


def clean_rows(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a split that broke no rule, without the reasons column.
    With ``schema`` (that of the checked rows) a split without rows is read too."""
    reader = spark.read if schema is None else spark.read.schema(T.StructType([*schema.fields, T.StructField("status", T.StringType())]))
    return reader.parquet(f"{path}/rows").filter(F.col("status") == "clean").drop("reasons", "status")
