"""Delimited text: the raw yearly drops and the saved extracts.

Layouts change from year to year (delimiter, column order, missing columns),
so a multi-file read never binds columns by position: each file layout is
scanned on its own with its header and the scans are stacked by column
name.  A single scan over files whose headers differ is refused instead of
silently misaligned.

Text round-trips exactly: NULL is an unquoted empty field, an empty string
a quoted one, and edge spaces, quotes and delimiters inside values survive.
Line breaks inside values survive too where a reader is told ``multiline``;
such files are not split, so each is read by one task (``records`` reads large
ones by many).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Read-side NULL marker no real field holds: unquoted empty fields map to
# it (and so to NULL) while a quoted empty field stays an empty string.
_NULL_MARKER = "\u0000"

WRITE_OPTIONS = {
    "header": True,
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
}

READ_OPTIONS = {
    "header": True,
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
}


class LayoutMismatchError(ValueError):
    """Files in one scan do not share the expected header."""


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text with a header (one part file per task);
    an existing folder is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).options(**WRITE_OPTIONS).option("sep", sep).csv(path)


def _reader(spark: SparkSession, sep: str, encoding: str = "UTF-8", multiline: bool = False) -> DataFrameReader:
    return spark.read.options(**READ_OPTIONS, sep=sep, encoding=encoding, multiLine=multiline)


def read_header(spark: SparkSession, path: str, sep: str, encoding: str = "UTF-8") -> list[str]:
    """Column names of a delimited file, from its header line only."""
    return _reader(spark, sep, encoding).csv(path).columns


def typed(text: Column, data_type: T.DataType) -> Column:
    """Text as ``data_type``; NULL where it does not parse.  Whole numbers
    saved with a decimal point (``1.0``) count as integers."""
    if isinstance(data_type, T.IntegralType):
        text = F.regexp_replace(text, r"\.0*\s*$", "")
    return text.try_cast(data_type)


def unparsed_columns(schema: T.StructType) -> Column:
    """Names of the columns whose text is there but does not parse as its type."""
    failed = [
        F.when((F.trim(F.col(f.name)) != "") & typed(F.col(f.name), f.dataType).isNull(), F.lit(f.name))
        for f in schema.fields
    ]
    return F.array_compact(F.array(*failed))


def cast_to_schema(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Select ``schema``'s columns by name with its types (when lenient, the
    columns are text, and what does not parse becomes NULL)."""
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            raise LayoutMismatchError(f"column {f.name} is missing")
        c = F.col(f.name)
        cols.append((typed(c, f.dataType) if lenient else c.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_delimited_inferred(
    spark: SparkSession,
    paths: Sequence[str],
    sep: str,
    schema: T.StructType | None = None,
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> DataFrame:
    """Read files with a header and inferred types, each file on its own
    layout, stacked by column name; optionally typed to ``schema``, whose text
    columns are read as text, so that a label such as ``007`` stays as it is."""
    text_columns = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)} if schema is not None else set()
    frames = []
    for p in paths:
        inferred = _reader(spark, sep, encoding, multiline).option("inferSchema", True).csv(p).schema
        layout = T.StructType(
            [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType) for f in inferred.fields]
        )
        df = _reader(spark, sep, encoding, multiline).schema(layout).csv(p)
        frames.append(cast_to_schema(df, schema) if schema is not None else df)
    if not frames:
        raise LayoutMismatchError("no files to read")
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_delimited_one_scan(spark: SparkSession, paths: Sequence[str], sep: str, schema: T.StructType) -> DataFrame:
    """One scan of many files bound to ``schema``; a file whose header is not
    exactly the schema's column list fails the read rather than misaligning."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("sep", sep)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(list(paths))
    )


def read_text_fields(
    spark: SparkSession, path: str | Sequence[str], sep: str, encoding: str = "UTF-8", multiline: bool = False
) -> DataFrame:
    """Every field of delimited files sharing one header, as text (no inference)."""
    return _reader(spark, sep, encoding, multiline).csv(path)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read back what ``write_delimited`` wrote, with its column types and the
    line breaks inside its values."""
    return _reader(spark, sep, multiline=True).schema(schema).csv(path)


def read_yearly_text(spark: SparkSession, files: Mapping[int, tuple[str, str]]) -> DataFrame:
    """Stack yearly files, each read as text with its own delimiter:
    ``files`` maps year -> (path, delimiter).  Values may hold line breaks."""
    frames = [read_text_fields(spark, path, sep, multiline=True) for _, (path, sep) in sorted(files.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Floating columns with NaN read as NULL."""
    return df.select(
        *[
            F.when(F.isnan(F.col(f.name)), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_indexed_extract(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Reload an extract whose first, unnamed column is a row number, with
    declared types; the row number is dropped and NaN becomes NULL."""
    text = T.StructType([T.StructField(name, T.StringType()) for name in ["_row", *schema.names]])
    df = _reader(spark, sep, multiline=True).option("enforceSchema", True).schema(text).csv(path)
    return nan_as_null(cast_to_schema(df, schema, lenient=True))
