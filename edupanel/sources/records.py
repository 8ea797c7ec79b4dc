"""Large delimited files whose values may hold line breaks, read by many tasks.

Spark gives such a file to one task, since a line may begin inside a quoted
value.  Here the lines are read in blocks by many tasks.  Each block notes how
it would go on if it began outside or inside a quoted value; put in order,
these notes tell how it does begin.  Only the lines of values with line breaks
are then brought together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENCODINGS = ("UTF-8", "ISO-8859-1")

_LINES = (
    "file string, block long, pos long, opens boolean, line string, "
    "first_outside long, first_inside long, ends_outside boolean, ends_inside boolean"
)


def _quote_patterns(sep: str) -> tuple[str, str]:
    """Patterns of lines that end inside a quoted value: those that begin
    outside one, and those that begin inside one."""
    s = re.escape(sep)
    other = rf"(?:(?!{s}).)*+"
    quoted = r'[^"]*+(?:""[^"]*+)*+'
    opened = rf'(?:(?:"{quoted}"{other}|(?!"){other}){s})*+"{quoted}\z'
    return rf"(?s)\A{opened}", rf'(?s)\A{quoted}(?:\z|"{other}{s}{opened})'


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each block's lines, and note where the record of each line began
    and whether a quoted value is open after it, for a block that begins
    outside a quoted value and for one that begins inside."""
    key, pos, first, inside = None, 0, [None, None], [False, True]
    for batch in batches:
        numbered = []
        columns = [batch.column(name).to_pylist() for name in ("file", "block", "opens", "stays")]
        for file, block, opens, stays in zip(*columns):
            if (file, block) != key:
                key, pos, first, inside = (file, block), 0, [None, None], [False, True]
            for i in (0, 1):
                if not inside[i]:
                    first[i] = pos
                inside[i] = stays if inside[i] else opens
            numbered.append((pos, *first, *inside))
            pos += 1
        if numbered:
            at, first_outside, first_inside, ends_outside, ends_inside = zip(*numbered)
            yield pa.RecordBatch.from_pydict(
                {
                    "file": batch.column("file"),
                    "block": batch.column("block"),
                    "pos": pa.array(at, pa.int64()),
                    "opens": batch.column("opens"),
                    "line": batch.column("line"),
                    "first_outside": pa.array(first_outside, pa.int64()),
                    "first_inside": pa.array(first_inside, pa.int64()),
                    "ends_outside": pa.array(ends_outside, pa.bool_()),
                    "ends_inside": pa.array(ends_inside, pa.bool_()),
                }
            )


def _block_starts(lines: DataFrame) -> DataFrame:
    """How each block begins: inside a quoted value or not, and the block and
    line where the record open at its start began; and whether its file's first
    line ends in ``\\r\\n``."""
    last = F.max_by(F.struct("first_outside", "first_inside", "ends_outside", "ends_inside"), "pos").alias("last")
    returns = F.min_by(F.col("line").endswith("\r"), "pos").alias("returns")
    starts, file, inside, record, file_returns = [], None, False, (None, None), False
    for row in lines.groupBy("file", "block").agg(last, returns).orderBy("file", "block").collect():
        if row.file != file:
            file, inside, record, file_returns = row.file, False, (None, None), row.returns
        starts.append((file, row.block, inside, *record, file_returns))
        first = row.last.first_inside if inside else row.last.first_outside
        if first is not None:
            record = (row.block, first)
        inside = row.last.ends_inside if inside else row.last.ends_outside
    schema = "file string, block long, inside boolean, open_block long, open_pos long, returns boolean"
    return lines.sparkSession.createDataFrame(starts, schema)


def read_split_records(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    sep: str,
    encoding: str,
    options: Mapping[str, object],
    staging: str,
) -> DataFrame:
    """Every field of delimited files sharing ``header``, as text, with the
    file's path as ``file`` and the fields in the struct ``fields``.

    The lines are stored in the new folder ``staging`` first, so that all steps
    see the same blocks; it can go once the result is stored.  Lines end in
    ``\\n`` or ``\\r\\n``; in a file of the latter, line breaks inside values come
    back as ``\\n``, as from Spark's own reader.
    """
    value = F.col("value")
    text = F.make_valid_utf8(value) if encoding == "UTF-8" else F.decode(value.cast("binary"), encoding)
    opens, stays = _quote_patterns(sep)
    quotes = F.col("line").contains('"')
    scanned = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), text.alias("line")
    )
    marked = scanned.select(
        "*", (quotes & F.col("line").rlike(opens)).alias("opens"), (~quotes | F.col("line").rlike(stays)).alias("stays")
    )
    marked.mapInArrow(_number_lines, _LINES).write.parquet(staging)
    lines = spark.read.schema(_LINES).parquet(staging)

    first = F.when(F.col("inside"), F.col("first_inside")).otherwise(F.col("first_outside"))
    begun_here = F.struct(F.col("block").alias("block"), first.alias("pos"))
    begun_before = F.struct(F.col("open_block").alias("block"), F.col("open_pos").alias("pos"))
    line = F.when(F.col("returns"), F.regexp_replace("line", r"\r\z", "")).otherwise(F.col("line"))
    placed = lines.join(F.broadcast(_block_starts(lines)), ["file", "block"]).select(
        "file", "block", "pos", line.alias("line"), F.when(first.isNotNull(), begun_here).otherwise(begun_before).alias("record"),
        (~F.col("opens") & F.coalesce(first == F.col("pos"), F.lit(False))).alias("whole"),
    )
    parts = F.array_sort(F.collect_list(F.struct("block", "pos", "line")))
    joined = placed.filter(~F.col("whole")).groupBy("file", "record").agg(
        F.array_join(F.transform(parts, lambda part: part["line"]), "\n").alias("line")
    )
    records = placed.filter("whole").select("file", "record", "line").unionByName(joined)
    is_header = (F.col("record.block") == 0) & (F.col("record.pos") == 0)
    fields = ", ".join(f"`{name.replace('`', '``')}` string" for name in header)
    parser = {k: str(v).lower() if isinstance(v, bool) else v for k, v in options.items() if k != "header"}
    parsed = F.from_csv("line", fields, {**parser, "sep": sep, "multiLine": "true"})
    return records.filter(~is_header & (F.col("line") != "")).select("file", parsed.alias("fields"))
