import os

import pytest
from pyspark.sql import functions as F

from edupanel.sources import delimited as D

# Made-up rows with awkward text: edge spaces, quotes, the delimiter, accents,
# an empty string, NULLs and non-finite numbers.
ODD_ROWS = [
    (1, " Escola | Um ", 'say "hi"', None, 2.5),
    (2, "", "São João", "03FEB2016:00:00:00", float("nan")),
    (3, None, "x", "2016-02-03", float("inf")),
]
SCHEMA = "id long, name string, note string, start string, score double"


def test_text_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    D.write_delimited(df, str(tmp_path / "t"), "|")
    back = D.read_delimited_inferred(spark, [str(tmp_path / "t")], "|", df.schema)
    got = sorted(back.collect(), key=lambda r: r.id)
    assert [r.name for r in got] == [" Escola | Um ", "", None]
    assert [r.note for r in got] == ['say "hi"', "São João", "x"]
    assert [r.start for r in got] == [None, "03FEB2016:00:00:00", "2016-02-03"]
    assert got[1].score != got[1].score and got[2].score == float("inf")


def test_layouts_stack_by_name_and_one_scan_refuses(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    D.write_delimited(df.select("id", "name", "note", "start", "score").filter("id < 3"), str(tmp_path / "a"), "|")
    D.write_delimited(df.select("score", "start", "note", "name", "id").filter("id = 3"), str(tmp_path / "b"), "|")
    paths = [str(tmp_path / "a"), str(tmp_path / "b")]
    stacked = D.read_delimited_inferred(spark, paths, "|", df.schema)
    assert sorted(r.id for r in stacked.collect()) == [1, 2, 3]
    assert {r.id: r.note for r in stacked.collect()}[3] == "x"
    with pytest.raises(Exception):
        D.read_delimited_one_scan(spark, paths, "|", df.schema).collect()


def test_yearly_dialects_and_extract(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    D.write_delimited(df.filter("id = 1"), str(tmp_path / "y2015"), ",")
    D.write_delimited(df.filter("id > 1").select("note", "id", "score", "name", "start"), str(tmp_path / "y2016"), ";")
    text = D.read_yearly_text(spark, {2015: (str(tmp_path / "y2015"), ","), 2016: (str(tmp_path / "y2016"), ";")})
    typed = D.nan_as_null(D.cast_to_schema(text, df.schema, lenient=True))
    got = sorted(typed.collect(), key=lambda r: r.id)
    assert [r.name for r in got] == [" Escola | Um ", "", None]
    assert got[1].score is None

    from edupanel.operators.ordering import with_row_index

    numbered = with_row_index(df, ["id"]).withColumnRenamed("row_index", "")
    D.write_delimited(numbered, str(tmp_path / "extract"), ",")
    back = D.read_indexed_extract(spark, str(tmp_path / "extract"), df.schema)
    assert back.columns == ["id", "name", "note", "start", "score"]
    assert sorted(r.id for r in back.collect()) == [1, 2, 3]


def test_text_columns_line_breaks_and_pointed_integers_survive(spark, tmp_path):
    # Made-up rows: line breaks inside a name, labels that look like numbers.
    df = spark.createDataFrame([(1, "Escola\nUm", "007"), (2, "a\r\nb\rc", "010")], "id long, name string, label string")
    D.write_delimited(df.withColumn("id", F.concat(F.col("id").cast("string"), F.lit(".0"))), str(tmp_path / "t"), "|")
    inferred = D.read_delimited_inferred(spark, [str(tmp_path / "t")], "|", df.schema, multiline=True)
    assert sorted(map(tuple, inferred.collect())) == sorted(map(tuple, df.collect()))
    text = D.read_text_fields(spark, str(tmp_path / "t"), "|", multiline=True)
    assert sorted(map(tuple, D.cast_to_schema(text, df.schema, lenient=True).collect())) == sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("encoding, end, sep", [("ISO-8859-1", "\n", ";"), ("UTF-8", "\r\n", "|")])
def test_file_with_line_breaks_in_values_is_read_in_blocks(spark, tmp_path, encoding, end, sep):
    """Blocks that begin anywhere, also inside a value, give the rows of one whole read."""
    from edupanel.sources.records import read_split_records

    # Made-up values: line breaks, delimiters and quotes, also stray ones.
    values = ["São", "", '""', f'"a{sep}\nb"', '"x\r\n""y""\n\n"', '5" tubo', '"\n"', 'a"b"c', ' "p', '"' + "long\n" * 300 + '"']
    rows = [sep.join([str(i), values[i % 10], values[i * 7 // 10 % 10]]) for i in range(600)]
    path, lines = tmp_path / "rows.csv", str(tmp_path / "lines")
    path.write_bytes((end.join([sep.join(["id", "a", "b"]), *rows]) + end).encode(encoding))
    whole = D.read_text_fields(spark, str(path), sep, encoding, multiline=True).collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        split = read_split_records(spark, [str(path)], ["id", "a", "b"], sep, encoding, D.READ_OPTIONS, lines)
        got = [tuple(r.fields) for r in split.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert spark.read.parquet(lines).select("block").distinct().count() > 10
    assert len(got) == 600 and sorted(got, key=str) == sorted(map(tuple, whole), key=str)
