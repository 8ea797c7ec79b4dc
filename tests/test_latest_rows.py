"""The latest version of a row, taken column by column."""

from edupanel.operators.dedup import latest_per_key


def test_latest_row_keeps_its_nulls_and_reads_only_used_columns(spark, tmp_path):
    rows = [(1, 1, 5, "a", 7), (1, 2, None, None, 8), (2, 1, 3, "b", None), (2, 1, 3, "b", None)]
    path = str(tmp_path / "versions")
    spark.createDataFrame(rows, "id int, loaded_at int, flag int, name string, other int").write.parquet(path)
    latest = latest_per_key(spark.read.parquet(path), ["id"])
    assert sorted(map(tuple, latest.collect())) == [(1, 2, None, None, 8), (2, 1, 3, "b", None)]
    plan = latest.select("id", "flag")._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "name" not in plan and "other" not in plan
