from edupanel.__main__ import main


def test_runner_writes_a_job_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "panel")
    main(["facilities.indicator_by_year", sf_small, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and {r.ano for r in rows} <= set(range(2014, 2019))
