import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from edupanel.plans import quality as qa
from edupanel.plans import staging as st
from edupanel.sources import sinks

CASES = [
    (st.census_school_ingest, st.CITY_CENSUS_EXTRACT_SQL),
    (st.census_school_upsert, st.LATEST_CENSUS_ROWS_SQL),
    (st.census_row_validation, st.CENSUS_DOMAIN_VIOLATIONS_SQL),
    (st.census_rectification_diff, st.RECTIFIED_VALUES_SQL),
    (qa.table_shape, qa.TABLE_SHAPES_SQL),
    (qa.duplicate_row_report, qa.REPEATED_ROWS_SQL),
    (qa.late_row_report, qa.LATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_upsert_resumes_after_a_stop(spark, odd_dir, tmp_path):
    root = str(tmp_path / "staged")
    partial = st.census_school_upsert(spark, odd_dir, staged_root=root, max_loads=3)
    assert partial.count() > 0
    full = st.census_school_upsert(spark, odd_dir, staged_root=root)
    assert_same_rows(full, odd_dir, st.LATEST_CENSUS_ROWS_SQL)
    # Re-applying every load to the finished table changes nothing.
    census = spark.read.parquet(f"{odd_dir}/school_census.parquet")
    staged = st.StagedCensus(spark, root, census.schema)
    staged.merge("again", census)
    assert_same_rows(staged.read(), odd_dir, st.LATEST_CENSUS_ROWS_SQL)


def test_ingest_rerun_replaces_only_requested_years(spark, sf_small, tmp_path):
    out = str(tmp_path / "census")
    first = st.census_school_ingest(spark, sf_small, out_dir=out).count()
    st.census_school_ingest(spark, sf_small, years=[2016], out_dir=out)
    assert spark.read.parquet(out).count() == first


def test_upsert_merges_rows_delivered_later_under_a_known_name(spark, sf_tiny, tmp_path):
    census = spark.read.parquet(f"{sf_tiny}/school_census.parquet")
    root = str(tmp_path / "staged")
    st.merge_loads(spark, census, root)
    name = census.select("source_file").orderBy("source_file").first()[0]
    later = census.filter(F.col("source_file") == name).withColumn("loaded_at", F.expr("loaded_at + interval 900 days")).withColumn("QT_FUNCIONARIOS", F.lit(-5))
    staged = st.merge_loads(spark, census.unionByName(later), root).read()
    assert staged.filter("QT_FUNCIONARIOS = -5").count() == later.select("CO_ENTIDADE", "NU_ANO_CENSO").distinct().count()
    assert staged.count() == census.select("CO_ENTIDADE", "NU_ANO_CENSO").distinct().count()


def test_rerun_empties_a_year_that_lost_its_rows(spark, tmp_path):
    out = str(tmp_path / "years")
    rows = spark.createDataFrame([(1, 2015), (2, 2016), (3, 2017)], "id int, ano int")
    assert sinks.replace_partitions(rows, out, "ano", [2015, 2016, 2017]).count() == 3
    again = sinks.replace_partitions(rows.filter("ano = 2015"), out, "ano", [2015, 2016])
    assert [tuple(r) for r in again.collect()] == [(1, 2015)]
    assert sorted(tuple(r) for r in spark.read.schema(rows.schema).parquet(out).collect()) == [(1, 2015), (3, 2017)]


def test_missing_column_is_named(spark, sf_small):
    census = spark.read.parquet(f"{sf_small}/school_census.parquet").drop("IN_INTERNET")
    with pytest.raises(st.MissingColumnError, match="IN_INTERNET"):
        st.city_census_extract(census)


def test_missingness_counts_nan_but_not_blank_text(spark):
    # Made-up rows: a NaN double, a NULL, and blank text.
    df = spark.createDataFrame([(float("nan"), " ", None), (1.0, "", 3)], "a double, b string, c int")
    from edupanel.operators.profiling import missingness_profile

    got = {r.column_name: (r.n_missing, r.n_rows, r.share) for r in missingness_profile(df).collect()}
    assert got == {"a": (1, 2, 0.5), "b": (0, 2, 0.0), "c": (1, 2, 0.5)}


def test_missingness_profile_covers_every_column(spark, odd_dir):
    rows = qa.missingness_profile(spark, odd_dir).collect()
    census = spark.read.parquet(f"{odd_dir}/school_census.parquet")
    assert {r.column_name for r in rows} == set(census.columns)
    n = census.count()
    for r in rows:
        assert r.n_rows == n
        assert r.n_missing == census.filter(census[r.column_name].isNull()).count()


def test_validation_writes_clean_and_quarantined_rows_apart(spark, odd_dir, tmp_path):
    from edupanel.sources.sinks import clean_rows

    out = str(tmp_path / "checked")
    bad = st.census_row_validation(spark, odd_dir, out_dir=out)
    clean = clean_rows(spark, out)
    census = spark.read.parquet(f"{odd_dir}/school_census.parquet").dropDuplicates()
    bad_keys = {tuple(r) for r in bad.select("CO_ENTIDADE", "NU_ANO_CENSO", "loaded_at").distinct().collect()}
    clean_keys = {tuple(r) for r in clean.select("CO_ENTIDADE", "NU_ANO_CENSO", "loaded_at").collect()}
    assert not bad_keys & clean_keys
    assert len(bad_keys) + clean.count() == census.count()
    assert "reasons" not in clean.columns and "status" not in clean.columns
