"""Properties of the physical plans: scans, shuffles, pushdown, no Python."""

import pytest
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.operators.dedup import census_keys_where, current_census_rows_where
from edupanel.operators.indicators import indicator_panel, with_facility_indicators
from edupanel.plans import assessment, exams, facilities, linkage, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_over_a_stored_table_is_one_scan_and_one_shuffle(spark, sf_small):
    census = spark.read.parquet(f"{sf_small}/school_census.parquet")
    panel = indicator_panel(with_facility_indicators(census), presets.REPORT_INDICATORS, "NU_ANO_CENSO")
    plan = _plan(panel)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1


JVM_ONLY = [
    facilities.indicator_by_year,
    facilities.all_facilities_share,
    facilities.indicator_panel_by_state,
    facilities.indicator_panel_nonnull_total,
    facilities.indicator_change_by_municipality,
    facilities.indicator_trend_series,
    facilities.facility_index_distribution_by_municipality,
    facilities.census_missingness_by_year,
    facilities.facility_panel_rollup,
    exams.mean_by_year_band,
    exams.mean_by_sex_race,
    exams.score_chart_series,
    exams.exam_means_by_state,
    exams.exam_means_by_school_type,
    exams.exam_school_facility_means,
    exams.approx_score_quantiles,
    exams.approx_distinct_schools,
    exams.municipality_name_audit,
    exams.exam_answer_blank_rates,
    assessment.grade_frequency,
    assessment.approx_median_proficiency,
    assessment.orphan_student_report,
    assessment.proficiency_by_facility_index,
    assessment.proficiency_gap_by_facility,
    assessment.class_census_summary,
    assessment.school_class_student_link,
    linkage.school_student_link_by_year,
    linkage.regression_features,
    quality.duplicate_row_report,
    quality.late_row_report,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_the_plan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_city_filters_reach_the_scans(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    census = spark.read.parquet(f"{sf_small}/school_census.parquet")
    plan = _plan(census_keys_where(census, "CO_MUNICIPIO = 2611606"))
    assert "EqualTo(CO_MUNICIPIO,2611606)" in plan
    assert "ReadSchema: struct<CO_ENTIDADE:bigint,NU_ANO_CENSO:int,CO_MUNICIPIO:int>" in plan
    plan = _plan(exams.mean_by_year_band(spark, sf_small))
    assert "EqualTo(NO_MUNICIPIO_RESIDENCIA,Recife)" in plan
    plan = _plan(assessment.grade_frequency(spark, sf_small))
    assert "EqualTo(ID_MUNICIPIO,2611606)" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(exams.mean_by_year_band(spark, sf_small))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "TX_RESPOSTAS" not in scan and "loaded_at" not in scan


def test_student_joins_move_school_year_sums(spark, sf_small):
    plan = _plan(assessment.proficiency_by_facility_index(spark, sf_small))
    # Students are aggregated per school, year and grade below the join.
    join_at = plan.find("Join")
    assert join_at > 0 and "HashAggregate(keys=[ID_ESCOLA" in plan[join_at:]


def test_city_rows_are_selected_before_deduplication(spark, sf_small):
    plan = _plan(facilities.indicator_panel_nonnull_total(spark, sf_small))
    assert "LeftSemi" in plan


def test_distinct_school_sketch_is_not_mixed_with_a_distinct_aggregate(spark, sf_small):
    plan = _plan(exams.approx_distinct_schools(spark, sf_small))
    assert "Expand" not in plan and "count(distinct" not in plan


def test_city_report_never_shuffles_the_census(spark, sf_small):
    """With a threshold the census is far above, the city's keys are still broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        census = spark.read.parquet(f"{sf_small}/school_census.parquet")
        rows = current_census_rows_where(census, "CO_MUNICIPIO = 2611606")
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
