import pytest
from helpers import assert_same_rows, duck_rows

from edupanel.plans import exams as ex

CASES = [
    (ex.exam_cohort_extract, ex.CITY_COHORT_SQL),
    (ex.mean_by_year_band, ex.MEAN_SCORE_BY_YEAR_BAND_SQL),
    (ex.mean_by_sex_race, ex.MEAN_SCORE_BY_SEX_RACE_SQL),
    (ex.youth_sex_race_means, ex.YOUTH_MEAN_SCORE_BY_SEX_RACE_SQL),
    (ex.subject_means_by_band, ex.SUBJECT_MEANS_BY_BAND_SQL),
    (ex.score_chart_series, ex.SCORE_CHART_POINTS_SQL),
    (ex.exam_means_by_municipality, ex.MEAN_SCORE_BY_MUNICIPALITY_SQL),
    (ex.exam_means_by_state, ex.SUBJECT_MEANS_BY_STATE_SQL),
    (ex.exam_means_by_school_type, ex.MEAN_SCORE_BY_SCHOOL_TYPE_SQL),
    (ex.exam_school_facility_means, ex.MEAN_SCORE_BY_SCHOOL_FACILITY_INDEX_SQL),
    (ex.exam_ingest_by_year, ex.CITY_EXAM_EXTRACT_SQL),
    (ex.exam_row_validation, ex.EXAM_CODEBOOK_VIOLATIONS_SQL),
    (ex.municipality_name_audit, ex.MUNICIPALITY_NAME_MISMATCHES_SQL),
    (ex.exam_answer_blank_rates, ex.ANSWER_BLANK_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_distinct_schools_within_tolerance(spark, odd_dir):
    got = {(r[0], r[1]): (r[2], r[3]) for r in ex.approx_distinct_schools(spark, odd_dir).collect()}
    _, exact = duck_rows(odd_dir, ex.DISTINCT_SCHOOLS_AND_CANDIDATES_SQL)
    assert len(got) == len(exact)
    bad = 0
    for code, year, schools, candidates in exact:
        approx, cand = got[(code, year)]
        assert cand == candidates
        if abs(approx - schools) > max(1, 0.05 * schools):
            bad += 1
    assert bad <= 0.05 * len(exact)


def test_quantiles_are_group_values_near_rank(spark, odd_dir):
    cohort = ex.national_cohort(spark, odd_dir).select("SG_UF_RESIDENCIA", "jovem", "nota_media").collect()
    groups = {}
    for r in cohort:
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in ex.approx_score_quantiles(spark, odd_dir).collect():
        values = sorted(groups[(r.SG_UF_RESIDENCIA, r.jovem)])
        n = len(values)
        assert r.candidates == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in values
            ranks = [i for i, x in enumerate(values) if x == v]
            assert min(abs(i + 1 - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_rerun_of_one_year_keeps_the_others(spark, sf_small, tmp_path):
    out = str(tmp_path / "extract")
    full = ex.exam_ingest_by_year(spark, sf_small, out_dir=out).count()
    again = ex.exam_ingest_by_year(spark, sf_small, years=[2016], out_dir=out)
    assert again.count() < full
    assert spark.read.parquet(out).count() == full


def test_answers_followed_by_a_line_break_are_quarantined(spark, sf_small):
    exam = spark.read.parquet(f"{sf_small}/exam_candidates.parquet").filter("TX_RESPOSTAS_MT is not null").limit(5)
    # A corrupted answer string made up for the test.
    broken = exam.selectExpr("* except (TX_RESPOSTAS_MT)", "concat(repeat('A', 45), '\\n') as TX_RESPOSTAS_MT")
    assert broken.count() == 5
    assert ex.exam_validation_reasons(broken).filter("array_contains(reasons, 'answers')").count() == 5


def test_extract_holds_clean_rows_only(spark, odd_dir, tmp_path):
    out = str(tmp_path / "checked")
    broken = ex.exam_row_validation(spark, odd_dir, out_dir=out)
    clean = spark.read.parquet(f"{out}/rows").filter("status = 'clean'")
    city = clean.filter("NO_MUNICIPIO_RESIDENCIA = 'Recife' and NU_ANO between 2015 and 2018")
    assert broken.count() > 0
    assert spark.read.parquet(f"{out}/extract").count() == city.count() > 0
