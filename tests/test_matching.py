import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.plans import matching, ranking

CASES = [
    (matching.assessment_latest_facilities, matching.LATEST_FACILITIES_SQL),
    (matching.municipality_name_repair, matching.NAME_REPAIR_SQL),
    (matching.suspicious_answer_pairs, matching.ANSWER_PAIRS_SQL),
    (ranking.national_exam_ranking, ranking.EXAM_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_latest_facilities_of_late_missing_and_later_years(spark, tmp_path):
    """Made-up schools: 1 reports every other year, 2 only after the assessment, 3 was rectified late."""
    rows = [(1, 2014, 1, 1), (1, 2015, 1, None), (1, 2016, 1, 0), (2, 2016, 1, 1), (3, 2015, 1, 0), (3, 2015, 9, 1)]
    census = spark.createDataFrame(rows, "CO_ENTIDADE long, NU_ANO_CENSO int, month int, IN_INTERNET int")
    others = [F.lit(None).cast("int").alias(f) for f in presets.REGRESSION_FEATURES if f != "IN_INTERNET"]
    loaded = F.expr("make_timestamp(2019, month, 1, 0, 0, 0)").alias("loaded_at")
    census.select("CO_ENTIDADE", "NU_ANO_CENSO", "IN_INTERNET", loaded, *others).write.parquet(str(tmp_path / "school_census.parquet"))
    pupils = [(10 + s, s, 2015, 250.0) for s in (1, 2, 3, 4)]
    spark.createDataFrame(pupils, "ID_ALUNO long, ID_ESCOLA long, ID_PROVA_BRASIL int, PROFICIENCIA_MT double").write.parquet(str(tmp_path / "student_assessment.parquet"))
    got = {r.ID_ESCOLA: (r.ano_censo, r.IN_INTERNET) for r in matching.assessment_latest_facilities(spark, str(tmp_path)).collect()}
    assert got == {1: (2014, 1), 2: (None, None), 3: (2015, 1), 4: (None, None)}


def test_typing_errors_find_their_municipality(spark, tmp_path):
    # Made-up spellings of one city, and one that is no city at all.
    names = ["Recife", "RECIFE ", "Recfe", "Recifee", "Racife", "Récife", "Olinda", "R", ""]
    exam = [(i, n, 26, "PE") for i, n in enumerate(names)]
    spark.createDataFrame(exam, "NU_INSCRICAO long, NO_MUNICIPIO_RESIDENCIA string, CO_MUNICIPIO_RESIDENCIA int, SG_UF_RESIDENCIA string").write.parquet(str(tmp_path / "exam_candidates.parquet"))
    spark.createDataFrame([(26, "Recife", "PE"), (27, "Recife", "BA")], "CO_MUNICIPIO int, NO_MUNICIPIO string, SG_UF string").write.parquet(str(tmp_path / "municipalities.parquet"))
    got = {r.NO_MUNICIPIO_RESIDENCIA: (r.CO_MUNICIPIO, r.edits, r.chosen, r.n_confirmed) for r in matching.municipality_name_repair(spark, str(tmp_path)).collect()}
    close = {n: (26, int(n in ("Recfe", "Recifee", "Racife")), True, 1) for n in names[:6]}
    assert got == {**close, **{n: (None, None, False, 0) for n in names[6:]}}
