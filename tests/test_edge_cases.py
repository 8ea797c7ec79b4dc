"""Hand-made edge cases on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from edupanel import presets
from edupanel.operators.cohorts import exam_cohort
from edupanel.operators.indicators import indicator_panel
from edupanel.plans import linkage

UTC = dt.timezone.utc


def test_missing_flags_count_in_the_total_only(spark):
    # Made-up school rows: 2015 has flags 1, 0, NULL; 2016 has only NULLs.
    df = spark.createDataFrame([(2015, 1), (2015, 0), (2015, None), (2016, None), (2016, None)], "ano int, f int")
    got = {(r.ano): (r.contagem, r.total, r.proporcao) for r in indicator_panel(df, ["f"], "ano").collect()}
    assert got == {2015: (1, 3, 33.33), 2016: (0, 2, 0.0)}
    got = {(r.ano): (r.contagem, r.total, r.proporcao) for r in indicator_panel(df, ["f"], "ano", denominator="nonnull").collect()}
    assert got == {2015: (1, 2, 50.0), 2016: (0, 0, None)}


def _exam(spark, rows):
    cols = ["NU_INSCRICAO", "NU_ANO", "NU_IDADE", "NO_MUNICIPIO_RESIDENCIA"] + list(presets.SCORE_COLUMNS)
    schema = "NU_INSCRICAO long, NU_ANO int, NU_IDADE int, NO_MUNICIPIO_RESIDENCIA string, " + ", ".join(
        f"{c} double" for c in presets.SCORE_COLUMNS
    )
    return spark.createDataFrame([tuple(r) for r in rows], schema).select(*cols)


def test_scores_nan_and_null_drop_zero_stays(spark):
    # Made-up candidates: a NULL score, a NaN score, a 0 score, a repeat,
    # a blank-spaced city name and ages at the edges.
    full = [500.0] * 5
    rows = [
        [1, 2016, 20, "Recife", None, 500.0, 500.0, 500.0, 500.0],
        [2, 2016, 20, "Recife", float("nan"), 500.0, 500.0, 500.0, 500.0],
        [3, 2016, 20, "Recife", 0.0, 500.0, 500.0, 500.0, 500.0],
        [3, 2016, 20, "Recife", 0.0, 500.0, 500.0, 500.0, 500.0],
        [4, 2016, 20, "Recife ", *full],
        [5, 2016, 14, "Recife", *full],
        [6, 2016, 15, "Recife", *full],
        [7, 2016, 59, "Recife", *full],
        [8, 2016, 60, "Recife", *full],
        [9, 2016, None, "Recife", *full],
        [10, 2014, 20, "Recife", *full],
    ]
    cohort = exam_cohort(_exam(spark, rows), municipality_name="Recife")
    got = {r.NU_INSCRICAO: (r.nota_media, r.jovem) for r in cohort.collect()}
    assert got == {3: (400.0, "Jovem"), 6: (500.0, "Jovem"), 7: (500.0, "Adulto")}


def test_only_finite_targets_are_usable(spark):
    rows = [(i, 1, 1, 1, 1, 1, 1, y) for i, y in enumerate([None, float("nan"), float("inf"), float("-inf"), 1.0])]
    rows.append((9, 1, None, 1, 1, 1, 1, 2.0))
    schema = "ID_ALUNO long, " + ", ".join(f"{f} int" for f in presets.REGRESSION_FEATURES) + ", PROFICIENCIA_MT double"
    df = spark.createDataFrame(rows, schema)
    assert [r.ID_ALUNO for r in linkage.usable_for_regression(df).collect()] == [4]


def test_join_fan_out_by_id_and_by_id_and_year(spark, tmp_path):
    # Made-up tables: one city school present in four census years, two of
    # its students assessed in 2017 and one student of an unknown school.
    census_cols = ["CO_ENTIDADE", "NU_ANO_CENSO", "NO_ENTIDADE", "DT_ANO_LETIVO_INICIO", "CO_UF", "CO_MUNICIPIO",
                   "TP_LOCALIZACAO", "TP_DEPENDENCIA", *presets.CENSUS_FLAGS, "loaded_at"]
    census_schema = ("CO_ENTIDADE long, NU_ANO_CENSO int, NO_ENTIDADE string, DT_ANO_LETIVO_INICIO string, CO_UF int, "
                     "CO_MUNICIPIO int, TP_LOCALIZACAO int, TP_DEPENDENCIA int, "
                     + ", ".join(f"{f} int" for f in presets.CENSUS_FLAGS) + ", loaded_at timestamp")
    census_rows = [
        (10, y, "E", None, 26, presets.CITY_CODE, 1, 2, *([1] * 17), dt.datetime(y + 1, 2, 1, tzinfo=UTC))
        for y in (2015, 2016, 2017, 2018)
    ]
    spark.createDataFrame(census_rows, census_schema).select(*census_cols).write.parquet(str(tmp_path / "school_census.parquet"))
    student_schema = ("ID_ALUNO long, ID_PROVA_BRASIL int, ID_UF int, ID_MUNICIPIO int, ID_AREA int, ID_ESCOLA long, "
                      "ID_DEPENDENCIA_ADM int, ID_LOCALIZACAO int, ID_TURMA long, ID_TURNO int, ID_SERIE int, "
                      "PROFICIENCIA_MT double, loaded_at timestamp")
    t = dt.datetime(2018, 9, 1, tzinfo=UTC)
    students = [
        (1, 2017, 26, presets.CITY_CODE, 1, 10, 2, 1, 100, 1, 5, 200.0, t),
        (2, 2017, 26, presets.CITY_CODE, 1, 10, 2, 1, 100, 1, 5, float("nan"), t),
        (2, 2017, 26, presets.CITY_CODE, 1, 10, 2, 1, 100, 1, 5, float("nan"), t),
        (3, 2017, 26, presets.CITY_CODE, 1, 99, 2, 1, 100, 1, 5, 210.0, t),
    ]
    spark.createDataFrame(students, student_schema).write.parquet(str(tmp_path / "student_assessment.parquet"))
    by_id = linkage.school_student_link(spark, str(tmp_path), out_dir=str(tmp_path / "linked"))
    assert by_id.count() == 8
    assert sorted({r.ano_escola for r in by_id.collect()}) == [2015, 2016, 2017, 2018]
    assert by_id.filter(F.col("PROFICIENCIA_MT").isNull()).count() == 4
    by_year = linkage.school_student_link_by_year(spark, str(tmp_path))
    assert sorted(r.ID_ALUNO for r in by_year.collect()) == [1, 2]
