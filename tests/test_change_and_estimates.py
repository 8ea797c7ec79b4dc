import datetime as dt
import math

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.operators.regression import SingularDesignError
from edupanel.plans import change, estimates, yearbook

CASES = [
    (change.indicator_change_decomposition, change.SHARE_CHANGE_PARTS_SQL),
    (change.facility_gain_effect, change.FACILITY_GAIN_EFFECT_SQL),
    (change.years_until_facility, change.YEARS_WITHOUT_FACILITY_SQL),
    (change.facility_panel_revisions, change.PANEL_REVISIONS_SQL),
    (estimates.weighted_proficiency_by_state, estimates.WEIGHTED_PROFICIENCY_SQL),
    (estimates.youth_race_gap_by_state, estimates.YOUTH_RACE_GAP_SQL),
    (estimates.proficiency_variance_by_level, estimates.VARIANCE_BY_LEVEL_SQL),
    (yearbook.municipality_yearbook, yearbook.MUNICIPALITY_YEARBOOK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def _census(spark, folder, rows):
    """Made-up census rows: school, year, city, month of 2019 loaded, internet."""
    loaded = "make_timestamp(2019, month, 5, 0, 0, 0)"
    df = spark.createDataFrame(rows, "CO_ENTIDADE long, NU_ANO_CENSO int, CO_MUNICIPIO int, month int, IN_INTERNET int")
    df = df.select("*", F.lit(26).alias("CO_UF"), F.expr(loaded).alias("loaded_at")).drop("month")
    others = [F.lit(0).alias(f) for f in presets.CENSUS_FLAGS if f != "IN_INTERNET"]
    df.select("*", *others).write.parquet(f"{folder}/school_census.parquet")
    return str(folder)


def test_yearbook_comes_in_key_order_and_is_written_so(spark, sf_small, tmp_path):
    out = str(tmp_path / "book")
    rows = yearbook.municipality_yearbook(spark, sf_small, out).collect()
    keys = [(r.CO_MUNICIPIO, r.ano) for r in rows]
    assert keys == sorted(keys) and [r.linha for r in rows] == list(range(1, len(rows) + 1))
    written = []
    for part in sorted((tmp_path / "book").glob("part-*.csv")):
        written += [int(line.split(",")[0]) for line in part.read_text().splitlines()[1:]]
    assert written == list(range(1, len(rows) + 1))


def test_change_parts_add_up(spark, sf_small):
    for r in change.indicator_change_decomposition(spark, sf_small).filter("continuing IS NOT NULL").collect():
        assert math.isclose(r.continuing + r.entering + r.leaving, r.change, abs_tol=1e-6)


def test_change_parts_by_hand(spark, tmp_path):
    # School 1 stays and gains, 2 leaves with internet, 3 is new without, 4 moves to another city.
    rows = [(1, 2015, 7, 1, 0), (1, 2016, 7, 1, 1), (2, 2015, 7, 1, 1), (3, 2016, 7, 1, 0), (4, 2015, 7, 1, 1), (4, 2016, 8, 1, 1)]
    got = change.indicator_change_decomposition(spark, _census(spark, tmp_path, rows)).filter("indicador = 'IN_INTERNET'").collect()
    assert len(got) == 1 and got[0].CO_MUNICIPIO == 7
    r = got[0]
    assert (round(r.share_before, 6), r.share_now, r.continuing) == (66.666667, 50.0, 100.0)
    assert math.isclose(r.entering, 0.5 * (0 - 100)) and math.isclose(r.leaving, 2 / 3 * (0 - 100), abs_tol=1e-6)


def test_years_until_a_facility_by_hand(spark, tmp_path):
    # Gains after 1 and 2 years, one school followed 3 years without, one seen once, one that always had it.
    years = {1: [(2014, 0), (2015, 1)], 2: [(2014, 0), (2015, None), (2016, 1)], 3: [(2014, 0), (2017, 0)], 4: [(2014, 0)], 5: [(2014, 1), (2015, 0)]}
    rows = [(s, y, 7, 1, v) for s, seen in years.items() for y, v in seen]
    got = change.years_until_facility(spark, _census(spark, tmp_path, rows)).filter("facility = 'IN_INTERNET'").orderBy("years").collect()
    assert [(r.years, r.at_risk, r.gained) for r in got] == [(1, 3, 1), (2, 2, 1), (3, 1, 0)]
    assert [round(r.still_without, 12) for r in got] == [round(2 / 3, 12), round(1 / 3, 12), round(1 / 3, 12)]
    assert math.isclose(got[1].std_error, 1 / 3 * math.sqrt(1 / 6 + 1 / 2))


def test_revisions_by_hand(spark, tmp_path):
    # School 1 is rectified in March and moves away in May; school 2 arrives late, in March.
    rows = [(1, 2018, 7, 1, 0), (1, 2018, 7, 3, 1), (1, 2018, 7, 3, 1), (1, 2018, 8, 5, 1), (2, 2018, 7, 3, 0)]
    got = change.facility_panel_revisions(spark, _census(spark, tmp_path, rows)).filter("indicador = 'IN_INTERNET'").orderBy("mes").collect()
    assert [(r.CO_MUNICIPIO, r.mes, r.contagem_anterior, r.total_anterior, r.contagem, r.total, r.proporcao) for r in got] == [
        (7, dt.date(2019, 3, 1), 0, 1, 1, 2, 50.0),
        (7, dt.date(2019, 5, 1), 1, 2, 0, 1, 0.0),
    ]


def test_gain_effect_by_hand(spark, tmp_path):
    # Schools 1 and 2 gain internet, 3 and 4 stay without, 5 loses it.
    flags = {1: (0, 1), 2: (0, 1), 3: (0, 0), 4: (0, 0), 5: (1, 0)}
    folder = _census(spark, tmp_path, [(s, y, 7, 1, v) for s, pair in flags.items() for y, v in zip((2015, 2017), pair)])
    gains = {1: 10.0, 2: 14.0, 3: 1.0, 4: 3.0, 5: 99.0}
    pupils = [(100 * s + y, y, s, 5, 200.0 + (gains[s] if y == 2017 else 0)) for s in gains for y in (2015, 2017)]
    schema = "ID_ALUNO long, ID_PROVA_BRASIL int, ID_ESCOLA long, ID_SERIE int, PROFICIENCIA_MT double"
    spark.createDataFrame(pupils, schema).write.parquet(f"{folder}/student_assessment.parquet")
    r = change.facility_gain_effect(spark, folder).filter("facility = 'IN_INTERNET'").first()
    assert (r.gained_schools, r.without_schools, r.gained_change, r.without_change, r.effect) == (2, 2, 12.0, 2.0, 10.0)
    assert math.isclose(r.std_error, math.sqrt(8 / 2 + 2 / 2))


def test_weights_count_only_relative_to_each_other(spark, sf_tiny, tmp_path):
    pupils = spark.read.parquet(f"{sf_tiny}/student_assessment.parquet")
    pupils.withColumn("PESO_ALUNO", F.col("PESO_ALUNO") * 7.5).write.parquet(str(tmp_path / "student_assessment.parquet"))
    plain, scaled = (
        {r[:4]: r[4:] for r in estimates.weighted_proficiency_by_state(spark, d).collect()} for d in (sf_tiny, str(tmp_path))
    )
    assert plain.keys() == scaled.keys()
    for key, values in plain.items():
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(values, scaled[key]))


def _class_rows(data_dir):
    import duckdb

    return duckdb.sql(f"""
        SELECT s.ID_ESCOLA, s.ID_PROVA_BRASIL, s.ID_SERIE, s.ID_TURMA, NU_DURACAO_TURMA / 60 AS hours, QT_MATRICULAS AS enrolments, PROFICIENCIA_MT AS y
        FROM (SELECT DISTINCT * FROM '{data_dir}/student_assessment.parquet') s
        JOIN (SELECT DISTINCT * FROM '{data_dir}/class_census.parquet') c ON s.ID_TURMA = c.ID_TURMA AND s.ID_PROVA_BRASIL = c.NU_ANO_CENSO
        WHERE isfinite(PROFICIENCIA_MT) AND ID_SERIE IS NOT NULL AND NU_DURACAO_TURMA IS NOT NULL""").df()


def test_class_time_effect_equals_numpy_least_squares(spark, sf_small):
    import numpy as np

    rows = _class_rows(sf_small)
    inside = rows.groupby(["ID_ESCOLA", "ID_PROVA_BRASIL", "ID_SERIE"])[["hours", "enrolments", "y"]]
    centred = rows[["hours", "enrolments", "y"]] - inside.transform("mean")
    x, y = centred[["hours", "enrolments"]].to_numpy(), centred["y"].to_numpy()
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    scores = centred.assign(g1=x[:, 0] * (y - x @ beta), g2=x[:, 1] * (y - x @ beta), s=rows.ID_ESCOLA).groupby("s")[["g1", "g2"]].sum().to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(inverse @ (scores.T @ scores) @ inverse))
    got = {r.term: r for r in estimates.class_time_effect(spark, sf_small).collect()}
    for i, term in enumerate(("hours", "enrolments")):
        assert math.isclose(got[term].coefficient, beta[i], rel_tol=1e-7)
        assert math.isclose(got[term].std_error, errors[i], rel_tol=1e-7)
        assert (got[term].students, got[term].classes) == (len(rows), rows.ID_TURMA.nunique())


def test_class_time_effect_refuses_a_design_without_variation(spark, sf_tiny, tmp_path):
    spark.read.parquet(f"{sf_tiny}/student_assessment.parquet").write.parquet(str(tmp_path / "student_assessment.parquet"))
    same = spark.read.parquet(f"{sf_tiny}/class_census.parquet").withColumn("QT_MATRICULAS", F.lit(30))
    same.write.parquet(str(tmp_path / "class_census.parquet"))
    with pytest.raises(SingularDesignError, match="enrolments"):
        estimates.class_time_effect(spark, str(tmp_path))
