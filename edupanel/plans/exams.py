"""National exam score comparisons: city charts and nationwide breakdowns.

Candidates are de-duplicated on their registration (rows sharing it are
copies), filtered to complete scores and ages 15-59, then grouped.  Every
mean is a hash aggregation with map-side partial sums, so a hot municipality
is combined before the shuffle.  Joins to the census are done after
pre-aggregating candidates per school and year, so the join moves one row
per school-year instead of one per candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import nan_to_null, round_half_even
from edupanel.operators.cohorts import (
    exam_cohort,
    exam_rows,
    mean_by_sex_race as _mean_by_sex_race,
    race_label,
    sex_label,
    subject_means,
)
from edupanel.operators.dedup import current_census_rows
from edupanel.operators.indicators import INDEX_COLUMN, with_facility_indicators
from edupanel.session import run_dir
from edupanel.sources import sinks
from edupanel.sources.tables import EXAM_CANDIDATES, MUNICIPALITIES, SCHOOL_CENSUS, read_table

COHORT_COLUMNS = ("NU_ANO", "NU_IDADE", "TP_SEXO", "TP_COR_RACA") + presets.SCORE_COLUMNS + ("nota_media", "jovem")


def city_cohort(spark: SparkSession, data_dir: str, name: str = presets.CITY_NAME, age_max: int = presets.AGE_MAX) -> DataFrame:
    return exam_cohort(read_table(spark, data_dir, EXAM_CANDIDATES), municipality_name=name, age_max=age_max)


def national_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam_cohort(read_table(spark, data_dir, EXAM_CANDIDATES))


def exam_cohort_extract(spark: SparkSession, data_dir: str, name: str = presets.CITY_NAME, out_dir: str | None = None) -> DataFrame:
    """The cleaned analysis cohort of one city's candidates, written as a table."""
    cohort = city_cohort(spark, data_dir, name).select(*COHORT_COLUMNS)
    return sinks.write_parquet(cohort, out_dir or run_dir(spark, "exam_cohort_extract"))


def mean_by_year_band(spark: SparkSession, data_dir: str, name: str = presets.CITY_NAME) -> DataFrame:
    """Mean composite score per exam year and age band of one city, in that order."""
    return city_cohort(spark, data_dir, name).groupBy("NU_ANO", "jovem").agg(F.avg("nota_media").alias("x")).orderBy("NU_ANO", "jovem")


def mean_by_sex_race(spark: SparkSession, data_dir: str, name: str = presets.CITY_NAME) -> DataFrame:
    """Mean composite score per sex and race of one city, ages 15-59, labelled and in label order."""
    return _mean_by_sex_race(city_cohort(spark, data_dir, name)).orderBy("sexo", "raca")


def youth_sex_race_means(spark: SparkSession, data_dir: str, name: str = presets.CITY_NAME) -> DataFrame:
    """Mean composite score per sex and race of one city's young candidates (15-29)."""
    return _mean_by_sex_race(city_cohort(spark, data_dir, name, age_max=presets.YOUTH_MAX_AGE)).orderBy("sexo", "raca")


def subject_means_by_band(spark: SparkSession, data_dir: str, name: str = presets.CITY_NAME) -> DataFrame:
    """Mean of each subject score per age band of one city, years pooled."""
    return subject_means(city_cohort(spark, data_dir, name), ["jovem"]).select("area", "jovem", "x").orderBy("area", "jovem")


def score_chart_series(spark: SparkSession, data_dir: str, name: str = presets.CITY_NAME) -> DataFrame:
    """Points of the three score charts: subjects by band, years by band,
    and race by sex, each with a one-decimal label and an in-range mark.

    One pass over the cohort: a grouping-sets aggregation computes all three
    groupings from a single scan and shuffle.  Rows left out of the race by
    sex chart (missing sex or race, excluded race codes) are told apart by
    their group key, so they are dropped after aggregating.
    """
    cohort = city_cohort(spark, data_dir, name)
    sets = [["jovem"], ["NU_ANO", "jovem"], ["TP_SEXO", "TP_COR_RACA"]]
    aggs = [F.avg("nota_media").alias("x")] + [F.avg(s).alias(f"_m{i}") for i, s in enumerate(presets.SCORE_COLUMNS)]
    grouped = cohort.groupingSets(sets, "jovem", "NU_ANO", "TP_SEXO", "TP_COR_RACA").agg(
        *aggs, F.grouping_id("jovem", "NU_ANO", "TP_SEXO", "TP_COR_RACA").alias("_set")
    )
    # grouping_id bits are set for the columns a set leaves out.
    by_band, by_year, by_race_sex = 0b0111, 0b0011, 0b1100

    def point(chart, series, x, y, axis):
        lo, hi = axis
        return F.struct(
            F.lit(chart).alias("chart"), series.alias("series"), x.alias("x"), y.alias("y"),
            F.lit(lo).alias("lo"), F.lit(hi).alias("hi"),
        )

    subjects = [
        point("materias", F.col("jovem"), F.lit(presets.SUBJECT_LABELS[s]), F.col(f"_m{i}"), presets.SUBJECT_CHART_AXIS)
        for i, s in enumerate(presets.SCORE_COLUMNS)
    ]
    year = point("anos", F.col("jovem"), F.col("NU_ANO").cast("string"), F.col("x"), presets.YEAR_CHART_AXIS)
    race_sex = point("raca_sexo", sex_label(), race_label(), F.col("x"), presets.RACE_SEX_CHART_AXIS)
    drawn = (
        F.col("TP_SEXO").isNotNull()
        & F.col("TP_COR_RACA").isNotNull()
        & ~F.col("TP_COR_RACA").isin(list(presets.RACE_EXCLUDED))
    )
    points = (
        F.when(F.col("_set") == by_band, F.array(*subjects))
        .when(F.col("_set") == by_year, F.array(year))
        .when((F.col("_set") == by_race_sex) & drawn, F.array(race_sex))
    )
    # Every aggregated row emits its own points, so the grouping-sets
    # aggregation feeds one projection (no union re-reading it per chart).
    rows = grouped.select(F.inline(points))
    return rows.select(
        "chart",
        "series",
        "x",
        "y",
        round_half_even("y", 1).cast("string").alias("label"),
        F.coalesce(F.col("y").between(F.col("lo"), F.col("hi")), F.lit(False)).alias("in_range"),
    )


def exam_means_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and mean composite score per home municipality code, year and age band."""
    return national_cohort(spark, data_dir).groupBy("CO_MUNICIPIO_RESIDENCIA", "NU_ANO", "jovem").agg(
        F.count(F.lit(1)).alias("candidates"), F.avg("nota_media").alias("x")
    )


def exam_means_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each subject per home state and year, in long form."""
    means = subject_means(national_cohort(spark, data_dir), ["SG_UF_RESIDENCIA", "NU_ANO"])
    return means.select("SG_UF_RESIDENCIA", "NU_ANO", "area", "candidates", "x")


def _school_year_sums(cohort: DataFrame) -> DataFrame:
    """Candidates and score sums per school and year: the join input."""
    return cohort.groupBy("CO_ESCOLA", "NU_ANO").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("nota_media").alias("_sum")
    )


def _census_by_school_year(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    census = read_table(spark, data_dir, SCHOOL_CENSUS).select("CO_ENTIDADE", "NU_ANO_CENSO", "loaded_at", *columns)
    return current_census_rows(census).drop("loaded_at")


def exam_means_by_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean composite score per exam year and administration type of the
    candidate's school (NULL when the school is unknown or not given)."""
    sums = _school_year_sums(national_cohort(spark, data_dir))
    census = _census_by_school_year(spark, data_dir, ["TP_DEPENDENCIA"])
    joined = sums.join(
        census,
        (sums.CO_ESCOLA == census.CO_ENTIDADE) & (sums.NU_ANO == census.NU_ANO_CENSO),
        "left",
    )
    out = joined.groupBy("NU_ANO", "TP_DEPENDENCIA").agg(F.sum("_n").alias("candidates"), F.sum("_sum").alias("_sum"))
    return out.select("NU_ANO", "TP_DEPENDENCIA", "candidates", (F.col("_sum") / F.col("candidates")).alias("x"))


def exam_school_facility_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean composite score of candidates by their school's facility index in the exam year."""
    sums = _school_year_sums(national_cohort(spark, data_dir).filter(F.col("CO_ESCOLA").isNotNull()))
    census = with_facility_indicators(_census_by_school_year(spark, data_dir, presets.INDEX_FLAGS))
    joined = sums.join(
        census.select("CO_ENTIDADE", "NU_ANO_CENSO", INDEX_COLUMN),
        (sums.CO_ESCOLA == census.CO_ENTIDADE) & (sums.NU_ANO == census.NU_ANO_CENSO),
        "inner",
    )
    out = joined.groupBy(INDEX_COLUMN).agg(F.sum("_n").alias("candidates"), F.sum("_sum").alias("_sum"))
    return out.select(INDEX_COLUMN, "candidates", (F.col("_sum") / F.col("candidates")).alias("x"))


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of the composite score per home state
    and age band (rank error at most 1/accuracy of the group size)."""
    q = F.percentile_approx("nota_media", [0.25, 0.5, 0.75], accuracy)
    out = national_cohort(spark, data_dir).groupBy("SG_UF_RESIDENCIA", "jovem").agg(
        F.count(F.lit(1)).alias("candidates"), q.alias("_q")
    )
    return out.select(
        "SG_UF_RESIDENCIA", "jovem", "candidates", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def approx_distinct_schools(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct schools and exact distinct candidates per home
    municipality and exam year, over candidates with a school.

    Registrations are made distinct within each group first, so candidates
    is a plain count and the school sketch (HyperLogLog++) is merged in one
    hash aggregation; mixing the sketch with a DISTINCT aggregate would make
    Spark keep one sketch per registration.
    """
    keys = ["CO_MUNICIPIO_RESIDENCIA", "NU_ANO"]
    exam = read_table(spark, data_dir, EXAM_CANDIDATES).filter(F.col("CO_ESCOLA").isNotNull())
    once = exam.select(*keys, "NU_INSCRICAO", "CO_ESCOLA").dropDuplicates([*keys, "NU_INSCRICAO"])
    return once.groupBy(*keys).agg(
        F.approx_count_distinct("CO_ESCOLA", rsd).alias("approx_schools"),
        F.count(F.lit(1)).alias("candidates"),
    )


def city_exam_extract(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = presets.EXAM_YEARS,
    name: str = presets.CITY_NAME,
) -> DataFrame:
    """One city's candidates of the requested years with the fourteen analysed
    columns, repeats once, NaN scores as NULL."""
    return _extract_columns(exam_rows(read_table(spark, data_dir, EXAM_CANDIDATES), years, name))


def _extract_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *[nan_to_null(c).alias(c) if c in presets.SCORE_COLUMNS else F.col(c) for c in presets.EXAM_COLUMNS]
    )


def exam_ingest_by_year(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = presets.EXAM_YEARS,
    name: str = presets.CITY_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract one city's candidates, one extract per exam year; rerunning a
    year replaces only that year's extract."""
    extract = city_exam_extract(spark, data_dir, years, name)
    out = out_dir or run_dir(spark, "exam_ingest_by_year")
    return sinks.replace_partitions(extract, out, "NU_ANO", years)


def exam_answer_blank_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exam year, home state and subject: candidates with an answer
    string, answers marked, and the share left blank ('.') or marked twice
    ('*').  Repeats count once; one aggregation over the four subjects."""
    exam = exam_rows(read_table(spark, data_dir, EXAM_CANDIDATES), years=None)

    def marks(c: str, mark: str):
        return F.length(c) - F.length(F.regexp_replace(c, "[" + mark + "]", ""))

    aggs = []
    for i, c in enumerate(presets.ANSWER_COLUMNS):
        aggs += [
            F.count(c).alias(f"_c{i}"),
            F.sum(F.length(c)).alias(f"_n{i}"),
            F.sum(marks(c, ".")).alias(f"_b{i}"),
            F.sum(marks(c, "*")).alias(f"_d{i}"),
        ]
    wide = exam.groupBy("NU_ANO", "SG_UF_RESIDENCIA").agg(*aggs)
    entries = [
        F.struct(
            F.lit(presets.SUBJECT_LABELS["NU_NOTA_" + c.rsplit("_", 1)[1]]).alias("area"),
            F.col(f"_c{i}").alias("candidates"),
            F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("answers"),
            F.coalesce(F.col(f"_b{i}"), F.lit(0)).cast("long").alias("blank"),
            F.coalesce(F.col(f"_d{i}"), F.lit(0)).cast("long").alias("double_marked"),
        )
        for i, c in enumerate(presets.ANSWER_COLUMNS)
    ]
    long = wide.select("NU_ANO", "SG_UF_RESIDENCIA", F.inline(F.array(*entries)))
    return long.select(
        "NU_ANO",
        "SG_UF_RESIDENCIA",
        "area",
        "candidates",
        "answers",
        "blank",
        "double_marked",
        F.try_divide(F.col("blank"), F.col("answers")).alias("blank_share"),
        F.try_divide(F.col("double_marked"), F.col("answers")).alias("double_share"),
    )


_ANSWER_PATTERN = r"^[ABCDE.*]{45}\z"
_SUBJECTS = ("CN", "CH", "LC", "MT")


def exam_validation_reasons(exam: DataFrame) -> DataFrame:
    """Each row with ``reasons``: the codebook rules it breaks."""
    score_bad = [F.isnan(F.col(s)) | (F.col(s) < 0) | (F.col(s) > 1000) for s in presets.SCORE_COLUMNS]
    answers_bad = [F.col(a).isNotNull() & ~F.col(a).rlike(_ANSWER_PATTERN) for a in presets.ANSWER_COLUMNS]
    presence_bad = [
        (F.col(f"TP_PRESENCA_{s}") == 0) & (F.col(f"NU_NOTA_{s}").isNotNull() | F.col(f"TX_RESPOSTAS_{s}").isNotNull())
        for s in _SUBJECTS
    ]

    def any_of(conds):
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return F.coalesce(out, F.lit(False))

    rules = [
        ("sex", F.col("TP_SEXO").isNotNull() & ~F.col("TP_SEXO").isin("F", "M")),
        ("race", F.col("TP_COR_RACA").isNotNull() & ~F.col("TP_COR_RACA").between(0, 6)),
        ("score", any_of(score_bad)),
        ("answers", any_of(answers_bad)),
        ("presence", any_of(presence_bad)),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return exam.withColumn("reasons", reasons)


def exam_row_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = presets.EXAM_YEARS,
    name: str = presets.CITY_NAME,
) -> DataFrame:
    """Quarantine exam rows that break the codebook, one row per broken rule;
    clean rows are written apart, and the city's yearly extract
    (``<out_dir>/extract``) is built from them alone."""
    exam = exam_rows(read_table(spark, data_dir, EXAM_CANDIDATES), years=None)
    checked = exam_validation_reasons(exam)
    out = out_dir or run_dir(spark, "exam_row_validation")
    broken = sinks.split_by_reasons(checked, out, ["NU_INSCRICAO", "NU_ANO"])
    clean = sinks.clean_rows(spark, out, checked.schema)
    city = clean.filter(F.col("NU_ANO").isin(list(years)) & (F.col("NO_MUNICIPIO_RESIDENCIA") == name))
    sinks.write_parquet(_extract_columns(city), f"{out}/extract", ["NU_ANO"])
    return broken


def municipality_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows whose home municipality name differs from the official name
    of its code, per code and spelling: what an exact-name filter misses."""
    exam = exam_rows(read_table(spark, data_dir, EXAM_CANDIDATES), years=None)
    spellings = exam.groupBy("CO_MUNICIPIO_RESIDENCIA", "NO_MUNICIPIO_RESIDENCIA").agg(F.count(F.lit(1)).alias("rows"))
    official = read_table(spark, data_dir, MUNICIPALITIES).select("CO_MUNICIPIO", "NO_MUNICIPIO")
    joined = spellings.join(official, spellings.CO_MUNICIPIO_RESIDENCIA == official.CO_MUNICIPIO, "inner")
    wrong = joined.filter(~F.col("NO_MUNICIPIO_RESIDENCIA").eqNullSafe(F.col("NO_MUNICIPIO")))
    return wrong.select("CO_MUNICIPIO_RESIDENCIA", "NO_MUNICIPIO_RESIDENCIA", "NO_MUNICIPIO", "rows")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the exam jobs return, used by the tests.


def _cohort_cte(where: str = "TRUE", age_max: int = presets.AGE_MAX) -> str:
    present = " AND ".join(f"{s} IS NOT NULL AND NOT isnan({s})" for s in presets.SCORE_COLUMNS)
    total = " + ".join(presets.SCORE_COLUMNS)
    return f"""cohort AS (
  SELECT *, ({total}) / 5 AS nota_media, CASE WHEN NU_IDADE <= 29 THEN 'Jovem' ELSE 'Adulto' END AS jovem
  FROM (SELECT DISTINCT * FROM exam_candidates)
  WHERE NU_ANO BETWEEN 2015 AND 2018 AND NU_IDADE BETWEEN 15 AND {age_max} AND {present} AND {where}
)"""


_CITY = "NO_MUNICIPIO_RESIDENCIA = 'Recife'"
_RACE = "CASE TP_COR_RACA WHEN 1 THEN 'Branca' WHEN 2 THEN 'Preta' WHEN 3 THEN 'Parda' WHEN 4 THEN 'Amarela' WHEN 5 THEN 'Indígena' ELSE CAST(TP_COR_RACA AS VARCHAR) END"
_SEX = "CASE TP_SEXO WHEN 'F' THEN 'Feminino' WHEN 'M' THEN 'Masculino' ELSE TP_SEXO END"
_AREAS = (
    "('Ciências da Natureza', NU_NOTA_CN), ('Ciências Humanas', NU_NOTA_CH), ('Linguagens e Códigos', NU_NOTA_LC), "
    "('Matemática', NU_NOTA_MT), ('Redação', NU_NOTA_REDACAO)"
)

CITY_COHORT_SQL = "WITH " + _cohort_cte(_CITY) + """
SELECT NU_ANO, NU_IDADE, TP_SEXO, TP_COR_RACA, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, NU_NOTA_REDACAO, nota_media, jovem
FROM cohort"""

MEAN_SCORE_BY_YEAR_BAND_SQL = "WITH " + _cohort_cte(_CITY) + """
SELECT NU_ANO, jovem, avg(nota_media) AS x FROM cohort GROUP BY ALL"""

MEAN_SCORE_BY_SEX_RACE_SQL = "WITH " + _cohort_cte(_CITY) + f"""
SELECT {_SEX} AS sexo, {_RACE} AS raca, avg(nota_media) AS x FROM cohort
WHERE TP_SEXO IS NOT NULL AND TP_COR_RACA IS NOT NULL AND TP_COR_RACA NOT IN (0, 6)
GROUP BY TP_SEXO, TP_COR_RACA"""

YOUTH_MEAN_SCORE_BY_SEX_RACE_SQL = "WITH " + _cohort_cte(_CITY, presets.YOUTH_MAX_AGE) + f"""
SELECT {_SEX} AS sexo, {_RACE} AS raca, avg(nota_media) AS x FROM cohort
WHERE TP_SEXO IS NOT NULL AND TP_COR_RACA IS NOT NULL AND TP_COR_RACA NOT IN (0, 6)
GROUP BY TP_SEXO, TP_COR_RACA"""

SUBJECT_MEANS_BY_BAND_SQL = "WITH " + _cohort_cte(_CITY) + f"""
SELECT a.area, jovem, avg(a.v) AS x
FROM cohort, LATERAL (VALUES {_AREAS}) AS a(area, v)
GROUP BY a.area, jovem"""

SCORE_CHART_POINTS_SQL = "WITH " + _cohort_cte(_CITY) + f""",
points AS (
  SELECT 'materias' AS chart, jovem AS series, a.area AS x, avg(a.v) AS y, 0.0 AS lo, 800.0 AS hi
  FROM cohort, LATERAL (VALUES {_AREAS}) AS a(area, v) GROUP BY a.area, jovem
  UNION ALL
  SELECT 'anos', jovem, CAST(NU_ANO AS VARCHAR), avg(nota_media), 400.0, 700.0 FROM cohort GROUP BY NU_ANO, jovem
  UNION ALL
  SELECT 'raca_sexo', {_SEX}, {_RACE}, avg(nota_media), 0.0, 800.0 FROM cohort
  WHERE TP_SEXO IS NOT NULL AND TP_COR_RACA IS NOT NULL AND TP_COR_RACA NOT IN (0, 6) GROUP BY TP_SEXO, TP_COR_RACA
)
SELECT chart, series, x, y, CAST(round_even(y, 1) AS VARCHAR) AS label, y BETWEEN lo AND hi AS in_range FROM points"""

MEAN_SCORE_BY_MUNICIPALITY_SQL = "WITH " + _cohort_cte() + """
SELECT CO_MUNICIPIO_RESIDENCIA, NU_ANO, jovem, count(*) AS candidates, avg(nota_media) AS x FROM cohort GROUP BY ALL"""

SUBJECT_MEANS_BY_STATE_SQL = "WITH " + _cohort_cte() + f"""
SELECT SG_UF_RESIDENCIA, NU_ANO, a.area, count(*) AS candidates, avg(a.v) AS x
FROM cohort, LATERAL (VALUES {_AREAS}) AS a(area, v)
GROUP BY SG_UF_RESIDENCIA, NU_ANO, a.area"""

_CURRENT = """current_census AS (
  SELECT * FROM school_census
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY loaded_at DESC) = 1
)"""

MEAN_SCORE_BY_SCHOOL_TYPE_SQL = "WITH " + _cohort_cte() + ", " + _CURRENT + """
SELECT c.NU_ANO, s.TP_DEPENDENCIA, count(*) AS candidates, avg(nota_media) AS x
FROM cohort c LEFT JOIN current_census s ON c.CO_ESCOLA = s.CO_ENTIDADE AND c.NU_ANO = s.NU_ANO_CENSO
GROUP BY ALL"""

MEAN_SCORE_BY_SCHOOL_FACILITY_INDEX_SQL = "WITH " + _cohort_cte() + ", " + _CURRENT + """
SELECT CAST(coalesce(IN_ALIMENTACAO, 0) + coalesce(IN_AREA_VERDE, 0) + coalesce(IN_BIBLIOTECA_SALA_LEITURA, 0)
          + coalesce(IN_COMPUTADOR, 0) + coalesce(IN_INTERNET, 0) + coalesce(IN_LABORATORIO_CIENCIAS, 0)
          + coalesce(IN_LABORATORIO_INFORMATICA, 0) + coalesce(IN_QUADRA_ESPORTES, 0) AS INT) AS cont_infra,
       count(*) AS candidates, avg(nota_media) AS x
FROM cohort c JOIN current_census s ON c.CO_ESCOLA = s.CO_ENTIDADE AND c.NU_ANO = s.NU_ANO_CENSO
GROUP BY ALL"""

CITY_EXAM_EXTRACT_SQL = """
SELECT NU_ANO, NU_IDADE, TP_SEXO, TP_COR_RACA, CO_ESCOLA, """ + ", ".join(
    f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}" for s in presets.SCORE_COLUMNS
) + """, TX_RESPOSTAS_CN, TX_RESPOSTAS_CH, TX_RESPOSTAS_LC, TX_RESPOSTAS_MT
FROM (SELECT DISTINCT * FROM exam_candidates)
WHERE NU_ANO BETWEEN 2015 AND 2018 AND NO_MUNICIPIO_RESIDENCIA = 'Recife'"""

EXAM_CODEBOOK_VIOLATIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM exam_candidates),
r AS (
  SELECT NU_INSCRICAO, NU_ANO, 'sex' AS reason FROM e WHERE TP_SEXO IS NOT NULL AND TP_SEXO NOT IN ('F', 'M')
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, 'race' FROM e WHERE TP_COR_RACA IS NOT NULL AND TP_COR_RACA NOT BETWEEN 0 AND 6
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, 'score' FROM e WHERE """ + " OR ".join(
    f"coalesce(isnan({s}) OR {s} < 0 OR {s} > 1000, FALSE)" for s in presets.SCORE_COLUMNS
) + """
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, 'answers' FROM e WHERE """ + " OR ".join(
    f"({a} IS NOT NULL AND NOT regexp_full_match({a}, '[ABCDE.*]{{45}}'))" for a in presets.ANSWER_COLUMNS
) + """
  UNION ALL SELECT NU_INSCRICAO, NU_ANO, 'presence' FROM e WHERE """ + " OR ".join(
    f"(TP_PRESENCA_{s} = 0 AND (NU_NOTA_{s} IS NOT NULL OR TX_RESPOSTAS_{s} IS NOT NULL))" for s in _SUBJECTS
) + """
)
SELECT NU_INSCRICAO, NU_ANO, reason FROM r"""

MUNICIPALITY_NAME_MISMATCHES_SQL = """
SELECT e.CO_MUNICIPIO_RESIDENCIA, e.NO_MUNICIPIO_RESIDENCIA, m.NO_MUNICIPIO, count(*) AS rows
FROM (SELECT DISTINCT * FROM exam_candidates) e JOIN municipalities m ON e.CO_MUNICIPIO_RESIDENCIA = m.CO_MUNICIPIO
WHERE e.NO_MUNICIPIO_RESIDENCIA IS DISTINCT FROM m.NO_MUNICIPIO
GROUP BY ALL"""

DISTINCT_SCHOOLS_AND_CANDIDATES_SQL = """
SELECT CO_MUNICIPIO_RESIDENCIA, NU_ANO, count(DISTINCT CO_ESCOLA) AS approx_schools, count(DISTINCT NU_INSCRICAO) AS candidates
FROM exam_candidates WHERE CO_ESCOLA IS NOT NULL GROUP BY ALL"""

ANSWER_BLANK_RATES_SQL = """
WITH e AS (SELECT DISTINCT * FROM exam_candidates),
long AS (
  SELECT NU_ANO, SG_UF_RESIDENCIA, a.area, a.s
  FROM e, LATERAL (VALUES ('Ciências da Natureza', TX_RESPOSTAS_CN), ('Ciências Humanas', TX_RESPOSTAS_CH),
                          ('Linguagens e Códigos', TX_RESPOSTAS_LC), ('Matemática', TX_RESPOSTAS_MT)) AS a(area, s)
)
SELECT NU_ANO, SG_UF_RESIDENCIA, area, count(s) AS candidates,
       CAST(coalesce(sum(length(s)), 0) AS BIGINT) AS answers,
       CAST(coalesce(sum(length(s) - length(replace(s, '.', ''))), 0) AS BIGINT) AS blank,
       CAST(coalesce(sum(length(s) - length(replace(s, '*', ''))), 0) AS BIGINT) AS double_marked,
       CASE WHEN coalesce(sum(length(s)), 0) = 0 THEN NULL
            ELSE coalesce(sum(length(s) - length(replace(s, '.', ''))), 0) / sum(length(s)) END AS blank_share,
       CASE WHEN coalesce(sum(length(s)), 0) = 0 THEN NULL
            ELSE coalesce(sum(length(s) - length(replace(s, '*', ''))), 0) / sum(length(s)) END AS double_share
FROM long GROUP BY ALL"""
