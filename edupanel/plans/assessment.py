"""Student assessment and class census jobs: staging, profiles and links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import is_finite, nan_to_null
from edupanel.operators.dedup import distinct_rows
from edupanel.operators.indicators import INDEX_COLUMN, with_facility_indicators
from edupanel.operators.ordering import smallest_values, with_row_index
from edupanel.operators.profiling import frequency_table
from edupanel.plans.linkage import current_schools, students
from edupanel.session import run_dir
from edupanel.sources import sinks
from edupanel.sources.tables import CLASS_CENSUS, SCHOOL_CENSUS, STUDENT_ASSESSMENT, read_table

CLASS_KEY = ("ID_TURMA",)


def staged_students(
    spark: SparkSession,
    data_dir: str,
    editions: Sequence[int] = presets.ASSESSMENT_EDITIONS,
    municipality: int = presets.CITY_CODE,
) -> DataFrame:
    """One city's students of the requested editions, repeats once, with the
    ten used columns plus ``ano`` (NaN proficiency as NULL)."""
    rows = read_table(spark, data_dir, STUDENT_ASSESSMENT).filter(
        F.col("ID_PROVA_BRASIL").isin(list(editions)) & (F.col("ID_MUNICIPIO") == municipality)
    )
    rows = distinct_rows(rows, ("ID_ALUNO",))
    return rows.select(
        *[nan_to_null(c).alias(c) if c == "PROFICIENCIA_MT" else F.col(c) for c in presets.STUDENT_COLUMNS],
        F.col("ID_PROVA_BRASIL").alias("ano"),
    )


def assessment_ingest(
    spark: SparkSession,
    data_dir: str,
    editions: Sequence[int] = presets.ASSESSMENT_EDITIONS,
    municipality: int = presets.CITY_CODE,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage one city's assessment results, written partitioned by edition year."""
    staged = staged_students(spark, data_dir, editions, municipality)
    return sinks.replace_partitions(staged, out_dir or run_dir(spark, "assessment_ingest"), "ano", editions)


def grade_frequency(
    spark: SparkSession,
    data_dir: str,
    editions: Sequence[int] = presets.ASSESSMENT_EDITIONS,
    municipality: int = presets.CITY_CODE,
) -> DataFrame:
    """One city's students per grade (NULL a group) with each grade's percent, most frequent first."""
    return frequency_table(staged_students(spark, data_dir, editions, municipality), "ID_SERIE")


def approx_median_proficiency(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median maths proficiency per state, edition and grade."""
    rows = students(spark, data_dir).filter(is_finite("PROFICIENCIA_MT"))
    return rows.groupBy("ID_UF", F.col("ID_PROVA_BRASIL").alias("ano"), "ID_SERIE").agg(
        F.count(F.lit(1)).alias("students"),
        F.percentile_approx("PROFICIENCIA_MT", 0.5, accuracy).alias("median_mt"),
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students numbered 0, 1, 2, ... by student id, without gaps."""
    rows = students(spark, data_dir).select("ID_ALUNO", "ID_ESCOLA", "ID_PROVA_BRASIL")
    return with_row_index(rows, ["ID_ALUNO"])


def join_by_position(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """A city's students ordered by id placed beside a column of ones of the
    same length, matched by row number (a full join on the number)."""
    in_city = read_table(spark, data_dir, STUDENT_ASSESSMENT).filter(F.col("ID_MUNICIPIO") == municipality)
    left = distinct_rows(in_city, ("ID_ALUNO",))
    left = with_row_index(left.select("ID_ALUNO", "ID_ESCOLA", nan_to_null("PROFICIENCIA_MT").alias("PROFICIENCIA_MT")), ["ID_ALUNO"])
    size = left.count()
    right = spark.range(size).select(F.col("id").alias("row_index"), F.lit(1.0).alias("constant"))
    joined = left.join(right, "row_index", "full")
    return joined.select("row_index", "constant", "ID_ALUNO", "ID_ESCOLA", "PROFICIENCIA_MT")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n smallest school ids of the assessment and of the census, in order."""
    assessment = smallest_values(read_table(spark, data_dir, STUDENT_ASSESSMENT), "ID_ESCOLA", n)
    census = smallest_values(read_table(spark, data_dir, SCHOOL_CENSUS), "CO_ENTIDADE", n)
    return assessment.select(F.lit("assessment").alias("source"), "position", F.col("ID_ESCOLA").alias("school_id")).unionByName(
        census.select(F.lit("census").alias("source"), "position", F.col("CO_ENTIDADE").alias("school_id"))
    )


def orphan_student_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose school id is in no census row, per edition and municipality."""
    per_school = students(spark, data_dir).groupBy("ID_PROVA_BRASIL", "ID_MUNICIPIO", "ID_ESCOLA").agg(
        F.count(F.lit(1)).alias("_n")
    )
    known = read_table(spark, data_dir, SCHOOL_CENSUS).select(F.col("CO_ENTIDADE").alias("ID_ESCOLA")).distinct().withColumn("_known", F.lit(True))
    flagged = per_school.join(known, "ID_ESCOLA", "left")
    out = flagged.groupBy(F.col("ID_PROVA_BRASIL").alias("ano"), "ID_MUNICIPIO").agg(
        F.sum("_n").alias("students"), F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("orphans")
    )
    return out.select("ano", "ID_MUNICIPIO", "students", "orphans", (F.col("orphans") / F.col("students")).alias("orphan_share"))


def proficiency_by_facility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and weighted mean maths proficiency per edition, grade and the
    facility index of the student's school that year."""
    pupils = students(spark, data_dir).filter(is_finite("PROFICIENCIA_MT"))
    mt, w = F.col("PROFICIENCIA_MT"), F.col("PESO_ALUNO")
    sums = pupils.groupBy("ID_ESCOLA", "ID_PROVA_BRASIL", "ID_SERIE").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(mt).alias("_s"), F.sum(mt * w).alias("_sw"), F.sum(w).alias("_w")
    )
    schools = with_facility_indicators(current_schools(spark, data_dir, presets.INDEX_FLAGS)).select(
        "CO_ENTIDADE", "NU_ANO_CENSO", INDEX_COLUMN
    )
    joined = sums.join(schools, (sums.ID_ESCOLA == schools.CO_ENTIDADE) & (sums.ID_PROVA_BRASIL == schools.NU_ANO_CENSO))
    out = joined.groupBy(F.col("ID_PROVA_BRASIL").alias("ano"), "ID_SERIE", INDEX_COLUMN).agg(
        F.sum("_n").alias("students"), F.sum("_s").alias("_s"), F.sum("_sw").alias("_sw"), F.sum("_w").alias("_w")
    )
    return out.select(
        "ano", "ID_SERIE", INDEX_COLUMN, "students", (F.col("_s") / F.col("students")).alias("mean_mt"),
        F.try_divide(F.col("_sw"), F.col("_w")).alias("weighted_mean_mt"),
    )


def proficiency_gap_by_facility(spark: SparkSession, data_dir: str, flags: Sequence[str] = presets.REPORT_FLAGS) -> DataFrame:
    """Per edition, grade and facility: students at schools with and without
    it, their mean maths proficiency, the gap (with minus without) and its
    Welch standard error sqrt(s1^2/n1 + s0^2/n0).

    Students are summed per school, edition and grade (count, sum, sum of
    squares) before the join to the school's current census row; the
    comparison for every facility is then one wide aggregation.  Students of
    schools that leave a facility unreported count in neither group.
    """
    pupils = students(spark, data_dir).filter(is_finite("PROFICIENCIA_MT"))
    mt = F.col("PROFICIENCIA_MT")
    sums = pupils.groupBy("ID_ESCOLA", "ID_PROVA_BRASIL", "ID_SERIE").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(mt).alias("_s"), F.sum(mt * mt).alias("_q")
    )
    schools = current_schools(spark, data_dir, list(flags))
    joined = sums.join(schools, (sums.ID_ESCOLA == schools.CO_ENTIDADE) & (sums.ID_PROVA_BRASIL == schools.NU_ANO_CENSO))
    aggs = []
    for i, f in enumerate(flags):
        for side, value in (("1", 1), ("0", 0)):
            on = F.col(f) == value
            aggs += [
                F.sum(F.when(on, F.col("_n"))).alias(f"_n{side}_{i}"),
                F.sum(F.when(on, F.col("_s"))).alias(f"_s{side}_{i}"),
                F.sum(F.when(on, F.col("_q"))).alias(f"_q{side}_{i}"),
            ]
    wide = joined.groupBy(F.col("ID_PROVA_BRASIL").alias("ano"), "ID_SERIE").agg(*aggs)
    entries = [
        F.struct(
            F.lit(f).alias("indicador"),
            *[F.col(f"_{k}{side}_{i}").alias(f"{k}{side}") for side in ("1", "0") for k in ("n", "s", "q")],
        )
        for i, f in enumerate(flags)
    ]
    long = wide.select("ano", "ID_SERIE", F.inline(F.array(*entries)))

    def mean(side):
        return F.col(f"s{side}") / F.col(f"n{side}")

    def var(side):
        n = F.col(f"n{side}")
        spread = F.col(f"q{side}") - F.col(f"s{side}") * F.col(f"s{side}") / n
        return F.when(n > 1, F.greatest(spread, F.lit(0.0)) / (n - 1))

    gap = mean("1") - mean("0")
    se = F.sqrt(var("1") / F.col("n1") + var("0") / F.col("n0"))
    return long.select(
        "ano",
        "ID_SERIE",
        "indicador",
        F.coalesce(F.col("n1"), F.lit(0)).cast("long").alias("n_with"),
        F.coalesce(F.col("n0"), F.lit(0)).cast("long").alias("n_without"),
        mean("1").alias("mean_with"),
        mean("0").alias("mean_without"),
        gap.alias("gap"),
        se.alias("std_error"),
    )


def classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class census rows, repeats once (rows sharing a class id are copies)."""
    return distinct_rows(read_table(spark, data_dir, CLASS_CENSUS), CLASS_KEY)


def class_census_ingest(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = presets.CLASS_YEARS,
    municipality: int = presets.CITY_CODE,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage one city's class census with the seven used columns plus ``ano``,
    written partitioned by year."""
    rows = read_table(spark, data_dir, CLASS_CENSUS).filter(
        F.col("NU_ANO_CENSO").isin(list(years)) & (F.col("CO_MUNICIPIO") == municipality)
    )
    staged = distinct_rows(rows, CLASS_KEY).select(*presets.CLASS_COLUMNS, F.col("NU_ANO_CENSO").alias("ano"))
    return sinks.replace_partitions(staged, out_dir or run_dir(spark, "class_census_ingest"), "ano", years)


def class_census_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes, enrolments and mean daily minutes per school and census year."""
    return classes(spark, data_dir).groupBy("CO_ENTIDADE", "NU_ANO_CENSO").agg(
        F.count_distinct("ID_TURMA").alias("classes"),
        F.sum("QT_MATRICULAS").cast("long").alias("enrolments"),
        F.avg("NU_DURACAO_TURMA").alias("mean_duration"),
    )


def school_class_student_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students linked to their class and their school records of the same year."""
    pupils = students(spark, data_dir)
    klass = classes(spark, data_dir).select(
        F.col("ID_TURMA").alias("_turma"), "NU_ANO_CENSO", "TP_ETAPA_ENSINO", "NU_DURACAO_TURMA", "QT_MATRICULAS"
    )
    schools = current_schools(spark, data_dir, ["IN_INTERNET"]).select(
        F.col("CO_ENTIDADE").alias("_escola"), F.col("NU_ANO_CENSO").alias("_ano"), "IN_INTERNET"
    )
    with_class = pupils.join(klass, (pupils.ID_TURMA == klass._turma) & (pupils.ID_PROVA_BRASIL == klass.NU_ANO_CENSO))
    linked = with_class.join(schools, (with_class.ID_ESCOLA == schools._escola) & (with_class.ID_PROVA_BRASIL == schools._ano))
    return linked.select(
        "ID_ALUNO",
        F.col("ID_PROVA_BRASIL").alias("ano"),
        "ID_TURMA",
        "ID_ESCOLA",
        "TP_ETAPA_ENSINO",
        "NU_DURACAO_TURMA",
        "QT_MATRICULAS",
        "IN_INTERNET",
        nan_to_null("PROFICIENCIA_MT").alias("PROFICIENCIA_MT"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, used by the tests.

_NAN_MT = "CASE WHEN isnan(PROFICIENCIA_MT) THEN NULL ELSE PROFICIENCIA_MT END"
_CURRENT = """current_census AS (
  SELECT * FROM school_census
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY loaded_at DESC) = 1
)"""

CITY_STUDENTS_SQL = f"""
SELECT ID_MUNICIPIO, ID_AREA, ID_ESCOLA, ID_DEPENDENCIA_ADM, ID_LOCALIZACAO, ID_TURMA, ID_TURNO, ID_SERIE, ID_ALUNO,
       {_NAN_MT} AS PROFICIENCIA_MT, ID_PROVA_BRASIL AS ano
FROM (SELECT DISTINCT * FROM student_assessment)
WHERE ID_PROVA_BRASIL IN (2011, 2013, 2015, 2017) AND ID_MUNICIPIO = 2611606"""

GRADE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM student_assessment WHERE ID_PROVA_BRASIL IN (2011, 2013, 2015, 2017) AND ID_MUNICIPIO = 2611606)
SELECT ID_SERIE, count(*) AS count, round_even(100.0 * count(*) / (SELECT count(*) FROM s), 2) AS prop
FROM s GROUP BY ID_SERIE"""

STUDENT_ROW_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY ID_ALUNO) - 1 AS row_index, ID_ALUNO, ID_ESCOLA, ID_PROVA_BRASIL
FROM (SELECT DISTINCT * FROM student_assessment)"""

STUDENTS_BESIDE_ONES_SQL = f"""
SELECT row_number() OVER (ORDER BY ID_ALUNO) - 1 AS row_index, 1.0::DOUBLE AS constant, ID_ALUNO, ID_ESCOLA,
       {_NAN_MT} AS PROFICIENCIA_MT
FROM (SELECT DISTINCT * FROM student_assessment) WHERE ID_MUNICIPIO = 2611606"""

SMALLEST_SCHOOL_IDS_SQL = """
SELECT 'assessment' AS source, CAST(row_number() OVER (ORDER BY ID_ESCOLA) AS INT) AS position, ID_ESCOLA AS school_id
FROM (SELECT ID_ESCOLA FROM student_assessment ORDER BY ID_ESCOLA LIMIT 100)
UNION ALL
SELECT 'census', CAST(row_number() OVER (ORDER BY CO_ENTIDADE) AS INT), CO_ENTIDADE
FROM (SELECT CO_ENTIDADE FROM school_census ORDER BY CO_ENTIDADE LIMIT 100)"""

ORPHAN_STUDENTS_SQL = """
SELECT ID_PROVA_BRASIL AS ano, ID_MUNICIPIO, count(*) AS students,
       count(*) FILTER (WHERE ID_ESCOLA NOT IN (SELECT CO_ENTIDADE FROM school_census)) AS orphans,
       count(*) FILTER (WHERE ID_ESCOLA NOT IN (SELECT CO_ENTIDADE FROM school_census)) / count(*) AS orphan_share
FROM (SELECT DISTINCT * FROM student_assessment) GROUP BY ALL"""

PROFICIENCY_BY_FACILITY_INDEX_SQL = "WITH " + _CURRENT + """
SELECT ID_PROVA_BRASIL AS ano, ID_SERIE,
       CAST(coalesce(IN_ALIMENTACAO, 0) + coalesce(IN_AREA_VERDE, 0) + coalesce(IN_BIBLIOTECA_SALA_LEITURA, 0)
          + coalesce(IN_COMPUTADOR, 0) + coalesce(IN_INTERNET, 0) + coalesce(IN_LABORATORIO_CIENCIAS, 0)
          + coalesce(IN_LABORATORIO_INFORMATICA, 0) + coalesce(IN_QUADRA_ESPORTES, 0) AS INT) AS cont_infra,
       count(*) AS students, avg(PROFICIENCIA_MT) AS mean_mt, sum(PROFICIENCIA_MT * PESO_ALUNO) / sum(PESO_ALUNO) AS weighted_mean_mt
FROM (SELECT DISTINCT * FROM student_assessment) s JOIN current_census c
  ON s.ID_ESCOLA = c.CO_ENTIDADE AND s.ID_PROVA_BRASIL = c.NU_ANO_CENSO
WHERE isfinite(PROFICIENCIA_MT)
GROUP BY ALL"""

CITY_CLASSES_SQL = """
SELECT ID_TURMA, NO_TURMA, NU_ANO_CENSO, CO_MUNICIPIO, CO_UF, TP_DEPENDENCIA, NU_DURACAO_TURMA, NU_ANO_CENSO AS ano
FROM (SELECT DISTINCT * FROM class_census) WHERE NU_ANO_CENSO BETWEEN 2015 AND 2018 AND CO_MUNICIPIO = 2611606"""

CLASSES_PER_SCHOOL_SQL = """
SELECT CO_ENTIDADE, NU_ANO_CENSO, count(DISTINCT ID_TURMA) AS classes, CAST(sum(QT_MATRICULAS) AS BIGINT) AS enrolments,
       avg(NU_DURACAO_TURMA) AS mean_duration
FROM (SELECT DISTINCT * FROM class_census) GROUP BY ALL"""

STUDENT_CLASS_SCHOOL_SQL = "WITH " + _CURRENT + f"""
SELECT s.ID_ALUNO, s.ID_PROVA_BRASIL AS ano, s.ID_TURMA, s.ID_ESCOLA, k.TP_ETAPA_ENSINO, k.NU_DURACAO_TURMA, k.QT_MATRICULAS,
       c.IN_INTERNET, CASE WHEN isnan(s.PROFICIENCIA_MT) THEN NULL ELSE s.PROFICIENCIA_MT END AS PROFICIENCIA_MT
FROM (SELECT DISTINCT * FROM student_assessment) s
JOIN (SELECT DISTINCT * FROM class_census) k ON s.ID_TURMA = k.ID_TURMA AND s.ID_PROVA_BRASIL = k.NU_ANO_CENSO
JOIN current_census c ON s.ID_ESCOLA = c.CO_ENTIDADE AND s.ID_PROVA_BRASIL = c.NU_ANO_CENSO"""

MEDIAN_INPUT_SQL = """
SELECT ID_UF, ID_PROVA_BRASIL AS ano, ID_SERIE, PROFICIENCIA_MT
FROM (SELECT DISTINCT * FROM student_assessment) WHERE isfinite(PROFICIENCIA_MT)"""

PROFICIENCY_GAP_BY_FACILITY_SQL = "WITH " + _CURRENT + """,
s AS (SELECT DISTINCT * FROM student_assessment),
j AS (
  SELECT s.ID_PROVA_BRASIL AS ano, s.ID_SERIE, s.PROFICIENCIA_MT AS y, """ + ", ".join(presets.REPORT_FLAGS) + """
  FROM s JOIN current_census c ON s.ID_ESCOLA = c.CO_ENTIDADE AND s.ID_PROVA_BRASIL = c.NU_ANO_CENSO
  WHERE isfinite(s.PROFICIENCIA_MT)
),
long AS (UNPIVOT j ON """ + ", ".join(presets.REPORT_FLAGS) + """ INTO NAME indicador VALUE v),
g AS (
  SELECT ano, ID_SERIE, indicador,
         count(*) FILTER (WHERE v = 1) AS n_with, count(*) FILTER (WHERE v = 0) AS n_without,
         avg(y) FILTER (WHERE v = 1) AS mean_with, avg(y) FILTER (WHERE v = 0) AS mean_without,
         var_samp(y) FILTER (WHERE v = 1) AS v1, var_samp(y) FILTER (WHERE v = 0) AS v0
  FROM long GROUP BY ALL
),
years AS (SELECT DISTINCT ano, ID_SERIE FROM j),
flags AS (SELECT unnest([""" + ", ".join(f"'{f}'" for f in presets.REPORT_FLAGS) + """]) AS indicador)
SELECT y.ano, y.ID_SERIE, f.indicador, coalesce(n_with, 0) AS n_with, coalesce(n_without, 0) AS n_without,
       mean_with, mean_without, mean_with - mean_without AS gap,
       sqrt(v1 / n_with + v0 / n_without) AS std_error
FROM years y CROSS JOIN flags f LEFT JOIN g ON g.ano = y.ano AND g.ID_SERIE IS NOT DISTINCT FROM y.ID_SERIE AND g.indicador = f.indicador
"""
