"""Linking schools to assessed students, and the regression rows built on it.

Students meet the current census row of their school by school id and, for
the analyses, by year.  Row-level links are plain hash joins (AQE splits a
school that holds an outsized share of students); analyses that only need
per-school statistics aggregate students per school and year first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import hash_split_is_test, is_finite, nan_to_null
from edupanel.operators.dedup import current_census_rows, current_census_rows_where, distinct_rows
from edupanel.session import run_dir
from edupanel.sources import sinks
from edupanel.sources.tables import SCHOOL_CENSUS, STUDENT_ASSESSMENT, read_table

STUDENT_KEY = ("ID_ALUNO",)


def students(spark: SparkSession, data_dir: str, school_municipality: int | None = None) -> DataFrame:
    """Assessment rows, repeats once (rows sharing a student id are copies).

    With ``school_municipality``, only students of schools that some census
    row places there; the others are dropped before repeats are looked for.
    """
    rows = read_table(spark, data_dir, STUDENT_ASSESSMENT)
    if school_municipality is not None:
        census = read_table(spark, data_dir, SCHOOL_CENSUS).filter(F.col("CO_MUNICIPIO") == school_municipality)
        rows = rows.join(census.select(F.col("CO_ENTIDADE").alias("ID_ESCOLA")).distinct(), "ID_ESCOLA", "left_semi")
    return distinct_rows(rows, STUDENT_KEY)


def current_schools(
    spark: SparkSession, data_dir: str, columns: Sequence[str], municipality: int | None = None
) -> DataFrame:
    """Current census rows with the key and ``columns``, optionally only those
    of one municipality (selected without de-duplicating the whole census)."""
    extra = ["CO_MUNICIPIO"] if municipality is not None else []
    wanted = ["CO_ENTIDADE", "NU_ANO_CENSO", "loaded_at", *extra] + [c for c in columns if c not in ("CO_ENTIDADE", "NU_ANO_CENSO")]
    census = read_table(spark, data_dir, SCHOOL_CENSUS).select(*dict.fromkeys(wanted))
    if municipality is None:
        return current_census_rows(census).drop("loaded_at")
    return current_census_rows_where(census, F.col("CO_MUNICIPIO") == municipality).drop("loaded_at")


_LINK_SCHOOL_COLUMNS = ("NO_ENTIDADE", "DT_ANO_LETIVO_INICIO", "CO_MUNICIPIO", "TP_LOCALIZACAO", "TP_DEPENDENCIA") + presets.CENSUS_FLAGS
_LINK_STUDENT_COLUMNS = (
    "ID_MUNICIPIO", "ID_AREA", "ID_DEPENDENCIA_ADM", "ID_LOCALIZACAO", "ID_TURMA", "ID_TURNO", "ID_SERIE", "ID_ALUNO",
)


def school_student_link(
    spark: SparkSession,
    data_dir: str,
    municipality: int = presets.CITY_CODE,
    out_dir: str | None = None,
) -> DataFrame:
    """Each current census row of a city's school paired with every assessed
    student of that school, whatever the years; written as a table."""
    schools = current_schools(spark, data_dir, _LINK_SCHOOL_COLUMNS, municipality)
    pupils = students(spark, data_dir, municipality)
    linked = schools.join(pupils, schools.CO_ENTIDADE == pupils.ID_ESCOLA, "inner")
    out = linked.select(
        "ID_ESCOLA",
        *_LINK_SCHOOL_COLUMNS,
        F.col("NU_ANO_CENSO").alias("ano_escola"),
        *_LINK_STUDENT_COLUMNS,
        nan_to_null("PROFICIENCIA_MT").alias("PROFICIENCIA_MT"),
        F.col("ID_PROVA_BRASIL").alias("ano_aluno"),
    )
    cols = (
        ["ID_ESCOLA", *_LINK_SCHOOL_COLUMNS, "ano_escola"]
        + ["ID_MUNICIPIO", "ID_AREA", "ID_DEPENDENCIA_ADM", "ID_LOCALIZACAO", "ID_TURMA", "ID_TURNO", "ID_SERIE", "ID_ALUNO"]
        + ["PROFICIENCIA_MT", "ano_aluno"]
    )
    return sinks.write_parquet(out.select(*cols), out_dir or run_dir(spark, "school_student_link"))


def students_with_school_year(
    spark: SparkSession,
    data_dir: str,
    school_columns: Sequence[str],
    municipality: int | None = presets.CITY_CODE,
) -> DataFrame:
    """Students joined to the current census row of their school in their
    edition year (inner), optionally for one municipality's schools."""
    schools = current_schools(spark, data_dir, ["CO_MUNICIPIO", *school_columns], municipality)
    pupils = students(spark, data_dir, municipality)
    return pupils.join(
        schools,
        (pupils.ID_ESCOLA == schools.CO_ENTIDADE) & (pupils.ID_PROVA_BRASIL == schools.NU_ANO_CENSO),
        "inner",
    )


def school_student_link_by_year(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """A city's students matched to their school's census row of the same year."""
    linked = students_with_school_year(spark, data_dir, presets.REGRESSION_FEATURES, municipality)
    return linked.select(
        "ID_ALUNO",
        "ID_ESCOLA",
        F.col("ID_PROVA_BRASIL").alias("ano"),
        "ID_SERIE",
        nan_to_null("PROFICIENCIA_MT").alias("PROFICIENCIA_MT"),
        *presets.REGRESSION_FEATURES,
    )


def usable_for_regression(df: DataFrame, features: Sequence[str] = presets.REGRESSION_FEATURES, target: str = presets.REGRESSION_TARGET) -> DataFrame:
    """Rows with every feature present and a finite target."""
    cond = is_finite(target)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.filter(cond)


def regression_rows(spark: SparkSession, data_dir: str, municipality: int | None = presets.CITY_CODE) -> DataFrame:
    """Linked students usable for the facility regression: ID_ALUNO, ID_UF,
    ID_MUNICIPIO, school, year, the six features as doubles, ``label`` and
    ``is_test``."""
    linked = usable_for_regression(students_with_school_year(spark, data_dir, presets.REGRESSION_FEATURES, municipality))
    return linked.select(
        "ID_ALUNO",
        "ID_UF",
        "ID_MUNICIPIO",
        "ID_ESCOLA",
        F.col("ID_PROVA_BRASIL").alias("ano"),
        *[F.col(f).cast("double").alias(f) for f in presets.REGRESSION_FEATURES],
        F.col(presets.REGRESSION_TARGET).cast("double").alias("label"),
        hash_split_is_test("ID_ALUNO").alias("is_test"),
    )


def regression_features(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """The six facility features as a double array with proficiency as label."""
    rows = regression_rows(spark, data_dir, municipality)
    return rows.select("ID_ALUNO", F.array(*presets.REGRESSION_FEATURES).alias("features"), "label")


def train_test_split(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """Training or test side of each regression row, from a seeded hash of the student id."""
    return regression_rows(spark, data_dir, municipality).select("ID_ALUNO", "is_test")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the links return, used by the tests.

_CURRENT = """current_census AS (
  SELECT * FROM school_census
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY loaded_at DESC) = 1
), st AS (SELECT DISTINCT * FROM student_assessment)"""

_NAN_MT = "CASE WHEN isnan(PROFICIENCIA_MT) THEN NULL ELSE PROFICIENCIA_MT END"

SCHOOL_STUDENT_PAIRS_SQL = "WITH " + _CURRENT + f"""
SELECT ID_ESCOLA, NO_ENTIDADE, DT_ANO_LETIVO_INICIO, CO_MUNICIPIO, TP_LOCALIZACAO, TP_DEPENDENCIA,
  {", ".join(presets.CENSUS_FLAGS)}, NU_ANO_CENSO AS ano_escola,
  ID_MUNICIPIO, ID_AREA, ID_DEPENDENCIA_ADM, ID_LOCALIZACAO, ID_TURMA, ID_TURNO, ID_SERIE, ID_ALUNO,
  {_NAN_MT} AS PROFICIENCIA_MT, ID_PROVA_BRASIL AS ano_aluno
FROM current_census c JOIN st ON c.CO_ENTIDADE = st.ID_ESCOLA
WHERE CO_MUNICIPIO = 2611606"""

SAME_YEAR_SCHOOL_STUDENT_SQL = "WITH " + _CURRENT + f"""
SELECT ID_ALUNO, ID_ESCOLA, ID_PROVA_BRASIL AS ano, ID_SERIE, {_NAN_MT} AS PROFICIENCIA_MT,
  {", ".join(presets.REGRESSION_FEATURES)}
FROM current_census c JOIN st ON c.CO_ENTIDADE = st.ID_ESCOLA AND c.NU_ANO_CENSO = st.ID_PROVA_BRASIL
WHERE CO_MUNICIPIO = 2611606"""

_USABLE = " AND ".join(f"{f} IS NOT NULL" for f in presets.REGRESSION_FEATURES)

REGRESSION_ROWS_SQL = "WITH " + _CURRENT + f""",
rows AS (
  SELECT ID_ALUNO, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in presets.REGRESSION_FEATURES)}, PROFICIENCIA_MT AS label
  FROM current_census c JOIN st ON c.CO_ENTIDADE = st.ID_ESCOLA AND c.NU_ANO_CENSO = st.ID_PROVA_BRASIL
  WHERE CO_MUNICIPIO = 2611606 AND {_USABLE} AND isfinite(PROFICIENCIA_MT)
)"""

FEATURE_ARRAYS_SQL = REGRESSION_ROWS_SQL + f"""
SELECT ID_ALUNO, [{", ".join(presets.REGRESSION_FEATURES)}] AS features, label FROM rows"""

HASH_SPLIT_SQL = REGRESSION_ROWS_SQL + """
SELECT ID_ALUNO, substr(md5('101:' || CAST(ID_ALUNO AS VARCHAR)), 1, 8) < '1999999a' AS is_test FROM rows"""
