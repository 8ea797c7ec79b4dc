"""One yearbook of every municipality, in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import is_finite, percent
from edupanel.operators.cohorts import exam_cohort
from edupanel.operators.ordering import with_row_index
from edupanel.plans.facilities import CURRENT_CENSUS_CTE, current_census
from edupanel.plans.linkage import students
from edupanel.session import run_dir
from edupanel.sources.delimited import read_typed, write_delimited
from edupanel.sources.tables import EXAM_CANDIDATES, MUNICIPALITIES, read_table

KEY = ("CO_MUNICIPIO", "ano")


def municipality_yearbook(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Schools, internet, maths proficiency and exam scores of every
    municipality and year found in any of the three sources, numbered and
    sorted by municipality and year, and written as delimited text in that
    order.

    Each source is reduced to its municipality-years before they are put
    together, so only small rows meet.
    """
    census = current_census(spark, data_dir, ("CO_ENTIDADE", "NU_ANO_CENSO", "CO_MUNICIPIO", "loaded_at", "IN_INTERNET"))
    schools = census.groupBy("CO_MUNICIPIO", F.col("NU_ANO_CENSO").alias("ano")).agg(
        F.count(F.lit(1)).alias("schools"), percent(F.count_if(F.col("IN_INTERNET") == 1), F.count(F.lit(1))).alias("internet_share")
    )
    pupils = students(spark, data_dir).filter(is_finite("PROFICIENCIA_MT"))
    proficiency = pupils.groupBy(F.col("ID_MUNICIPIO").alias("CO_MUNICIPIO"), F.col("ID_PROVA_BRASIL").alias("ano")).agg(
        F.count(F.lit(1)).alias("students"), F.avg("PROFICIENCIA_MT").alias("mean_maths")
    )
    cohort = exam_cohort(read_table(spark, data_dir, EXAM_CANDIDATES), years=None)
    scores = cohort.groupBy(F.col("CO_MUNICIPIO_RESIDENCIA").alias("CO_MUNICIPIO"), F.col("NU_ANO").alias("ano")).agg(
        F.count(F.lit(1)).alias("candidates"), F.avg("nota_media").alias("mean_score")
    )
    parts = schools.unionByName(proficiency, allowMissingColumns=True).unionByName(scores, allowMissingColumns=True)
    counts, shares = ("schools", "students", "candidates"), ("internet_share", "mean_maths", "mean_score")
    rows = parts.filter(F.col("CO_MUNICIPIO").isNotNull()).groupBy(*KEY).agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts], *[F.max(c).alias(c) for c in shares]
    )
    names = read_table(spark, data_dir, MUNICIPALITIES).select("CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF")
    numbered = with_row_index(rows.join(names, "CO_MUNICIPIO", "left"), KEY)
    book = numbered.select(
        (F.col("row_index") + 1).alias("linha"), *KEY, "NO_MUNICIPIO", "SG_UF",
        "schools", "internet_share", "students", "mean_maths", "candidates", "mean_score",
    )
    out = out_dir or run_dir(spark, "municipality_yearbook")
    write_delimited(book.orderBy("linha"), out)
    return read_typed(spark, out, book.schema).orderBy("linha")


# Reference SQL (DuckDB) stating what the job returns, used by the tests.
MUNICIPALITY_YEARBOOK_SQL = f"""
WITH {CURRENT_CENSUS_CTE},
schools AS (
  SELECT CO_MUNICIPIO, NU_ANO_CENSO AS ano, count(*) AS schools, round_even(100.0 * count(*) FILTER (IN_INTERNET = 1) / count(*), 2) AS internet_share
  FROM current_census GROUP BY ALL
),
pupils AS (
  SELECT ID_MUNICIPIO AS CO_MUNICIPIO, ID_PROVA_BRASIL AS ano, count(*) AS students, avg(PROFICIENCIA_MT) AS mean_maths
  FROM (SELECT DISTINCT * FROM student_assessment) WHERE isfinite(PROFICIENCIA_MT) GROUP BY ALL
),
candidates AS (
  SELECT CO_MUNICIPIO_RESIDENCIA AS CO_MUNICIPIO, NU_ANO AS ano, count(*) AS candidates, avg(({" + ".join(presets.SCORE_COLUMNS)}) / 5) AS mean_score
  FROM (SELECT DISTINCT * FROM exam_candidates)
  WHERE NU_IDADE BETWEEN 15 AND 59 AND {" AND ".join(f"{s} IS NOT NULL AND NOT isnan({s})" for s in presets.SCORE_COLUMNS)}
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY CO_MUNICIPIO, ano) AS linha, CO_MUNICIPIO, ano, NO_MUNICIPIO, SG_UF,
       coalesce(schools, 0) AS schools, internet_share, coalesce(students, 0) AS students, mean_maths, coalesce(candidates, 0) AS candidates, mean_score
FROM schools FULL JOIN pupils USING (CO_MUNICIPIO, ano) FULL JOIN candidates USING (CO_MUNICIPIO, ano) LEFT JOIN municipalities USING (CO_MUNICIPIO)
WHERE CO_MUNICIPIO IS NOT NULL"""
