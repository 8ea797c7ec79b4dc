"""Jobs that match rows which do not agree exactly: the last census before an
assessment, misspelt names, and answers copied from a neighbour."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupanel import presets
from edupanel.functions.columns import nan_to_null
from edupanel.operators.cohorts import exam_rows
from edupanel.plans.facilities import CURRENT_CENSUS_CTE, current_census
from edupanel.plans.items import _STRINGS, answer_keys, answer_strings
from edupanel.plans.linkage import students
from edupanel.session import run_dir
from edupanel.sources.sinks import write_parquet
from edupanel.sources.tables import EXAM_CANDIDATES, MUNICIPALITIES, read_table

MIN_Z = 3.0


def assessment_latest_facilities(
    spark: SparkSession, data_dir: str, features: Sequence[str] = presets.REGRESSION_FEATURES
) -> DataFrame:
    """Every assessed student with the facilities their school last reported
    up to the assessment; each may come from another census year.

    A school's current rows are filled forward year by year and hold until its
    next census year, so a student meets exactly one of them.
    """
    census = current_census(spark, data_dir, ("CO_ENTIDADE", "NU_ANO_CENSO", "loaded_at", *features))
    years = Window.partitionBy("CO_ENTIDADE").orderBy("NU_ANO_CENSO")
    last = [F.last(F.when(F.col(f).isNotNull(), F.struct("NU_ANO_CENSO", f)), ignorenulls=True).over(years).alias(f"_{f}") for f in features]
    filled = census.select("CO_ENTIDADE", F.col("NU_ANO_CENSO").alias("_from"), F.lead("NU_ANO_CENSO").over(years).alias("_until"), *last)
    pupils = students(spark, data_dir).select("ID_ALUNO", "ID_ESCOLA", F.col("ID_PROVA_BRASIL").alias("ano"), nan_to_null("PROFICIENCIA_MT").alias("PROFICIENCIA_MT"))
    valid = (F.col("ID_ESCOLA") == F.col("CO_ENTIDADE")) & (F.col("ano") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("ano") < F.col("_until")))
    return pupils.join(filled, valid, "left").select(
        "ID_ALUNO", "ID_ESCOLA", "ano", "PROFICIENCIA_MT",
        F.greatest(*[F.col(f"_{f}.NU_ANO_CENSO") for f in features]).alias("ano_censo"), *[F.col(f"_{f}.{f}").alias(f) for f in features],
    )


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents and needless white space."""

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        bare = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
        return re.sub(r"\s+", " ", bare).strip()

    return names.map(plain)


def _one_letter_less(name: str) -> Column:
    """A name and all it becomes when one character is left out.  Two names
    within one edit of each other share one of these."""
    return F.array_distinct(
        F.concat(
            F.array(name),
            F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))),
        )
    )


def municipality_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a home municipality with the official names of its
    state that are at most one typing error away.

    Candidates are counted per spelling first.  Spellings and names meet on
    what is left when one character is dropped, not each with each.
    """
    exam = exam_rows(read_table(spark, data_dir, EXAM_CANDIDATES).select("NU_INSCRICAO", "SG_UF_RESIDENCIA", "NO_MUNICIPIO_RESIDENCIA", "CO_MUNICIPIO_RESIDENCIA"), years=None)
    spelling = ["SG_UF_RESIDENCIA", "NO_MUNICIPIO_RESIDENCIA"]
    codes = exam.filter(F.col("NO_MUNICIPIO_RESIDENCIA").isNotNull()).groupBy(*spelling, "CO_MUNICIPIO_RESIDENCIA").agg(F.count(F.lit(1)).alias("n"))
    codes = write_parquet(codes, run_dir(spark, "spellings"))
    spellings = codes.groupBy(*spelling).agg(F.sum("n").alias("n_rows"))
    keyed = spellings.withColumn("_name", plain_name("NO_MUNICIPIO_RESIDENCIA"))
    official = read_table(spark, data_dir, MUNICIPALITIES).select("SG_UF", "CO_MUNICIPIO", "NO_MUNICIPIO", plain_name("NO_MUNICIPIO").alias("_official"))
    near = keyed.select(*spelling, "_name", F.explode(_one_letter_less("_name")).alias("_key")).join(
        official.select("*", F.explode(_one_letter_less("_official")).alias("_key")).withColumnRenamed("SG_UF", "SG_UF_RESIDENCIA"), ["SG_UF_RESIDENCIA", "_key"]
    )
    edits = F.levenshtein("_name", "_official").cast("int")
    found = near.select(*spelling, "CO_MUNICIPIO", "NO_MUNICIPIO", edits.alias("edits")).filter("edits <= 1").distinct()
    confirmed = codes.select(*spelling, F.col("CO_MUNICIPIO_RESIDENCIA").alias("CO_MUNICIPIO"), F.col("n").alias("n_confirmed"))
    found = found.join(confirmed, [*spelling, "CO_MUNICIPIO"], "left")
    nearest = found.groupBy(*spelling).agg(F.min("edits").alias("_least"), F.count_if(F.col("edits") == 0).alias("_exact"), F.count(F.lit(1)).alias("_all"))
    alone = (F.col("edits") == F.col("_least")) & (F.when(F.col("_least") == 0, F.col("_exact")).otherwise(F.col("_all")) == 1)
    return spellings.join(found, spelling, "left").join(nearest, spelling, "left").select(
        *spelling, "CO_MUNICIPIO", "NO_MUNICIPIO", "edits", F.coalesce(alone, F.lit(False)).alias("chosen"), "n_rows", F.coalesce("n_confirmed", F.lit(0)).alias("n_confirmed")
    )


def suspicious_answer_pairs(spark: SparkSession, data_dir: str, min_z: float = MIN_Z) -> DataFrame:
    """Pairs of candidates of one school whose wrong answers agree far more
    often than the popularity of those answers explains.

    Candidates meet on the wrong answers they share, so most pairs of a school
    never form.  A wrong answer has at most five letters, which makes chance
    agreement at least one in five; fewer than ``min_z``^2 / 4 shared answers
    can then not be suspicious.
    """
    strings = answer_strings(spark, data_dir, "CO_ESCOLA").join(F.broadcast(answer_keys(spark, data_dir).drop("key", "items")), "CO_PROVA")
    marked = strings.select("NU_INSCRICAO", "CO_ESCOLA", "NU_ANO", "SG_AREA", "answers", F.inline_outer("places"))
    letter = F.substring("answers", F.col("at"), F.lit(1))
    wrong = marked.select("NU_INSCRICAO", "CO_ESCOLA", "NU_ANO", "SG_AREA", "item", letter.alias("mark"), "letter").filter(
        F.col("mark").isin("A", "B", "C", "D", "E") & (F.col("mark") != F.col("letter"))
    )
    test = ["NU_ANO", "SG_AREA"]
    letters = wrong.groupBy(*test, "item", "mark").agg(F.count(F.lit(1)).alias("n"))
    chance = letters.groupBy(*test, "item").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n") / F.sum("n")).alias("q"))
    own = write_parquet(wrong.filter(F.col("CO_ESCOLA").isNotNull()).drop("letter"), run_dir(spark, "wrong_answers"))

    school = ["CO_ESCOLA", *test]
    first = own.withColumnRenamed("NU_INSCRICAO", "candidate_1")
    second = own.withColumnRenamed("NU_INSCRICAO", "candidate_2")
    pair = ["candidate_1", "candidate_2", *school]
    shared = first.join(second, [*school, "item", "mark"]).filter("candidate_1 < candidate_2").groupBy(*pair).agg(F.count(F.lit(1)).cast("int").alias("same_wrong"))
    likely = shared.filter(F.col("same_wrong") * 4 >= min_z * min_z)
    both = likely.join(first.drop("mark"), ["candidate_1", *school]).join(second.drop("mark"), ["candidate_2", *school, "item"]).join(chance, [*test, "item"])
    sums = both.groupBy(*pair, "same_wrong").agg(
        F.count(F.lit(1)).cast("int").alias("both_wrong"), F.sum("q").alias("_mean"), F.sum(F.col("q") * (1 - F.col("q"))).alias("_var")
    )
    z = F.round((F.col("same_wrong") - F.col("_mean")) / F.sqrt("_var"), 6)
    return sums.filter("_var > 0").select("candidate_1", "candidate_2", *test, "CO_ESCOLA", "both_wrong", "same_wrong", z.alias("z")).filter(F.col("z") >= min_z)


# Reference SQL (DuckDB) stating what the jobs return, used by the tests.

_LATEST = ", ".join(
    f"(SELECT (max_by({f}, NU_ANO_CENSO), max(NU_ANO_CENSO)) FROM current_census c WHERE CO_ENTIDADE = ID_ESCOLA AND NU_ANO_CENSO <= ID_PROVA_BRASIL AND {f} IS NOT NULL) AS {f}"
    for f in presets.REGRESSION_FEATURES
)
LATEST_FACILITIES_SQL = f"""
WITH {CURRENT_CENSUS_CTE},
schools AS (SELECT ID_ESCOLA, ID_PROVA_BRASIL, {_LATEST} FROM (SELECT DISTINCT ID_ESCOLA, ID_PROVA_BRASIL FROM student_assessment))
SELECT ID_ALUNO, ID_ESCOLA, ID_PROVA_BRASIL AS ano, CASE WHEN NOT isnan(PROFICIENCIA_MT) THEN PROFICIENCIA_MT END AS PROFICIENCIA_MT,
       greatest({", ".join(f"{f}[2]" for f in presets.REGRESSION_FEATURES)}) AS ano_censo, {", ".join(f"{f}[1] AS {f}" for f in presets.REGRESSION_FEATURES)}
FROM (SELECT DISTINCT * FROM student_assessment) JOIN schools USING (ID_ESCOLA, ID_PROVA_BRASIL)"""

NAME_REPAIR_SQL = r"""
WITH spellings AS (
  SELECT SG_UF_RESIDENCIA, NO_MUNICIPIO_RESIDENCIA, count(*) AS n_rows,
         trim(regexp_replace(strip_accents(lower(NO_MUNICIPIO_RESIDENCIA)), '\s+', ' ', 'g')) AS name
  FROM (SELECT DISTINCT * FROM exam_candidates) WHERE NO_MUNICIPIO_RESIDENCIA IS NOT NULL GROUP BY ALL
),
official AS (SELECT *, trim(regexp_replace(strip_accents(lower(NO_MUNICIPIO)), '\s+', ' ', 'g')) AS official FROM municipalities),
near AS (
  SELECT s.*, CO_MUNICIPIO, NO_MUNICIPIO, CAST(levenshtein(name, official) AS INT) AS edits
  FROM spellings s LEFT JOIN official ON SG_UF = SG_UF_RESIDENCIA AND levenshtein(name, official) <= 1
)
SELECT SG_UF_RESIDENCIA, NO_MUNICIPIO_RESIDENCIA, CO_MUNICIPIO, NO_MUNICIPIO, edits,
       edits IS NOT NULL AND NOT EXISTS (
         FROM near o WHERE o.SG_UF_RESIDENCIA = n.SG_UF_RESIDENCIA AND o.NO_MUNICIPIO_RESIDENCIA = n.NO_MUNICIPIO_RESIDENCIA
                       AND o.CO_MUNICIPIO != n.CO_MUNICIPIO AND o.edits <= n.edits) AS chosen,
       n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_candidates) e WHERE e.SG_UF_RESIDENCIA = n.SG_UF_RESIDENCIA
                  AND e.NO_MUNICIPIO_RESIDENCIA = n.NO_MUNICIPIO_RESIDENCIA AND e.CO_MUNICIPIO_RESIDENCIA = n.CO_MUNICIPIO) AS n_confirmed
FROM near n"""

ANSWER_PAIRS_SQL = f"""
WITH {_STRINGS}, wrong AS (
  SELECT NU_INSCRICAO, NU_ANO, SG_AREA, items[p] AS item, answers[p] AS mark
  FROM (SELECT *, unnest(range(1, len(key) + 1)) AS p FROM strings)
  WHERE items[p] IS NOT NULL AND contains('ABCDE', key[p]) AND answers[p] IN ('A', 'B', 'C', 'D', 'E') AND answers[p] != key[p]
),
chance AS (
  SELECT NU_ANO, SG_AREA, item, sum(n * n) / (sum(n) * sum(n)) AS q
  FROM (SELECT NU_ANO, SG_AREA, item, mark, count(*) AS n FROM wrong GROUP BY ALL) GROUP BY ALL
),
own AS (SELECT wrong.*, CO_ESCOLA FROM wrong JOIN (SELECT DISTINCT NU_INSCRICAO, CO_ESCOLA FROM exam_candidates WHERE CO_ESCOLA IS NOT NULL) USING (NU_INSCRICAO)),
pairs AS (
  SELECT a.NU_INSCRICAO AS candidate_1, b.NU_INSCRICAO AS candidate_2, NU_ANO, SG_AREA, CO_ESCOLA,
         CAST(count(*) AS INT) AS both_wrong, CAST(count(*) FILTER (a.mark = b.mark) AS INT) AS same_wrong, sum(q) AS mean, sum(q * (1 - q)) AS var
  FROM own a JOIN own b USING (CO_ESCOLA, NU_ANO, SG_AREA, item) JOIN chance USING (NU_ANO, SG_AREA, item)
  WHERE a.NU_INSCRICAO < b.NU_INSCRICAO GROUP BY ALL
)
SELECT candidate_1, candidate_2, NU_ANO, SG_AREA, CO_ESCOLA, both_wrong, same_wrong, round((same_wrong - mean) / sqrt(var), 6) AS z
FROM pairs WHERE var > 0 AND round((same_wrong - mean) / sqrt(var), 6) >= 3"""
