"""Rankings of the whole country without sorting it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import is_finite, row_mean
from edupanel.operators.cohorts import exam_rows
from edupanel.session import run_dir
from edupanel.sources.sinks import write_parquet
from edupanel.sources.tables import EXAM_CANDIDATES, read_table

PLACES = {"country": [], "state": ["SG_UF_RESIDENCIA"], "municipality": ["CO_MUNICIPIO_RESIDENCIA"]}


def national_exam_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate's rank by mean score in the country, the home state and
    the home municipality of their exam year; equal scores share a rank.

    Scores have two decimals, so a place has few different ones however many
    candidates it has.  Ranks are counted over those and joined back.
    """
    columns = ["NU_INSCRICAO", "NU_ANO", "SG_UF_RESIDENCIA", "CO_MUNICIPIO_RESIDENCIA", *presets.SCORE_COLUMNS]
    exam = exam_rows(read_table(spark, data_dir, EXAM_CANDIDATES).select(*columns), years=None)
    for s in presets.SCORE_COLUMNS:
        exam = exam.filter(is_finite(s))
    scored = exam.select(*columns[:4], F.round(row_mean(presets.SCORE_COLUMNS), 2).alias("score"))
    ranked = scored = write_parquet(scored, run_dir(spark, "exam_scores"))
    for place, keys in PLACES.items():
        by = ["NU_ANO", *keys]
        scores = scored.groupBy(*by, "score").agg(F.count(F.lit(1)).alias("_n"))
        higher = F.coalesce(F.sum("_n").over(Window.partitionBy(*by).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ranks = scores.select(*by, "score", (higher + 1).alias(f"{place}_rank"), *([] if keys else ["_n", F.sum("_n").over(Window.partitionBy(*by)).alias("_all")]))
        ranked = ranked.join(ranks, [*by, "score"])
    lower = F.col("_all") - F.col("_n") - F.col("country_rank") + 1
    return ranked.select("NU_INSCRICAO", "NU_ANO", "score", *[f"{p}_rank" for p in PLACES], (100.0 * lower / F.col("_all")).alias("percentile"))


# Reference SQL (DuckDB) stating what the job returns, used by the tests.
EXAM_RANKING_SQL = f"""
WITH scored AS (
  SELECT *, round(({" + ".join(presets.SCORE_COLUMNS)}) / 5, 2) AS score FROM (SELECT DISTINCT * FROM exam_candidates)
  WHERE {" AND ".join(f"isfinite({s})" for s in presets.SCORE_COLUMNS)}
)
SELECT NU_INSCRICAO, NU_ANO, score, rank() OVER (PARTITION BY NU_ANO ORDER BY score DESC) AS country_rank,
       rank() OVER (PARTITION BY NU_ANO, SG_UF_RESIDENCIA ORDER BY score DESC) AS state_rank,
       rank() OVER (PARTITION BY NU_ANO, CO_MUNICIPIO_RESIDENCIA ORDER BY score DESC) AS municipality_rank,
       100.0 * (rank() OVER (PARTITION BY NU_ANO ORDER BY score) - 1) / count(*) OVER (PARTITION BY NU_ANO) AS percentile
FROM scored"""
