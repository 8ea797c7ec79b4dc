"""The exam analysis cohort and its labelled groupings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import age_band, is_present, recode, row_mean
from edupanel.operators.dedup import distinct_rows

EXAM_KEY = ("NU_INSCRICAO",)


def exam_rows(
    exam: DataFrame,
    years: Sequence[int] | None = presets.EXAM_YEARS,
    municipality_name: str | None = None,
) -> DataFrame:
    """Exam candidates of the requested years (all years for None), repeats once.

    ``municipality_name`` keeps only candidates whose home municipality is
    spelled exactly so (case, spaces and Unicode form matter).  The filters
    run before the de-duplication so they reach the scan.
    """
    rows = exam if years is None else exam.filter(F.col("NU_ANO").isin(list(years)))
    if municipality_name is not None:
        rows = rows.filter(F.col("NO_MUNICIPIO_RESIDENCIA") == F.lit(municipality_name))
    return distinct_rows(rows, EXAM_KEY)


def exam_cohort(
    exam: DataFrame,
    years: Sequence[int] = presets.EXAM_YEARS,
    municipality_name: str | None = None,
    age_min: int = presets.AGE_MIN,
    age_max: int = presets.AGE_MAX,
    scores: Sequence[str] = presets.SCORE_COLUMNS,
    dedupe: bool = True,
) -> DataFrame:
    """Candidates with all scores present (0 kept, NULL and NaN dropped) and
    an age in [age_min, age_max], with ``nota_media`` and the age band ``jovem``.

    ``dedupe=False`` skips the repeat removal for inputs already free of
    repeats (a stream de-duplicated upstream)."""
    if dedupe:
        rows = exam_rows(exam, years, municipality_name)
    else:
        rows = exam.filter(F.col("NU_ANO").isin(list(years)))
        if municipality_name is not None:
            rows = rows.filter(F.col("NO_MUNICIPIO_RESIDENCIA") == F.lit(municipality_name))
    complete = rows.filter(F.col("NU_IDADE").between(age_min, age_max))
    for s in scores:
        complete = complete.filter(is_present(s))
    return complete.withColumn("nota_media", row_mean(scores)).withColumn("jovem", age_band("NU_IDADE"))


def sex_label(c: str | Column = "TP_SEXO") -> Column:
    return recode(c, presets.SEX_LABELS)


def race_label(c: str | Column = "TP_COR_RACA") -> Column:
    return recode(c, presets.RACE_LABELS)


def mean_by_sex_race(cohort: DataFrame, value: str = "nota_media", excluded_races: Sequence[int] = presets.RACE_EXCLUDED) -> DataFrame:
    """Mean of ``value`` per sex and race with labelled groups.

    Missing sex or race leaves the row out, a blank sex is a group of its
    own, and the excluded race codes are dropped.
    """
    rows = cohort.filter(
        F.col("TP_SEXO").isNotNull() & F.col("TP_COR_RACA").isNotNull() & ~F.col("TP_COR_RACA").isin(list(excluded_races))
    )
    means = rows.groupBy("TP_SEXO", "TP_COR_RACA").agg(F.avg(value).alias("x"))
    return means.select(sex_label().alias("sexo"), race_label().alias("raca"), "x")


def subject_means(cohort: DataFrame, group_cols: Sequence[str], scores: Sequence[str] = presets.SCORE_COLUMNS) -> DataFrame:
    """Mean of each score per group in long form: group columns, ``area``,
    ``candidates`` and ``x`` (one aggregation, then an unpivot)."""
    group_cols = list(group_cols)
    wide = cohort.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("candidates"), *[F.avg(s).alias(f"_m{i}") for i, s in enumerate(scores)]
    )
    entries = [F.struct(F.lit(presets.SUBJECT_LABELS[s]).alias("area"), F.col(f"_m{i}").alias("x")) for i, s in enumerate(scores)]
    return wide.select(*group_cols, "candidates", F.inline(F.array(*entries)))
