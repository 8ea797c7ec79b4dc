"""National estimates with their uncertainty: weighted means, gaps, effects
and the levels at which results differ."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import is_finite
from edupanel.operators.cohorts import exam_cohort
from edupanel.operators.regression import SingularDesignError
from edupanel.plans.assessment import classes
from edupanel.plans.linkage import students
from edupanel.session import run_dir
from edupanel.sources.sinks import write_parquet
from edupanel.sources.tables import EXAM_CANDIDATES, read_table

WHITE, BLACK_OR_BROWN = (1,), (2, 3)


def weighted_proficiency_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean language and maths proficiency per state, edition and grade with
    the sampling weights, and standard errors that allow for pupils of one
    school being alike.

    Pupils are summed per school first; the means and the schools' deviations
    from them come from those sums.
    """
    pupils = students(spark, data_dir).filter(F.col("ID_SERIE").isNotNull() & is_finite("PESO_ALUNO") & (F.col("PESO_ALUNO") > 0))
    w, sums = F.col("PESO_ALUNO"), []
    for area in ("LP", "MT"):
        x = F.col(f"PROFICIENCIA_{area}")
        usable = is_finite(x)
        sums += [F.count_if(usable).alias(f"n_{area}"), F.sum(F.when(usable, w)).alias(f"w_{area}"), F.sum(F.when(usable, w * x)).alias(f"wx_{area}")]
    entries = [F.struct(F.lit(a).alias("area"), *[F.col(f"{k}_{a}").alias(k) for k in ("n", "w", "wx")]) for a in ("LP", "MT")]
    group = ["ID_UF", "ano", "ID_SERIE", "area"]
    schools = (
        pupils.groupBy("ID_UF", F.col("ID_PROVA_BRASIL").alias("ano"), "ID_SERIE", "ID_ESCOLA")
        .agg(*sums)
        .select("ID_UF", "ano", "ID_SERIE", F.inline(F.array(*entries)))
        .filter("n > 0")
    )
    means = schools.groupBy(*group).agg((F.sum("wx") / F.sum("w")).alias("mean"))
    off = F.col("wx") - F.col("mean") * F.col("w")
    totals = schools.join(means, group).groupBy(*group, "mean").agg(
        F.sum("n").alias("students"), F.count(F.lit(1)).alias("schools"), F.sum("w").alias("w"), F.sum(off * off).alias("s")
    )
    error = F.sqrt(F.col("schools") / (F.col("schools") - 1) * F.col("s")) / F.col("w")
    return totals.select(*group, "students", "schools", "mean", F.when(F.col("schools") > 1, error).alias("std_error"))


def youth_race_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam score gap between young white and young black or brown candidates
    per state and year: overall, and as the mean of the gaps inside
    municipalities, weighted by their black or brown candidates."""
    cohort = exam_cohort(read_table(spark, data_dir, EXAM_CANDIDATES), years=None, age_max=presets.YOUTH_MAX_AGE)
    race, score = F.col("TP_COR_RACA"), F.col("nota_media")
    white, other = race.isin(*WHITE), race.isin(*BLACK_OR_BROWN)
    sums = [
        F.count_if(white).alias("nw"), F.count_if(other).alias("nb"),
        F.sum(F.when(white, score)).alias("sw"), F.sum(F.when(other, score)).alias("sb"),
    ]
    cities = cohort.filter(white | other).groupBy("SG_UF_RESIDENCIA", "NU_ANO", "CO_MUNICIPIO_RESIDENCIA").agg(*sums)
    both = (F.col("nw") > 0) & (F.col("nb") > 0)
    within = F.when(both, F.col("nb") * (F.col("sw") / F.col("nw") - F.col("sb") / F.col("nb")))
    states = cities.groupBy("SG_UF_RESIDENCIA", "NU_ANO").agg(
        F.sum("nw").alias("white"), F.sum("nb").alias("black_brown"), F.sum("sw").alias("sw"), F.sum("sb").alias("sb"),
        (F.sum(within) / F.sum(F.when(both, F.col("nb")))).alias("gap_within"),
    )
    mean_white, mean_other = F.col("sw") / F.col("white"), F.col("sb") / F.col("black_brown")
    return states.filter("white > 0 AND black_brown > 0").select(
        "SG_UF_RESIDENCIA", "NU_ANO", "white", "black_brown",
        mean_white.alias("mean_white"), mean_other.alias("mean_black_brown"), (mean_white - mean_other).alias("gap"), "gap_within",
    )


LEVELS = ("state", "municipality", "school", "class", "student")


def proficiency_variance_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the differences in maths proficiency lies between states,
    municipalities, schools, classes and students, per edition and grade.

    Pupils are measured from the country's mean and summed per class; one
    grouping-sets pass over the classes then gives the sums of every level.
    """
    pupils = students(spark, data_dir).filter(is_finite("PROFICIENCIA_MT") & F.col("ID_SERIE").isNotNull())
    pupils = pupils.withColumnRenamed("ID_PROVA_BRASIL", "ano")
    country = ["ano", "ID_SERIE"]
    nested = ["ID_UF", "ID_MUNICIPIO", "ID_ESCOLA", "ID_TURMA"]
    centre = pupils.groupBy(*country).agg(F.avg("PROFICIENCIA_MT").alias("_mean"))
    off = F.col("PROFICIENCIA_MT") - F.col("_mean")
    sums = pupils.join(centre, country).groupBy(*country, *nested).agg(
        F.count(F.lit(1)).alias("n"), F.sum(off).alias("s"), F.sum(off * off).alias("q")
    )
    sets = [[*country, *nested[:k]] for k in range(len(nested) + 1)]
    depth = len(nested) - F.bit_count(F.grouping_id(*country, *nested))
    groups = sums.groupingSets(sets, *country, *nested).agg(
        depth.alias("depth"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q")
    )
    explained = [F.sum(F.when(F.col("depth") == k, F.col("s") * F.col("s") / F.col("n"))) for k in range(5)] + [F.sum(F.when(F.col("depth") == 0, F.col("q")))]
    number = [F.count_if(F.col("depth") == k) for k in range(5)] + [F.sum(F.when(F.col("depth") == 0, F.col("n")))]
    wide = groups.groupBy(*country).agg(*[e.alias(f"e{k}") for k, e in enumerate(explained)], *[g.alias(f"g{k}") for k, g in enumerate(number)])
    entries = [
        F.struct(
            F.lit(level).alias("level"), F.col(f"g{k}").alias("groups"), (F.col(f"g{k}") - F.col(f"g{k - 1}")).alias("df"),
            F.round(F.greatest(F.col(f"e{k}") - F.col(f"e{k - 1}"), F.lit(0.0)), 6).alias("sum_squares"),
        )
        for k, level in enumerate(LEVELS, 1)
    ]
    parts = wide.withColumn("parts", F.array(*entries))
    total = F.aggregate("parts", F.lit(0.0), lambda so_far, p: so_far + p["sum_squares"])
    return parts.select(*country, total.alias("_total"), F.inline("parts")).select(
        *country, "level", "groups", "df", "sum_squares",
        F.try_divide(F.col("sum_squares"), F.col("df")).alias("mean_square"),
        F.try_divide(100 * F.col("sum_squares"), F.col("_total")).alias("share"),
    )


def class_time_effect(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What longer school days and bigger classes do to maths proficiency,
    comparing classes of the same school, year and grade (least squares with
    an intercept per such group, standard errors clustered by school).

    Pupils are summed per class before they meet the class census.  The class
    rows become one row of products per school (written to ``out_dir``), from
    which come both the fit and its errors.  A design in which the two
    effects can't be told apart raises ``SingularDesignError``.
    """
    pupils = students(spark, data_dir).filter(is_finite("PROFICIENCIA_MT") & F.col("ID_SERIE").isNotNull())
    group = ["ID_ESCOLA", "ID_PROVA_BRASIL", "ID_SERIE"]
    per_class = pupils.groupBy("ID_TURMA", *group).agg(F.count(F.lit(1)).alias("n"), F.sum("PROFICIENCIA_MT").alias("y"))
    days = classes(spark, data_dir).filter(F.col("NU_DURACAO_TURMA").isNotNull()).select(
        "ID_TURMA", F.col("NU_ANO_CENSO").alias("ID_PROVA_BRASIL"), F.col("NU_DURACAO_TURMA").alias("h"), F.col("QT_MATRICULAS").alias("e")
    )
    rows = write_parquet(per_class.join(days, ["ID_TURMA", "ID_PROVA_BRASIL"]), run_dir(spark, "class_sums"))

    # Whole numbers keep "no difference inside the group" exactly zero.
    exact = [F.sum(F.expr(x).cast("decimal(38,0)")).alias(k) for k, x in {"h": "n*h", "e": "n*e", "hh": "n*h*h", "he": "n*h*e", "ee": "n*e*e"}.items()]
    groups = rows.select(*group, F.col("n").cast("decimal(19,0)").alias("n"), "y", *[F.col(c).cast("decimal(9,0)").alias(c) for c in "he"]).groupBy(*group).agg(
        F.sum("n").cast("decimal(19,0)").alias("n"), F.sum("y").alias("y"), F.sum(F.col("h") * F.col("y")).alias("hy"), F.sum(F.col("e") * F.col("y")).alias("ey"), *exact
    )

    def spread(both: str, a: str, b: str) -> Column:
        """Sum of products around the group means."""
        n = F.col("n").cast("double")
        if both.endswith("y"):
            return F.col(both) - F.col(a).cast("double") * F.col(b) / n
        whole = F.col(both).cast("decimal(19,0)") * F.col("n") - F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
        return whole.cast("double") / n

    products = {"hh": ("h", "h"), "he": ("h", "e"), "ee": ("e", "e"), "hy": ("h", "y"), "ey": ("e", "y")}
    scale = {"h": 60.0, "e": 1.0, "y": 1.0}
    schools = groups.groupBy("ID_ESCOLA").agg(
        *[F.sum(spread(k, a, b) / (scale[a] * scale[b])).alias(k) for k, (a, b) in products.items()]
    )
    schools = write_parquet(schools, out_dir or run_dir(spark, "class_time_effect"))

    hh, he, ee, hy, ey = schools.agg(*[F.coalesce(F.sum(k), F.lit(0.0)) for k in products]).first()
    det = hh * ee - he * he
    if not det > 1e-12 * hh * ee:
        raise SingularDesignError("daily hours and enrolments do not vary independently inside any school, year and grade")
    inverse = ((ee / det, -he / det), (-he / det, hh / det))
    beta = [r[0] * hy + r[1] * ey for r in inverse]
    g = [F.col("hy") - beta[0] * F.col("hh") - beta[1] * F.col("he"), F.col("ey") - beta[0] * F.col("he") - beta[1] * F.col("ee")]
    b11, b12, b22 = schools.agg(F.sum(g[0] * g[0]), F.sum(g[0] * g[1]), F.sum(g[1] * g[1])).first()
    size = rows.agg(F.sum("n").alias("students"), F.count_distinct("ID_TURMA").alias("classes")).first()
    out = []
    for term, coefficient, (p, q) in zip(("hours", "enrolments"), beta, inverse, strict=True):
        error = math.sqrt(max(0.0, p * p * b11 + 2 * p * q * b12 + q * q * b22))
        out.append((term, coefficient, error, coefficient / error if error else None, size.students, size.classes))
    return spark.createDataFrame(out, "term string, coefficient double, std_error double, t_value double, students long, classes long")


# Reference SQL (DuckDB) stating what the jobs return, used by the tests.

WEIGHTED_PROFICIENCY_SQL = """
WITH pupils AS (SELECT DISTINCT * FROM student_assessment WHERE ID_SERIE IS NOT NULL AND PESO_ALUNO > 0 AND isfinite(PESO_ALUNO)),
scores AS (
  SELECT ID_UF, ID_PROVA_BRASIL AS ano, ID_SERIE, ID_ESCOLA, PESO_ALUNO AS w, 'LP' AS area, PROFICIENCIA_LP AS x FROM pupils
  UNION ALL SELECT ID_UF, ID_PROVA_BRASIL, ID_SERIE, ID_ESCOLA, PESO_ALUNO, 'MT', PROFICIENCIA_MT FROM pupils
),
usable AS (SELECT *, sum(w * x) OVER g / sum(w) OVER g AS mean FROM scores WHERE isfinite(x) WINDOW g AS (PARTITION BY ID_UF, ano, ID_SERIE, area)),
schools AS (SELECT ID_UF, ano, ID_SERIE, area, ID_ESCOLA, mean, count(*) AS n, sum(w) AS w, sum(w * (x - mean)) AS off FROM usable GROUP BY ALL)
SELECT ID_UF, ano, ID_SERIE, area, CAST(sum(n) AS BIGINT) AS students, count(*) AS schools, any_value(mean) AS mean,
       CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(off * off)) / sum(w) END AS std_error
FROM schools GROUP BY ALL"""

YOUTH_RACE_GAP_SQL = f"""
WITH young AS (
  SELECT SG_UF_RESIDENCIA, NU_ANO, CO_MUNICIPIO_RESIDENCIA AS city, TP_COR_RACA = 1 AS is_white, ({" + ".join(presets.SCORE_COLUMNS)}) / 5 AS score
  FROM (SELECT DISTINCT * FROM exam_candidates)
  WHERE NU_IDADE BETWEEN 15 AND 29 AND TP_COR_RACA IN (1, 2, 3) AND {" AND ".join(f"{s} IS NOT NULL AND NOT isnan({s})" for s in presets.SCORE_COLUMNS)}
),
cities AS (
  SELECT SG_UF_RESIDENCIA, NU_ANO, city, count(*) FILTER (NOT is_white) AS n, avg(score) FILTER (is_white) - avg(score) FILTER (NOT is_white) AS gap
  FROM young GROUP BY ALL
),
within AS (SELECT SG_UF_RESIDENCIA, NU_ANO, sum(n * gap) / sum(n) FILTER (gap IS NOT NULL) AS gap_within FROM cities GROUP BY ALL)
SELECT SG_UF_RESIDENCIA, NU_ANO, count(*) FILTER (is_white) AS white, count(*) FILTER (NOT is_white) AS black_brown,
       avg(score) FILTER (is_white) AS mean_white, avg(score) FILTER (NOT is_white) AS mean_black_brown,
       mean_white - mean_black_brown AS gap, any_value(gap_within) AS gap_within
FROM young JOIN within USING (SG_UF_RESIDENCIA, NU_ANO) GROUP BY ALL HAVING white > 0 AND black_brown > 0"""

VARIANCE_BY_LEVEL_SQL = """
WITH pupils AS (
  SELECT ID_PROVA_BRASIL AS ano, ID_SERIE, PROFICIENCIA_MT AS x, ID_ALUNO,
         row(ID_UF) AS l1, row(ID_UF, ID_MUNICIPIO) AS l2, row(ID_UF, ID_MUNICIPIO, ID_ESCOLA) AS l3, row(ID_UF, ID_MUNICIPIO, ID_ESCOLA, ID_TURMA) AS l4
  FROM (SELECT DISTINCT * FROM student_assessment) WHERE isfinite(PROFICIENCIA_MT) AND ID_SERIE IS NOT NULL
),
means AS (
  SELECT *, avg(x) OVER (PARTITION BY ano, ID_SERIE) AS m0, avg(x) OVER (PARTITION BY ano, ID_SERIE, l1) AS m1, avg(x) OVER (PARTITION BY ano, ID_SERIE, l2) AS m2,
         avg(x) OVER (PARTITION BY ano, ID_SERIE, l3) AS m3, avg(x) OVER (PARTITION BY ano, ID_SERIE, l4) AS m4
  FROM pupils
),
sums AS (
  SELECT ano, ID_SERIE, [1, count(DISTINCT l1), count(DISTINCT l2), count(DISTINCT l3), count(DISTINCT l4), count(*)] AS g,
         [sum((m1 - m0) ** 2), sum((m2 - m1) ** 2), sum((m3 - m2) ** 2), sum((m4 - m3) ** 2), sum((x - m4) ** 2)] AS s
  FROM means GROUP BY ALL
),
parts AS (
  SELECT ano, ID_SERIE, ['state', 'municipality', 'school', 'class', 'student'][i] AS level, g[i + 1] AS groups, g[i + 1] - g[i] AS df,
         round(s[i], 6) AS sum_squares, list_sum(list_transform(s, lambda v: round(v, 6))) AS total
  FROM sums, range(1, 6) r(i)
)
SELECT ano, ID_SERIE, level, groups, df, sum_squares, CASE WHEN df > 0 THEN sum_squares / df END AS mean_square,
       CASE WHEN total > 0 THEN 100 * sum_squares / total END AS share
FROM parts"""
