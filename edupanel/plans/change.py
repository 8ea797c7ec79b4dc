"""How schools and their facilities change between deliveries and years."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import is_finite, percent
from edupanel.operators.dedup import current_census_rows
from edupanel.plans.facilities import CURRENT_CENSUS_CTE, current_census
from edupanel.plans.linkage import students
from edupanel.sources.tables import SCHOOL_CENSUS, read_table

# Flags that say what a school lacks: 0 is the better value.
LACK_FLAGS = tuple(f for f in presets.CENSUS_FLAGS if f.endswith("_INEXISTENTE"))


def flag_mask(flags: Sequence[str], value: int = 1) -> Column:
    """The flags that hold ``value`` as one whole number, the first flag as bit 0."""
    return reduce(Column.bitwiseOR, [F.when(F.col(f) == value, 1 << i).otherwise(0) for i, f in enumerate(flags)])


def _bit(mask: str | Column, i: int) -> Column:
    return F.getbit(mask, F.lit(i)).cast("int")


def indicator_change_decomposition(spark: SparkSession, data_dir: str, flags: Sequence[str] = presets.CENSUS_FLAGS) -> DataFrame:
    """Each municipality's yearly change in the share of schools with a
    facility, split into the schools that stay, those that are new and those
    that left.  The three parts add up to the change.

    A school-year takes part as "now" in its own year and as "before" in the
    next, with its flags packed into one number, so matching the two years is
    one aggregation per school instead of a join.
    """
    rows = current_census(spark, data_dir).filter(F.col("CO_MUNICIPIO").isNotNull())
    rows = rows.select("CO_MUNICIPIO", "CO_ENTIDADE", F.col("NU_ANO_CENSO").alias("year"), flag_mask(flags).alias("mask"))
    none = F.lit(None).cast("int")
    sides = F.array(
        F.struct(F.col("year").alias("ano"), F.col("mask").alias("now"), none.alias("before")),
        F.struct((F.col("year") + 1).alias("ano"), none.alias("now"), F.col("mask").alias("before")),
    )
    schools = rows.select("CO_MUNICIPIO", "CO_ENTIDADE", F.inline(sides)).groupBy("CO_MUNICIPIO", "CO_ENTIDADE", "ano").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    here, there = F.col("now").isNotNull(), F.col("before").isNotNull()
    counts = [F.count_if(here & there).alias("stay"), F.count_if(here & ~there).alias("new"), F.count_if(~here & there).alias("left")]
    for i in range(len(flags)):
        counts += [
            F.sum(F.when(here & there, _bit("before", i))).alias(f"c0_{i}"),
            F.sum(F.when(here & there, _bit("now", i))).alias(f"c1_{i}"),
            F.sum(F.when(~there, _bit("now", i))).alias(f"n_{i}"),
            F.sum(F.when(~here, _bit("before", i))).alias(f"l_{i}"),
        ]
    wide = schools.groupBy("CO_MUNICIPIO", "ano").agg(*counts).filter("stay + new > 0 AND stay + left > 0")
    entries = [
        F.struct(F.lit(f).alias("indicador"), *[F.coalesce(f"{k}_{i}", F.lit(0)).alias(k) for k in ("c0", "c1", "n", "l")])
        for i, f in enumerate(flags)
    ]
    parts = wide.select("CO_MUNICIPIO", "ano", "stay", "new", "left", F.inline(F.array(*entries)))

    def share(having: Column | str, schools: Column | str) -> Column:
        return F.try_divide(F.lit(100.0) * having, F.col(schools) if isinstance(schools, str) else schools)

    before = share(F.col("c0") + F.col("l"), F.col("stay") + F.col("left"))
    now = share(F.col("c1") + F.col("n"), F.col("stay") + F.col("new"))
    stayed0, stayed1 = share(F.col("c0"), "stay"), share(F.col("c1"), "stay")
    new_part = F.col("new") / (F.col("stay") + F.col("new")) * (share(F.col("n"), "new") - stayed1)
    left_part = F.col("left") / (F.col("stay") + F.col("left")) * (stayed0 - share(F.col("l"), "left"))
    kept = F.col("stay") > 0
    return parts.select(
        "CO_MUNICIPIO",
        "indicador",
        "ano",
        F.round(before, 8).alias("share_before"),
        F.round(now, 8).alias("share_now"),
        F.round(now - before, 8).alias("change"),
        F.round(stayed1 - stayed0, 8).alias("continuing"),
        F.when(kept, F.when(F.col("new") > 0, F.round(new_part, 8)).otherwise(0.0)).alias("entering"),
        F.when(kept, F.when(F.col("left") > 0, F.round(left_part, 8)).otherwise(0.0)).alias("leaving"),
    )


def facility_gain_effect(
    spark: SparkSession,
    data_dir: str,
    first: int = 2015,
    last: int = 2017,
    flags: Sequence[str] = presets.CENSUS_FLAGS,
) -> DataFrame:
    """Difference in differences: how maths proficiency changed between two
    editions at schools that gained a facility, against schools that still
    lack it.  Each school counts once per grade, by its mean."""
    pupils = students(spark, data_dir).filter(
        is_finite("PROFICIENCIA_MT") & F.col("ID_SERIE").isNotNull() & F.col("ID_PROVA_BRASIL").isin(first, last)
    )
    means = [F.avg(F.when(F.col("ID_PROVA_BRASIL") == y, F.col("PROFICIENCIA_MT"))) for y in (first, last)]
    changes = pupils.groupBy("ID_ESCOLA", "ID_SERIE").agg((means[1] - means[0]).alias("change")).filter("change IS NOT NULL")

    census = read_table(spark, data_dir, SCHOOL_CENSUS).select("CO_ENTIDADE", "NU_ANO_CENSO", "loaded_at", *flags)
    rows = current_census_rows(census.filter(F.col("NU_ANO_CENSO").isin(first, last)))
    at_first, at_last = F.col("NU_ANO_CENSO") == first, F.col("NU_ANO_CENSO") == last
    status = rows.groupBy(F.col("CO_ENTIDADE").alias("ID_ESCOLA")).agg(
        F.max(F.when(at_first, flag_mask(flags, 0))).alias("lacked"),
        F.max(F.when(at_last, flag_mask(flags, 1))).alias("has"),
        F.max(F.when(at_last, flag_mask(flags, 0))).alias("lacks"),
    )
    both = changes.join(status, "ID_ESCOLA").select(
        "ID_SERIE", "change", F.col("lacked").bitwiseAND(F.col("has")).alias("gained"), F.col("lacked").bitwiseAND(F.col("lacks")).alias("without")
    )
    sides = ("gained", "without")
    aggs = []
    for i in range(len(flags)):
        for side in sides:
            value = F.when(_bit(side, i) == 1, F.col("change"))
            aggs += [F.count(value).alias(f"{side}_n{i}"), F.avg(value).alias(f"{side}_m{i}"), F.var_samp(value).alias(f"{side}_v{i}")]
    wide = both.groupBy("ID_SERIE").agg(*aggs)
    entries = [
        F.struct(F.lit(f).alias("facility"), *[F.col(f"{side}_{k}{i}").alias(f"{side}_{k}") for side in sides for k in "nmv"])
        for i, f in enumerate(flags)
    ]
    long = wide.select("ID_SERIE", F.inline(F.array(*entries))).filter("gained_n > 0 AND without_n > 0")
    spread = F.sqrt(F.col("gained_v") / F.col("gained_n") + F.col("without_v") / F.col("without_n"))
    return long.select(
        "facility",
        "ID_SERIE",
        F.col("gained_n").alias("gained_schools"),
        F.col("without_n").alias("without_schools"),
        F.col("gained_m").alias("gained_change"),
        F.col("without_m").alias("without_change"),
        (F.col("gained_m") - F.col("without_m")).alias("effect"),
        F.when((F.col("gained_n") > 1) & (F.col("without_n") > 1), spread).alias("std_error"),
    )


def years_until_facility(spark: SparkSession, data_dir: str, flags: Sequence[str] = presets.REPORT_FLAGS) -> DataFrame:
    """Survival curve per facility: the share of schools still without it so
    many years after they were first seen lacking it (Kaplan-Meier, Greenwood
    standard error).  Schools that never gain it count up to their last
    reported year.

    A school's years shrink to three of them per facility (first reported,
    first with it, last reported) in one aggregation.
    """
    rows = current_census(spark, data_dir, ("CO_ENTIDADE", "NU_ANO_CENSO", "loaded_at", *flags))
    year, aggs = F.col("NU_ANO_CENSO"), []
    for i, f in enumerate(flags):
        reported, has = F.when(F.col(f).isNotNull(), year), F.when(F.col(f) == (0 if f in LACK_FLAGS else 1), year)
        aggs += [F.min(reported).alias(f"first_{i}"), F.min(has).alias(f"has_{i}"), F.max(reported).alias(f"last_{i}")]
    entries = [
        F.struct(F.lit(f).alias("facility"), *[F.col(f"{k}_{i}").alias(k) for k in ("first", "has", "last")])
        for i, f in enumerate(flags)
    ]
    followed = rows.groupBy("CO_ENTIDADE").agg(*aggs).select(F.inline(F.array(*entries))).filter("has IS NULL OR has > first")
    times = followed.select("facility", (F.coalesce("has", "last") - F.col("first")).alias("time"), F.col("has").isNotNull().alias("gain"))
    ends = times.filter("time > 0").groupBy("facility", "time").agg(F.count(F.lit(1)).alias("schools"), F.count_if("gain").alias("gains"))

    # From here on one row per facility and number of years.
    years = ends.groupBy("facility").agg(F.explode(F.sequence(F.lit(1), F.max("time"))).alias("years"))
    at = years.join(ends.withColumnRenamed("time", "years"), ["facility", "years"], "left").na.fill(0, ["schools", "gains"])
    to_end = Window.partitionBy("facility").orderBy("years").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("facility").orderBy("years").rowsBetween(Window.unboundedPreceding, 0)
    risk = at.select("facility", "years", F.sum("schools").over(to_end).alias("at_risk"), F.col("gains").alias("gained"))
    still = F.product(1 - F.col("gained") / F.col("at_risk")).over(so_far)
    terms = F.try_divide(F.col("gained"), F.col("at_risk") * (F.col("at_risk") - F.col("gained")))
    curve = risk.withColumn("still_without", still).withColumn("_terms", F.sum(terms).over(so_far))
    error = F.when(F.col("still_without") > 0, F.col("still_without") * F.sqrt("_terms"))
    return curve.select("facility", "years", "at_risk", "gained", "still_without", error.alias("std_error"))


def month_of(time: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def facility_panel_revisions(spark: SparkSession, data_dir: str, flags: Sequence[str] = presets.REPORT_FLAGS) -> DataFrame:
    """Every month in which a municipality's published facility figures
    changed because later or rectified census files had come in.

    A school-year whose version changes moves its old values out of its old
    municipality and its new ones into the new; the panel of a month is the
    running sum of these moves, so no month is computed from scratch.
    """
    columns = ("CO_ENTIDADE", "NU_ANO_CENSO", "CO_MUNICIPIO", "loaded_at", *flags)
    census = read_table(spark, data_dir, SCHOOL_CENSUS).select(*columns).withColumn("mes", month_of("loaded_at"))
    state = F.struct("CO_MUNICIPIO", flag_mask(flags).alias("mask"))
    versions = census.groupBy("CO_ENTIDADE", "NU_ANO_CENSO", "mes").agg(F.max_by(state, "loaded_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("CO_ENTIDADE", "NU_ANO_CENSO").orderBy("mes"))
    moves = versions.withColumn("before", before).filter(~F.col("now").eqNullSafe(F.col("before")))
    both = F.array(F.struct("now.*", F.lit(1).alias("sign")), F.struct("before.*", F.lit(-1).alias("sign")))
    moved = moves.select(F.col("NU_ANO_CENSO").alias("ano"), "mes", F.inline(both)).filter(F.col("CO_MUNICIPIO").isNotNull())
    counts = [F.sum(F.col("sign") * _bit("mask", i)).alias(f"d{i}") for i in range(len(flags))]
    monthly = moved.groupBy("CO_MUNICIPIO", "ano", "mes").agg(F.sum("sign").alias("d"), *counts)

    entries = [F.struct(F.lit(f).alias("indicador"), F.col(f"c{i}").alias("contagem"), F.col(f"d{i}").alias("_moved")) for i, f in enumerate(flags)]
    months = Window.partitionBy("CO_MUNICIPIO", "ano").orderBy("mes")
    running = monthly.select(
        "*", F.sum("d").over(months).alias("total"), F.row_number().over(months).alias("_nth"),
        *[F.sum(f"d{i}").over(months).alias(f"c{i}") for i in range(len(flags))],
    ).filter("_nth > 1")
    figures = running.select("CO_MUNICIPIO", "ano", "mes", "total", "d", F.inline(F.array(*entries))).filter("d != 0 OR _moved != 0")
    old_count, old_total = F.col("contagem") - F.col("_moved"), F.col("total") - F.col("d")
    return figures.select(
        "CO_MUNICIPIO", "indicador", "ano", "mes",
        old_count.alias("contagem_anterior"), old_total.alias("total_anterior"), percent(old_count, old_total).alias("proporcao_anterior"),
        "contagem", "total", percent("contagem", "total").alias("proporcao"),
    )


# Reference SQL (DuckDB) stating what the jobs return, used by the tests.


def _unpivoted(flags: Sequence[str], name: str, value: str) -> str:
    return f"SELECT * FROM source UNPIVOT INCLUDE NULLS ({value} FOR {name} IN ({', '.join(flags)}))"


SHARE_CHANGE_PARTS_SQL = f"""
WITH {CURRENT_CENSUS_CTE},
source AS (SELECT CO_MUNICIPIO, CO_ENTIDADE, NU_ANO_CENSO, {", ".join(presets.CENSUS_FLAGS)} FROM current_census WHERE CO_MUNICIPIO IS NOT NULL),
long AS (SELECT CO_MUNICIPIO, CO_ENTIDADE, NU_ANO_CENSO, indicador, 100.0 * coalesce(v, 0) AS v FROM ({_unpivoted(presets.CENSUS_FLAGS, "indicador", "v")})),
paired AS (
  SELECT coalesce(a.CO_MUNICIPIO, b.CO_MUNICIPIO) AS CO_MUNICIPIO, coalesce(a.indicador, b.indicador) AS indicador,
         coalesce(a.NU_ANO_CENSO, b.NU_ANO_CENSO + 1) AS ano, a.v AS now, b.v AS before
  FROM long a FULL JOIN long b
    ON a.CO_MUNICIPIO = b.CO_MUNICIPIO AND a.CO_ENTIDADE = b.CO_ENTIDADE AND a.indicador = b.indicador AND a.NU_ANO_CENSO = b.NU_ANO_CENSO + 1
),
shares AS (
  SELECT CO_MUNICIPIO, indicador, ano, avg(before) AS share_before, avg(now) AS share_now,
         avg(before) FILTER (now IS NOT NULL) AS c0, avg(now) FILTER (before IS NOT NULL) AS c1,
         avg(now) FILTER (before IS NULL) AS n, avg(before) FILTER (now IS NULL) AS l,
         count(*) FILTER (before IS NULL) / count(now) AS n_part, count(*) FILTER (now IS NULL) / count(before) AS l_part
  FROM paired GROUP BY ALL HAVING count(now) > 0 AND count(before) > 0
)
SELECT CO_MUNICIPIO, indicador, CAST(ano AS INT) AS ano, round(share_before, 8) AS share_before, round(share_now, 8) AS share_now,
       round(share_now - share_before, 8) AS change, round(c1 - c0, 8) AS continuing,
       CASE WHEN c0 IS NOT NULL THEN round(coalesce(n_part * (n - c1), 0), 8) END AS entering,
       CASE WHEN c0 IS NOT NULL THEN round(coalesce(l_part * (c0 - l), 0), 8) END AS leaving
FROM shares"""

FACILITY_GAIN_EFFECT_SQL = f"""
WITH {CURRENT_CENSUS_CTE},
means AS (
  SELECT ID_ESCOLA, ID_SERIE, ID_PROVA_BRASIL AS ano, avg(PROFICIENCIA_MT) AS m FROM (SELECT DISTINCT * FROM student_assessment)
  WHERE isfinite(PROFICIENCIA_MT) AND ID_SERIE IS NOT NULL GROUP BY ALL
),
changes AS (SELECT a.ID_ESCOLA, a.ID_SERIE, b.m - a.m AS change FROM means a JOIN means b USING (ID_ESCOLA, ID_SERIE) WHERE a.ano = 2015 AND b.ano = 2017),
source AS (SELECT CO_ENTIDADE, NU_ANO_CENSO, {", ".join(presets.CENSUS_FLAGS)} FROM current_census),
long AS ({_unpivoted(presets.CENSUS_FLAGS, "facility", "v")}),
status AS (
  SELECT a.CO_ENTIDADE AS ID_ESCOLA, facility, b.v AS gained FROM long a JOIN long b USING (CO_ENTIDADE, facility)
  WHERE a.NU_ANO_CENSO = 2015 AND b.NU_ANO_CENSO = 2017 AND a.v = 0 AND b.v IN (0, 1)
),
sides AS (
  SELECT facility, ID_SERIE, gained, count(*) AS n, avg(change) AS m, CASE WHEN count(*) > 1 THEN var_samp(change) END AS v
  FROM changes JOIN status USING (ID_ESCOLA) GROUP BY ALL
)
SELECT g.facility, g.ID_SERIE, g.n AS gained_schools, w.n AS without_schools, g.m AS gained_change, w.m AS without_change,
       g.m - w.m AS effect, sqrt(g.v / g.n + w.v / w.n) AS std_error
FROM sides g JOIN sides w ON g.facility = w.facility AND g.ID_SERIE = w.ID_SERIE AND g.gained = 1 AND w.gained = 0"""

YEARS_WITHOUT_FACILITY_SQL = f"""
WITH {CURRENT_CENSUS_CTE},
source AS (SELECT CO_ENTIDADE, NU_ANO_CENSO, {", ".join(presets.REPORT_FLAGS)} FROM current_census),
long AS (
  SELECT CO_ENTIDADE, facility, NU_ANO_CENSO AS ano, CASE WHEN facility LIKE '%_INEXISTENTE' THEN 1 - v ELSE v END AS has
  FROM (UNPIVOT source ON {", ".join(presets.REPORT_FLAGS)} INTO NAME facility VALUE v)
),
schools AS (
  SELECT facility, min(ano) AS first, max(ano) AS last, min(ano) FILTER (has = 1) AS gain FROM long GROUP BY CO_ENTIDADE, facility
),
times AS (SELECT facility, coalesce(gain, last) - first AS time, gain FROM schools WHERE gain IS NULL OR gain > first),
risk AS (
  SELECT y.facility, years, count(*) FILTER (time >= years) AS at_risk, count(gain) FILTER (time = years) AS gained
  FROM (SELECT facility, unnest(range(1, max(time) + 1)) AS years FROM times GROUP BY facility) y JOIN times t ON y.facility = t.facility
  GROUP BY ALL
),
curve AS (
  SELECT *, product(1 - gained / at_risk) OVER so_far AS still_without,
         sum(CASE WHEN gained < at_risk THEN gained / (at_risk * (at_risk - gained)) END) OVER so_far AS terms
  FROM risk WINDOW so_far AS (PARTITION BY facility ORDER BY years)
)
SELECT facility, CAST(years AS INT) AS years, at_risk, gained, still_without,
       CASE WHEN still_without > 0 THEN still_without * sqrt(terms) END AS std_error
FROM curve"""

PANEL_REVISIONS_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at) AS mes FROM school_census),
known AS (
  SELECT mes, s.* FROM months m JOIN school_census s ON s.loaded_at < m.mes + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY mes, CO_ENTIDADE, NU_ANO_CENSO ORDER BY loaded_at DESC) = 1
),
source AS (SELECT mes, CO_MUNICIPIO, NU_ANO_CENSO, {", ".join(presets.REPORT_FLAGS)} FROM known WHERE CO_MUNICIPIO IS NOT NULL),
panel AS (
  SELECT CO_MUNICIPIO, indicador, NU_ANO_CENSO AS ano, mes, coalesce(sum(v), 0) AS contagem, count(*) AS total
  FROM ({_unpivoted(presets.REPORT_FLAGS, "indicador", "v")}) GROUP BY ALL
),
every_month AS (
  SELECT k.*, m.mes, coalesce(contagem, 0) AS contagem, coalesce(total, 0) AS total
  FROM (SELECT CO_MUNICIPIO, indicador, ano, min(mes) AS first FROM panel GROUP BY ALL) k
  JOIN months m ON m.mes >= k.first LEFT JOIN panel p USING (CO_MUNICIPIO, indicador, ano, mes)
),
steps AS (
  SELECT *, lag(contagem) OVER w AS contagem_anterior, lag(total) OVER w AS total_anterior
  FROM every_month WINDOW w AS (PARTITION BY CO_MUNICIPIO, indicador, ano ORDER BY mes)
)
SELECT CO_MUNICIPIO, indicador, ano, CAST(mes AS DATE) AS mes, CAST(contagem_anterior AS BIGINT) AS contagem_anterior, total_anterior,
       CASE WHEN total_anterior > 0 THEN round_even(100.0 * contagem_anterior / total_anterior, 2) END AS proporcao_anterior,
       CAST(contagem AS BIGINT) AS contagem, total, CASE WHEN total > 0 THEN round_even(100.0 * contagem / total, 2) END AS proporcao
FROM steps WHERE total_anterior IS NOT NULL AND (contagem != contagem_anterior OR total != total_anterior)"""
