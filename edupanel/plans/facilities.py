"""School facility reports built from the school census.

Every report starts from the *current* census rows: one row per school and
year, the latest delivered version.  Facility shares are one wide
aggregation per report, so the census is scanned once and shuffled once
however many indicators are reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import percent, short_decimal_text
from edupanel.operators.dedup import current_census_rows, current_census_rows_where
from edupanel.operators.indicators import (
    INDEX_COLUMN,
    index_distribution,
    indicator_panel,
    indicator_panel_levels,
    with_facility_indicators,
)
from edupanel.session import run_dir
from edupanel.sources import sinks
from edupanel.sources.tables import MUNICIPALITIES, SCHOOL_CENSUS, read_table

_CENSUS_FACILITY_COLUMNS = ("CO_ENTIDADE", "NU_ANO_CENSO", "CO_UF", "CO_MUNICIPIO", "loaded_at") + presets.CENSUS_FLAGS


def current_census(spark: SparkSession, data_dir: str, columns: Sequence[str] = _CENSUS_FACILITY_COLUMNS) -> DataFrame:
    """Current census rows restricted to ``columns`` (pruned at the scan)."""
    census = read_table(spark, data_dir, SCHOOL_CENSUS).select(*columns)
    return current_census_rows(census)


def city_facilities(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """Current census rows of one municipality with the facility index and derived flags."""
    census = read_table(spark, data_dir, SCHOOL_CENSUS).select(*_CENSUS_FACILITY_COLUMNS)
    city = current_census_rows_where(census, F.col("CO_MUNICIPIO") == municipality)
    return with_facility_indicators(city)


def facility_indicator_report(
    spark: SparkSession,
    data_dir: str,
    municipality: int = presets.CITY_CODE,
    out_dir: str | None = None,
) -> DataFrame:
    """Per year, count and share of one city's schools with each of the 15
    report facilities, any index facility, and exactly five of them.

    Writes one table per indicator (``indicador=<name>/``) and returns the
    written panel in order of indicator and year.
    """
    panel = indicator_panel(city_facilities(spark, data_dir, municipality), presets.REPORT_INDICATORS, "NU_ANO_CENSO")
    out = out_dir or run_dir(spark, "facility_indicator_report")
    return sinks.write_csv_per_key(panel, out, "indicador").orderBy("indicador", "ano")


def indicator_by_year(
    spark: SparkSession,
    data_dir: str,
    flag: str = "IN_INTERNET",
    municipality: int = presets.CITY_CODE,
) -> DataFrame:
    """One flag's count, row total and percent per census year, over the rows
    as delivered (repeats and rectified versions all count)."""
    rows = read_table(spark, data_dir, SCHOOL_CENSUS).filter(F.col("CO_MUNICIPIO") == municipality)
    yearly = rows.groupBy("NU_ANO_CENSO").agg(
        F.coalesce(F.sum(F.col(flag)), F.lit(0)).cast("long").alias("contagem"),
        F.count(F.lit(1)).alias("total"),
    )
    return yearly.select(
        F.col("NU_ANO_CENSO").alias("ano"), "contagem", "total", percent("contagem", "total").alias("proporcao")
    )


def all_facilities_share(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """Per year and k = 0..8, the city's schools with exactly k index
    facilities (k = 8 is every facility) and their share of the year."""
    return index_distribution(city_facilities(spark, data_dir, municipality), "NU_ANO_CENSO")


def indicator_panel_by_municipality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The yearly facility panel of every municipality, written partitioned by indicator."""
    rows = with_facility_indicators(current_census(spark, data_dir).filter(F.col("CO_MUNICIPIO").isNotNull()))
    panel = indicator_panel(rows, presets.REPORT_INDICATORS, "NU_ANO_CENSO", group_cols=["CO_MUNICIPIO"])
    out = out_dir or run_dir(spark, "indicator_panel_by_municipality")
    return sinks.write_parquet(panel, out, partition_by=["indicador"])


def state_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state code with its abbreviation."""
    return read_table(spark, data_dir, MUNICIPALITIES).groupBy("CO_UF").agg(F.min("SG_UF").alias("SG_UF"))


def indicator_panel_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly facility panel per state, with the state's abbreviation."""
    rows = with_facility_indicators(current_census(spark, data_dir))
    panel = indicator_panel(rows, presets.REPORT_INDICATORS, "NU_ANO_CENSO", group_cols=["CO_UF"])
    # The state list is at most one row per state: a bounded dimension.
    states = F.broadcast(state_abbreviations(spark, data_dir))
    joined = panel.join(states, "CO_UF", "left")
    return joined.select("CO_UF", "SG_UF", "indicador", "ano", "contagem", "total", "proporcao")


def indicator_panel_nonnull_total(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """The city panel with each share taken over schools that reported the indicator."""
    return indicator_panel(
        city_facilities(spark, data_dir, municipality),
        presets.REPORT_INDICATORS,
        "NU_ANO_CENSO",
        denominator="nonnull",
    )


def indicator_change_by_municipality(
    spark: SparkSession,
    data_dir: str,
    flag: str = "IN_INTERNET",
    first_year: int = 2015,
    last_year: int = 2018,
) -> DataFrame:
    """Change in each municipality's share of schools with ``flag`` between
    two census years, largest gains first."""
    rows = current_census(spark, data_dir).filter(
        F.col("NU_ANO_CENSO").isin(first_year, last_year) & F.col("CO_MUNICIPIO").isNotNull()
    )
    y0 = F.col("NU_ANO_CENSO") == first_year
    y1 = F.col("NU_ANO_CENSO") == last_year
    per_city = rows.groupBy("CO_MUNICIPIO").agg(
        F.sum(F.when(y0, F.col(flag))).alias("_s0"),
        F.count_if(y0).alias("_n0"),
        F.sum(F.when(y1, F.col(flag))).alias("_s1"),
        F.count_if(y1).alias("_n1"),
    )
    both = per_city.filter((F.col("_n0") > 0) & (F.col("_n1") > 0))
    shares = both.select(
        "CO_MUNICIPIO",
        percent(F.coalesce("_s0", F.lit(0)), "_n0").alias(f"share_{first_year}"),
        percent(F.coalesce("_s1", F.lit(0)), "_n1").alias(f"share_{last_year}"),
    )
    names = read_table(spark, data_dir, MUNICIPALITIES).select("CO_MUNICIPIO", "NO_MUNICIPIO")
    out = shares.join(names, "CO_MUNICIPIO", "left").withColumn(
        "change", F.rint((F.col(f"share_{last_year}") - F.col(f"share_{first_year}")) * 100.0) / 100.0
    )
    return out.select(
        "CO_MUNICIPIO", "NO_MUNICIPIO", f"share_{first_year}", f"share_{last_year}", "change"
    ).orderBy(F.desc("change"), "CO_MUNICIPIO")


def indicator_trend_series(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """Chart-ready points per series and year for the 8 index flags and the
    two derived indicators: y is the percent, label its shortest text."""
    series = presets.INDEX_FLAGS + (presets.ANY_FACILITY, presets.EXACT_FACILITIES)
    panel = indicator_panel(city_facilities(spark, data_dir, municipality), series, "NU_ANO_CENSO")
    lo, hi = presets.INDICATOR_AXIS
    return panel.select(
        F.col("indicador").alias("series"),
        F.col("ano").alias("x"),
        F.col("proporcao").alias("y"),
        short_decimal_text("proporcao").alias("label"),
        F.lit(lo).alias("y_min"),
        F.lit(hi).alias("y_max"),
    )


def facility_index_distribution_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools per municipality, year and facility-index value present."""
    rows = current_census(spark, data_dir).filter(F.col("CO_MUNICIPIO").isNotNull())
    rows = with_facility_indicators(rows)
    return rows.groupBy("CO_MUNICIPIO", F.col("NU_ANO_CENSO").alias("ano"), INDEX_COLUMN).agg(
        F.count(F.lit(1)).alias("schools")
    )


def census_missingness_by_year(spark: SparkSession, data_dir: str, flags: Sequence[str] = presets.CENSUS_FLAGS) -> DataFrame:
    """Per census year and facility flag, the current rows that leave it unreported."""
    rows = current_census(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(f).isNull()).alias(f"_m{i}") for i, f in enumerate(flags)]
    wide = rows.groupBy("NU_ANO_CENSO").agg(*aggs)
    entries = [F.struct(F.lit(f).alias("column_name"), F.col(f"_m{i}").alias("n_missing")) for i, f in enumerate(flags)]
    long = wide.select(F.col("NU_ANO_CENSO").alias("ano"), "n_rows", F.inline(F.array(*entries)))
    return long.select("ano", "column_name", "n_missing", "n_rows", (F.col("n_missing") / F.col("n_rows")).alias("share"))


def facility_panel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly facility panel for the country, every state and every
    municipality in one table (``level`` tells which), from one
    grouping-sets pass over the current census rows."""
    rows = with_facility_indicators(current_census(spark, data_dir))
    levels = [("country", []), ("state", ["CO_UF"]), ("municipality", ["CO_UF", "CO_MUNICIPIO"])]
    return indicator_panel_levels(rows, presets.REPORT_INDICATORS, "NU_ANO_CENSO", levels)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression flags as doubles and the year and administration codes as text."""
    census = read_table(spark, data_dir, SCHOOL_CENSUS)
    return census.select(
        "CO_ENTIDADE",
        F.col("NU_ANO_CENSO").cast("string").alias("ano"),
        *[F.col(f).cast("double").alias(f) for f in presets.REGRESSION_FEATURES],
        F.col("TP_DEPENDENCIA").cast("string").alias("TP_DEPENDENCIA"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return, used by the tests.

CURRENT_CENSUS_CTE = """
current_census AS (
  SELECT * FROM school_census
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY loaded_at DESC) = 1
),
facilities AS (
  SELECT *, cont_infra, CAST(cont_infra <> 0 AS INT) AS MINIMO1_INFRA, CAST(cont_infra = 5 AS INT) AS TODOS_INFRA
  FROM (SELECT *, CAST(coalesce(IN_ALIMENTACAO, 0) + coalesce(IN_AREA_VERDE, 0) + coalesce(IN_BIBLIOTECA_SALA_LEITURA, 0)
          + coalesce(IN_COMPUTADOR, 0) + coalesce(IN_INTERNET, 0) + coalesce(IN_LABORATORIO_CIENCIAS, 0)
          + coalesce(IN_LABORATORIO_INFORMATICA, 0) + coalesce(IN_QUADRA_ESPORTES, 0) AS INT) AS cont_infra
        FROM current_census)
)"""


FACILITY_SHARE_BY_YEAR_SQL = (
    "WITH" + CURRENT_CENSUS_CTE + ",\ncity AS (SELECT * FROM facilities WHERE CO_MUNICIPIO = 2611606),"
    + """
wide AS (
  SELECT NU_ANO_CENSO, count(*) AS total, """
    + ", ".join(f"CAST(coalesce(sum({i}), 0) AS BIGINT) AS {i}" for i in presets.REPORT_INDICATORS)
    + """
  FROM city GROUP BY NU_ANO_CENSO
)
SELECT indicador, CAST(NU_ANO_CENSO AS INT) AS ano, contagem, CAST(total AS BIGINT) AS total,
       round_even(100.0 * contagem / total, 2) AS proporcao
FROM (UNPIVOT wide ON """
    + ", ".join(presets.REPORT_INDICATORS)
    + " INTO NAME indicador VALUE contagem)"
)

INTERNET_SHARE_BY_YEAR_SQL = """
SELECT CAST(NU_ANO_CENSO AS INT) AS ano, CAST(coalesce(sum(IN_INTERNET), 0) AS BIGINT) AS contagem,
       count(*) AS total, round_even(100.0 * coalesce(sum(IN_INTERNET), 0) / count(*), 2) AS proporcao
FROM school_census WHERE CO_MUNICIPIO = 2611606 GROUP BY NU_ANO_CENSO
"""

FACILITY_COUNT_SHARE_SQL = (
    "WITH" + CURRENT_CENSUS_CTE + """,
city AS (SELECT * FROM facilities WHERE CO_MUNICIPIO = 2611606),
years AS (SELECT NU_ANO_CENSO, count(*) AS total FROM city GROUP BY 1),
ks AS (SELECT range AS k FROM range(0, 9))
SELECT CAST(y.NU_ANO_CENSO AS INT) AS ano, CAST(ks.k AS INT) AS k,
       CAST((SELECT count(*) FROM city c WHERE c.NU_ANO_CENSO = y.NU_ANO_CENSO AND c.cont_infra = ks.k) AS BIGINT) AS schools,
       CAST(y.total AS BIGINT) AS total,
       round_even(100.0 * (SELECT count(*) FROM city c WHERE c.NU_ANO_CENSO = y.NU_ANO_CENSO AND c.cont_infra = ks.k) / y.total, 2) AS proporcao
FROM years y, ks
"""
)

FACILITY_INDEX_COUNTS_BY_MUNICIPALITY_SQL = (
    "WITH" + CURRENT_CENSUS_CTE + """
SELECT CO_MUNICIPIO, CAST(NU_ANO_CENSO AS INT) AS ano, cont_infra, count(*) AS schools
FROM facilities WHERE CO_MUNICIPIO IS NOT NULL GROUP BY ALL
"""
)

FLAG_MISSINGNESS_BY_YEAR_SQL = (
    "WITH" + CURRENT_CENSUS_CTE + """,
long AS (
  SELECT NU_ANO_CENSO, column_name, v FROM (
    SELECT NU_ANO_CENSO, """
    + ", ".join(f"CAST({f} IS NULL AS INT) AS {f}" for f in presets.CENSUS_FLAGS)
    + """ FROM current_census)
  UNPIVOT (v FOR column_name IN ("""
    + ", ".join(presets.CENSUS_FLAGS)
    + """))
)
SELECT CAST(NU_ANO_CENSO AS INT) AS ano, column_name, CAST(sum(v) AS BIGINT) AS n_missing, count(*) AS n_rows,
       sum(v) / count(*) AS share
FROM long GROUP BY ALL
"""
)

INTERNET_SHARE_CHANGE_SQL = (
    "WITH" + CURRENT_CENSUS_CTE + """,
per AS (
  SELECT CO_MUNICIPIO,
    round_even(100.0 * coalesce(sum(IN_INTERNET) FILTER (WHERE NU_ANO_CENSO = 2015), 0)
               / count(*) FILTER (WHERE NU_ANO_CENSO = 2015), 2) AS share_2015,
    round_even(100.0 * coalesce(sum(IN_INTERNET) FILTER (WHERE NU_ANO_CENSO = 2018), 0)
               / count(*) FILTER (WHERE NU_ANO_CENSO = 2018), 2) AS share_2018
  FROM current_census WHERE CO_MUNICIPIO IS NOT NULL AND NU_ANO_CENSO IN (2015, 2018)
  GROUP BY CO_MUNICIPIO
  HAVING count(*) FILTER (WHERE NU_ANO_CENSO = 2015) > 0 AND count(*) FILTER (WHERE NU_ANO_CENSO = 2018) > 0
)
SELECT p.CO_MUNICIPIO, m.NO_MUNICIPIO, share_2015, share_2018, round_even(share_2018 - share_2015, 2) AS change
FROM per p LEFT JOIN municipalities m USING (CO_MUNICIPIO)
"""
)

REGRESSION_FLAGS_AS_DOUBLES_SQL = """
SELECT CO_ENTIDADE, CAST(NU_ANO_CENSO AS VARCHAR) AS ano, """ + ", ".join(
    f"CAST({f} AS DOUBLE) AS {f}" for f in presets.REGRESSION_FEATURES
) + """, CAST(TP_DEPENDENCIA AS VARCHAR) AS TP_DEPENDENCIA
FROM school_census
"""


def _panel_by(group: str, where: str = "TRUE") -> str:
    wide_cols = ", ".join(f"CAST(coalesce(sum({i}), 0) AS BIGINT) AS {i}" for i in presets.REPORT_INDICATORS)
    return (
        "WITH" + CURRENT_CENSUS_CTE + f""",
wide AS (
  SELECT {group}NU_ANO_CENSO, count(*) AS total, {wide_cols}
  FROM facilities WHERE {where} GROUP BY ALL
)
SELECT {group}indicador, CAST(NU_ANO_CENSO AS INT) AS ano, contagem, CAST(total AS BIGINT) AS total,
       round_even(100.0 * contagem / total, 2) AS proporcao
FROM (UNPIVOT wide ON {", ".join(presets.REPORT_INDICATORS)} INTO NAME indicador VALUE contagem)
"""
    )


FACILITY_SHARE_BY_MUNICIPALITY_SQL = _panel_by("CO_MUNICIPIO, ", "CO_MUNICIPIO IS NOT NULL")

FACILITY_SHARE_BY_STATE_SQL = (
    "SELECT p.CO_UF, s.SG_UF, p.indicador, p.ano, p.contagem, p.total, p.proporcao FROM ("
    + _panel_by("CO_UF, ")
    + ") p LEFT JOIN (SELECT CO_UF, min(SG_UF) AS SG_UF FROM municipalities GROUP BY 1) s USING (CO_UF)"
)

FACILITY_SHARE_OF_REPORTING_SCHOOLS_SQL = (
    "WITH" + CURRENT_CENSUS_CTE + """,
city AS (SELECT * FROM facilities WHERE CO_MUNICIPIO = 2611606),
wide AS (
  SELECT NU_ANO_CENSO, """
    + ", ".join(
        f"{{'c': CAST(coalesce(sum({i}), 0) AS BIGINT), 't': count({i})}} AS {i}" for i in presets.REPORT_INDICATORS
    )
    + """
  FROM city GROUP BY NU_ANO_CENSO
)
SELECT indicador, CAST(NU_ANO_CENSO AS INT) AS ano, s.c AS contagem, CAST(s.t AS BIGINT) AS total,
       CASE WHEN s.t = 0 THEN NULL ELSE round_even(100.0 * s.c / s.t, 2) END AS proporcao
FROM (UNPIVOT wide ON """
    + ", ".join(presets.REPORT_INDICATORS)
    + " INTO NAME indicador VALUE s)"
)

FACILITY_TREND_POINTS_SQL = (
    "WITH" + CURRENT_CENSUS_CTE + """,
city AS (SELECT * FROM facilities WHERE CO_MUNICIPIO = 2611606),
wide AS (
  SELECT NU_ANO_CENSO, count(*) AS total, """
    + ", ".join(
        f"CAST(coalesce(sum({i}), 0) AS BIGINT) AS {i}"
        for i in presets.INDEX_FLAGS + (presets.ANY_FACILITY, presets.EXACT_FACILITIES)
    )
    + """
  FROM city GROUP BY NU_ANO_CENSO
)
SELECT series, CAST(NU_ANO_CENSO AS INT) AS x, round_even(100.0 * s / total, 2) AS y,
       CAST(round_even(100.0 * s / total, 2) AS VARCHAR) AS label, 0.0::DOUBLE AS y_min, 90.0::DOUBLE AS y_max
FROM (UNPIVOT wide ON """
    + ", ".join(presets.INDEX_FLAGS + (presets.ANY_FACILITY, presets.EXACT_FACILITIES))
    + " INTO NAME series VALUE s)"
)

FACILITY_SHARE_ROLLUP_SQL = (
    "WITH" + CURRENT_CENSUS_CTE + """,
wide AS (
  SELECT CASE GROUPING(CO_UF, CO_MUNICIPIO) WHEN 3 THEN 'country' WHEN 1 THEN 'state' ELSE 'municipality' END AS level,
         CO_UF, CO_MUNICIPIO, NU_ANO_CENSO, count(*) AS total, """
    + ", ".join(f"CAST(coalesce(sum({i}), 0) AS BIGINT) AS {i}" for i in presets.REPORT_INDICATORS)
    + """
  FROM facilities
  GROUP BY GROUPING SETS ((NU_ANO_CENSO), (CO_UF, NU_ANO_CENSO), (CO_UF, CO_MUNICIPIO, NU_ANO_CENSO))
  HAVING NOT (GROUPING(CO_UF) = 0 AND CO_UF IS NULL) AND NOT (GROUPING(CO_MUNICIPIO) = 0 AND CO_MUNICIPIO IS NULL)
)
SELECT level, CO_UF, CO_MUNICIPIO, indicador, CAST(NU_ANO_CENSO AS INT) AS ano, contagem, CAST(total AS BIGINT) AS total,
       round_even(100.0 * contagem / total, 2) AS proporcao
FROM (UNPIVOT wide ON """
    + ", ".join(presets.REPORT_INDICATORS)
    + " INTO NAME indicador VALUE contagem)"
)
