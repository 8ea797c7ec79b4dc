"""Staging the school census: city extracts, merged loads, checks and diffs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from edupanel import presets
from edupanel.operators.dedup import CENSUS_KEY, LOAD_TIME, current_census_rows_where, distinct_rows, latest_per_key
from edupanel.session import run_dir
from edupanel.sources import sinks
from edupanel.sources.tables import SCHOOL_CENSUS, read_table


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def city_census_extract(
    census: DataFrame,
    years: Sequence[int] = presets.CENSUS_YEARS,
    municipality: int = presets.CITY_CODE,
) -> DataFrame:
    """Current census rows of one municipality and the requested years with
    the 23 used columns plus ``ano``; values unchanged."""
    require_columns(census, list(presets.SCHOOL_COLUMNS) + ["NU_ANO_CENSO", LOAD_TIME], "school census")
    rows = census.select(*dict.fromkeys([*presets.SCHOOL_COLUMNS, "NU_ANO_CENSO", LOAD_TIME]))
    in_years = rows.filter(F.col("NU_ANO_CENSO").isin(list(years)))
    city = current_census_rows_where(in_years, F.col("CO_MUNICIPIO") == municipality)
    return city.select(*presets.SCHOOL_COLUMNS, F.col("NU_ANO_CENSO").cast("int").alias("ano"))


def census_school_ingest(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = presets.CENSUS_YEARS,
    municipality: int = presets.CITY_CODE,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage one city's school census for the requested years, partitioned by
    year; a rerun replaces only the requested years."""
    extract = city_census_extract(read_table(spark, data_dir, SCHOOL_CENSUS), years, municipality)
    return sinks.replace_partitions(extract, out_dir or run_dir(spark, "census_school_ingest"), "ano", years)


# ---------------------------------------------------------------------------
# Merging census loads into a staged table of the latest version per key.

_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("load", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("path", T.StringType()),
    ]
)


class StagedCensus:
    """A staged census table kept as one folder per year and merge.

    ``<root>/data/m=<seq>-<id>/NU_ANO_CENSO=<year>/`` holds a year's rows after a
    merge; ``<root>/progress/`` lists, per merged load, the folders it wrote.
    A year's current rows are in the folder of its latest merge.  A merge
    writes new folders before recording progress, so a stop at any point
    leaves the last recorded state intact and a rerun redoes only the
    unrecorded load.  The progress log is small (one row per load and year)
    and is read once per run.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        try:
            rows = self.spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{self.root}/progress").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self._log = [tuple(r) for r in rows]

    def merged_loads(self) -> set[str]:
        return {r[1] for r in self._log}

    def _year_paths(self) -> dict[int, str]:
        latest: dict[int, tuple[int, str]] = {}
        for seq, _, year, path in self._log:
            if year not in latest or seq > latest[year][0]:
                latest[year] = (seq, path)
        return {y: p for y, (_, p) in latest.items()}

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        """The current staged rows (optionally of some years only)."""
        frames = []
        for year, path in sorted(self._year_paths().items()):
            if years is not None and year not in years:
                continue
            base = path.rsplit("/", 1)[0]
            frames.append(self.spark.read.schema(self.schema).option("basePath", base).parquet(path))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*[f.name for f in self.schema.fields])

    def merge(self, load_ids: str | Sequence[str], rows: DataFrame, years: Sequence[int] | None = None) -> None:
        """Merge loads: per key keep the row with the latest load time.

        Merging several loads at once gives the same table as merging them
        one after another, since the latest version wins either way.
        """
        load_ids = [load_ids] if isinstance(load_ids, str) else list(load_ids)
        if years is None:
            years = [r[0] for r in rows.select("NU_ANO_CENSO").distinct().collect()]
        years = sorted(int(y) for y in years if y is not None)
        if not years:
            return
        seq = max((r[0] for r in self._log), default=0) + 1
        combined = self.read(years).unionByName(rows.select(*[f.name for f in self.schema.fields]))
        merged = latest_per_key(combined, CENSUS_KEY, LOAD_TIME)
        # A fresh folder per attempt: a merge cut short leaves an unreferenced
        # folder behind and the retry writes beside it.
        target = f"{self.root}/data/m={seq:06d}-{uuid.uuid4().hex[:8]}"
        sinks.clustered(merged, ["NU_ANO_CENSO"]).write.mode("errorifexists").partitionBy("NU_ANO_CENSO").parquet(target)
        record = [(seq, load_id, y, f"{target}/NU_ANO_CENSO={y}") for load_id in load_ids for y in years]
        self.spark.createDataFrame(record, _PROGRESS_SCHEMA).write.mode("append").parquet(f"{self.root}/progress")
        self._log.extend(record)


def merge_loads(
    spark: SparkSession,
    rows: DataFrame,
    staged_root: str,
    load_col: str = "source_file",
    max_loads: int | None = None,
) -> StagedCensus:
    """Merge the loads found in ``rows`` (one per value of ``load_col``) into
    the staged table in one pass, skipping loads already merged.  A load is
    known by its name, its number of rows and its last load time, so rows
    delivered later under a name merged before are merged as well.

    The list of loads (one row per delivered file, with its years) is the
    only thing brought to the driver; the merge itself is a Spark job.
    """
    staged = StagedCensus(spark, staged_root, rows.schema)
    done = staged.merged_loads()
    loads = rows.groupBy(load_col).agg(
        F.min(LOAD_TIME).alias("_first"), F.max(LOAD_TIME).alias("_last"), F.collect_set("NU_ANO_CENSO").alias("_years"), F.count("*").alias("_rows")
    )
    version = F.concat_ws("|", load_col, "_rows", "_last").alias("_version")
    ordered = loads.orderBy("_first", "_last", load_col).select(F.col(load_col).cast("string").alias("_load"), version, "_years").collect()
    pending = [r for r in ordered if r["_version"] not in done][:max_loads]
    if pending:
        wanted = rows if len(pending) == len(ordered) else rows.filter(F.col(load_col).cast("string").isin([r["_load"] for r in pending]))
        staged.merge([r["_version"] for r in pending], wanted, sorted({y for r in pending for y in r["_years"]}))
    return staged


def census_school_upsert(
    spark: SparkSession,
    data_dir: str,
    staged_root: str | None = None,
    max_loads: int | None = None,
) -> DataFrame:
    """Merge every census load, rectified and late files included, into a
    staged table holding the latest version of each school and year."""
    census = read_table(spark, data_dir, SCHOOL_CENSUS)
    root = staged_root or run_dir(spark, "census_school_upsert")
    return merge_loads(spark, census, root, max_loads=max_loads).read()


# ---------------------------------------------------------------------------
# Checks.


def census_rule_violations(census: DataFrame) -> DataFrame:
    """Each row with ``reasons``: the domain rules it breaks."""
    flag_bad = None
    for f in presets.CENSUS_FLAGS:
        cond = F.col(f).isNotNull() & ~F.col(f).isin(0, 1)
        flag_bad = cond if flag_bad is None else flag_bad | cond
    muni_text = F.col("CO_MUNICIPIO").cast("string")
    rules = [
        ("flag", flag_bad),
        ("municipality", F.col("CO_MUNICIPIO").isNull() | (F.substring(muni_text, 1, 2) != F.col("CO_UF").cast("string"))),
        ("dependency", ~F.coalesce(F.col("TP_DEPENDENCIA").between(1, 4), F.lit(False))),
        ("location", ~F.coalesce(F.col("TP_LOCALIZACAO").isin(1, 2), F.lit(False))),
        ("year", ~F.coalesce(F.col("NU_ANO_CENSO").between(2014, 2018), F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return census.withColumn("reasons", reasons)


def census_row_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine census rows with codes outside their domains, one row per
    broken rule; clean rows are written apart."""
    census = distinct_rows(read_table(spark, data_dir, SCHOOL_CENSUS), (*CENSUS_KEY, LOAD_TIME))
    checked = census_rule_violations(census)
    out = out_dir or run_dir(spark, "census_row_validation")
    return sinks.split_by_reasons(checked, out, [*CENSUS_KEY, LOAD_TIME])


def census_rectification_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For school-years delivered at more than one load time, the columns
    whose value differs between the first and the latest version."""
    census = read_table(spark, data_dir, SCHOOL_CENSUS)
    compared = [c for c in census.columns if c not in ("source_file", LOAD_TIME)]
    values = F.struct(*[F.col(c) for c in compared])
    versions = census.groupBy(*CENSUS_KEY).agg(
        F.min_by(values, LOAD_TIME).alias("_old"),
        F.max_by(values, LOAD_TIME).alias("_new"),
        F.min(LOAD_TIME).alias("first_loaded_at"),
        F.max(LOAD_TIME).alias("last_loaded_at"),
    )
    versions = versions.filter(F.col("first_loaded_at") < F.col("last_loaded_at"))
    changes = F.array(
        *[
            F.when(
                ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_old.{c}").cast("string").alias("old_value"),
                    F.col(f"_new.{c}").cast("string").alias("new_value"),
                ),
            )
            for c in compared
        ]
    )
    exploded = versions.select(*CENSUS_KEY, "first_loaded_at", "last_loaded_at", F.explode(F.filter(changes, lambda s: s.isNotNull())).alias("_c"))
    return exploded.select(*CENSUS_KEY, "_c.column_name", "_c.old_value", "_c.new_value", "first_loaded_at", "last_loaded_at")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, used by the tests.

_CURRENT = """current_census AS (
  SELECT * FROM school_census
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY loaded_at DESC) = 1
)"""

CITY_CENSUS_EXTRACT_SQL = "WITH " + _CURRENT + f"""
SELECT {", ".join(presets.SCHOOL_COLUMNS)}, NU_ANO_CENSO AS ano
FROM current_census WHERE NU_ANO_CENSO BETWEEN 2014 AND 2018 AND CO_MUNICIPIO = 2611606"""

LATEST_CENSUS_ROWS_SQL = "WITH " + _CURRENT + " SELECT * FROM current_census"

_FLAG_BAD = " OR ".join(f"({f} IS NOT NULL AND {f} NOT IN (0, 1))" for f in presets.CENSUS_FLAGS)

CENSUS_DOMAIN_VIOLATIONS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM school_census),
r AS (
  SELECT CO_ENTIDADE, NU_ANO_CENSO, loaded_at, 'flag' AS reason FROM c WHERE {_FLAG_BAD}
  UNION ALL SELECT CO_ENTIDADE, NU_ANO_CENSO, loaded_at, 'municipality' FROM c
    WHERE CO_MUNICIPIO IS NULL OR substr(CAST(CO_MUNICIPIO AS VARCHAR), 1, 2) <> CAST(CO_UF AS VARCHAR)
  UNION ALL SELECT CO_ENTIDADE, NU_ANO_CENSO, loaded_at, 'dependency' FROM c WHERE TP_DEPENDENCIA IS NULL OR TP_DEPENDENCIA NOT BETWEEN 1 AND 4
  UNION ALL SELECT CO_ENTIDADE, NU_ANO_CENSO, loaded_at, 'location' FROM c WHERE TP_LOCALIZACAO IS NULL OR TP_LOCALIZACAO NOT IN (1, 2)
  UNION ALL SELECT CO_ENTIDADE, NU_ANO_CENSO, loaded_at, 'year' FROM c WHERE NU_ANO_CENSO IS NULL OR NU_ANO_CENSO NOT BETWEEN 2014 AND 2018
)
SELECT * FROM r"""

_DIFF_COLUMNS = (
    "CO_ENTIDADE", "NU_ANO_CENSO", "NO_ENTIDADE", "DT_ANO_LETIVO_INICIO", "CO_UF", "CO_MUNICIPIO", "TP_LOCALIZACAO",
    "TP_DEPENDENCIA", "TP_SITUACAO_FUNCIONAMENTO",
) + presets.CENSUS_FLAGS + ("QT_FUNCIONARIOS",)

RECTIFIED_VALUES_SQL = """
WITH c AS (SELECT DISTINCT * FROM school_census),
v AS (
  SELECT CO_ENTIDADE AS k, NU_ANO_CENSO AS y, arg_min(c, loaded_at) AS o, arg_max(c, loaded_at) AS n,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM c GROUP BY 1, 2 HAVING min(loaded_at) < max(loaded_at)
)
""" + "\nUNION ALL\n".join(
    f"SELECT k AS CO_ENTIDADE, y AS NU_ANO_CENSO, '{c}' AS column_name, CAST(o.{c} AS VARCHAR) AS old_value, "
    f"CAST(n.{c} AS VARCHAR) AS new_value, first_loaded_at, last_loaded_at FROM v WHERE o.{c} IS DISTINCT FROM n.{c}"
    for c in _DIFF_COLUMNS
)
