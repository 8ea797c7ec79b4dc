"""Data-quality reports over the raw tables: shapes, gaps, repeats and lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.operators.profiling import missingness_profile as _missingness, repeat_counts, table_shape as _shape
from edupanel.sources.tables import (
    CLASS_CENSUS,
    EXAM_CANDIDATES,
    SCHOOL_CENSUS,
    STUDENT_ASSESSMENT,
    read_table,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw table, as a check before joining."""
    names = (SCHOOL_CENSUS, STUDENT_ASSESSMENT, CLASS_CENSUS, EXAM_CANDIDATES)
    return _union([_shape(read_table(spark, data_dir, n), n) for n in names])


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the school census, rows as delivered."""
    return _missingness(read_table(spark, data_dir, SCHOOL_CENSUS))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each raw table (loads delivered twice)."""
    names = (SCHOOL_CENSUS, CLASS_CENSUS, STUDENT_ASSESSMENT, EXAM_CANDIDATES)
    return _union([repeat_counts(read_table(spark, data_dir, n), n) for n in names])


# Regular release windows: rows of data year Y loaded after the end of this
# day (month, day) of year Y + offset, in UTC, are late.
RELEASE_WINDOWS = {
    SCHOOL_CENSUS: ("NU_ANO_CENSO", 1, 4, 30),
    STUDENT_ASSESSMENT: ("ID_PROVA_BRASIL", 1, 12, 31),
    EXAM_CANDIDATES: ("NU_ANO", 1, 3, 31),
}


def late_rows(df: DataFrame, dataset: str, year_col: str, year_offset: int, month: int, day: int) -> DataFrame:
    """Rows, late rows and the last load time per data year of one table.

    The window closes at the end of the given day in UTC, whatever the
    session time zone.
    """
    year = F.col(year_col)
    close_day = F.make_date(year + F.lit(year_offset), F.lit(month), F.lit(day))
    next_day = F.date_add(close_day, 1)
    close = F.make_timestamp(F.year(next_day), F.month(next_day), F.dayofmonth(next_day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.col("loaded_at") >= close
    return df.groupBy(year.cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"), F.max("loaded_at").alias("last_loaded_at")
    ).select(F.lit(dataset).alias("dataset"), "ano", "n_rows", "n_late", "last_loaded_at")


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dataset and year loaded after the year's regular release window."""
    return _union(
        [
            late_rows(read_table(spark, data_dir, name).select(col, "loaded_at"), name, col, off, m, d)
            for name, (col, off, m, d) in RELEASE_WINDOWS.items()
        ]
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return, used by the tests.

TABLE_SHAPES_SQL = """
SELECT 'school_census' AS table_name, count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE school_census)) AS INT) AS n_columns FROM school_census
UNION ALL SELECT 'student_assessment', count(*), CAST((SELECT count(*) FROM (DESCRIBE student_assessment)) AS INT) FROM student_assessment
UNION ALL SELECT 'class_census', count(*), CAST((SELECT count(*) FROM (DESCRIBE class_census)) AS INT) FROM class_census
UNION ALL SELECT 'exam_candidates', count(*), CAST((SELECT count(*) FROM (DESCRIBE exam_candidates)) AS INT) FROM exam_candidates"""

REPEATED_ROWS_SQL = """
SELECT 'school_census' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM school_census)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM school_census)) AS n_repeated FROM school_census
UNION ALL SELECT 'class_census', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM class_census)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM class_census)) FROM class_census
UNION ALL SELECT 'student_assessment', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM student_assessment)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_assessment)) FROM student_assessment
UNION ALL SELECT 'exam_candidates', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_candidates)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_candidates)) FROM exam_candidates"""

LATE_ROWS_SQL = """
SELECT 'school_census' AS dataset, NU_ANO_CENSO AS ano, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > make_date(NU_ANO_CENSO + 1, 4, 30)) AS n_late, max(loaded_at) AS last_loaded_at
FROM school_census GROUP BY 2
UNION ALL
SELECT 'student_assessment', ID_PROVA_BRASIL, count(*),
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > make_date(ID_PROVA_BRASIL + 1, 12, 31)), max(loaded_at)
FROM student_assessment GROUP BY 2
UNION ALL
SELECT 'exam_candidates', NU_ANO, count(*),
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > make_date(NU_ANO + 1, 3, 31)), max(loaded_at)
FROM exam_candidates GROUP BY 2"""
