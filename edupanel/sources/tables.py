"""Readers for the staged Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHOOL_CENSUS = "school_census"
CLASS_CENSUS = "class_census"
STUDENT_ASSESSMENT = "student_assessment"
EXAM_CANDIDATES = "exam_candidates"
MUNICIPALITIES = "municipalities"
SOURCE_FILES = "source_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
