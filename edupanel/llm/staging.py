"""Results that later steps read more than once, written to the shared folder,
and names for columns that must not clash with given ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from edupanel.session import run_dir


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """The paths of all tables that ``stage`` writes inside the block, in order."""
    paths: list[str] = []
    token = _written.set(paths)
    try:
        yield paths
    finally:
        _written.reset(token)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``stage`` wrote, once nothing reads them any more."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The lineage ends at files every executor can read, so a lost executor
    costs only its running tasks, and the planner knows the table's size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
