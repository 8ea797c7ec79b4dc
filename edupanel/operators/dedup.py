"""Removing repeated deliveries of the same rows.

Loads arrive twice and rectified files re-deliver a school-year with a later
load time.  Both are resolved with one hash aggregation per key, so a hot key
(a school-year delivered many times) is combined map-side before the shuffle
instead of being sorted in a single task as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupanel.session import run_dir
from edupanel.sources.sinks import write_parquet

_FIXED_WIDTH = (T.IntegralType, T.FractionalType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
CENSUS_KEY = ("CO_ENTIDADE", "NU_ANO_CENSO")
LOAD_TIME = "loaded_at"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = LOAD_TIME) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on the key and ``order_col`` must be copies of each other (the
    loads promise this), so which copy survives does not matter.  Columns of
    fixed width are taken one by one: a hash aggregate that reads only those
    a query uses.  The others come packed together.
    """
    keys = list(keys)
    fixed = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, _FIXED_WIDTH)]
    packed = [c for c in df.columns if c not in keys and c not in fixed]
    latest = [F.max_by(c, order_col).alias(c) for c in fixed]
    if packed:
        latest.append(F.max_by(F.struct(*packed), F.col(order_col)).alias("_packed"))
    return df.groupBy(*keys).agg(*latest).select(*[F.col(f"_packed.{c}").alias(c) if c in packed else F.col(c) for c in df.columns])


def current_census_rows(census: DataFrame) -> DataFrame:
    """School census reduced to the latest delivered row of each school and year."""
    return latest_per_key(census, CENSUS_KEY, LOAD_TIME)


def census_keys_where(census: DataFrame, condition) -> DataFrame:
    """Schools and years with any delivered row that satisfies ``condition``."""
    return census.filter(condition).select(*CENSUS_KEY).distinct()


def current_census_rows_where(census: DataFrame, condition) -> DataFrame:
    """Current census rows satisfying ``condition`` (for example one city),
    without de-duplicating the whole census.

    A school-year whose latest version satisfies the condition has at least
    one row that does, so only the keys with such a row are kept (a semi-join
    whose key side comes from a scan the condition is pushed into); the
    latest version is then taken over those keys alone and the condition
    applied to it.  The result equals filtering all current rows.

    The keys are written and read back, so the planner knows their size: a
    small set is broadcast and the other school-years never reach a shuffle, a
    large one is joined by shuffling.
    """
    keys = write_parquet(census_keys_where(census, condition), run_dir(census.sparkSession, "census_keys"))
    candidates = census.join(keys, list(CENSUS_KEY), "left_semi")
    return current_census_rows(candidates).filter(condition)


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats.

    With ``key`` given, rows equal on it are known to be copies, so hashing
    the key alone removes the same rows as comparing every column and
    shuffles far less.
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()
