"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from edupanel import presets


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN read as missing."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_finite(c: str | Column) -> Column:
    """True for a present, non-NaN, non-infinite number; NULL input gives false."""
    c = col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def is_present(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def facility_index(flags: Iterable[str] = presets.INDEX_FLAGS) -> Column:
    """Row-wise count of facilities a school has; a missing flag counts as 0."""
    return reduce(add, [zero_if_null(f) for f in flags]).cast("int")


def flag_any(index: str | Column) -> Column:
    """1 when the index is not 0, else 0."""
    return (col(index) != 0).cast("int")


def flag_exactly(index: str | Column, k: int) -> Column:
    """1 when the index equals ``k``, else 0."""
    return (col(index) == k).cast("int")


def row_mean(cols: Iterable[str]) -> Column:
    """Unweighted mean of the columns; NULL if any is NULL."""
    cols = list(cols)
    return reduce(add, [col(c) for c in cols]) / F.lit(float(len(cols)))


def age_band(
    age: str | Column,
    young_max: int = presets.YOUTH_MAX_AGE,
    young: str = presets.YOUNG_LABEL,
    adult: str = presets.ADULT_LABEL,
) -> Column:
    """Young up to ``young_max`` years, adult above; a missing age stays missing."""
    age = col(age)
    return F.when(age <= young_max, F.lit(young)).when(age > young_max, F.lit(adult))


def recode(c: str | Column, codebook: Mapping) -> Column:
    """Replace codes found in the codebook by their labels; others become their text."""
    text = col(c).cast("string")
    pairs = []
    for k, v in codebook.items():
        pairs += [F.lit(str(k)), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), text), text)


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even, as ``numpy.round`` does."""
    scale = float(10**digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def percent(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half-to-even; NULL when whole is 0."""
    ratio = F.try_divide(F.lit(100.0) * col(part).cast("double"), col(whole).cast("double"))
    return round_half_even(ratio, digits)


def short_decimal_text(x: str | Column) -> Column:
    """Shortest decimal text that reads back as the same double (59.82, 0.0, 12.5)."""
    return col(x).cast("string")


def hash_split_is_test(
    key: str | Column,
    seed: int = presets.SPLIT_SEED,
    threshold: str = presets.SPLIT_THRESHOLD,
) -> Column:
    """Deterministic hold-out flag: md5('<seed>:<key>') prefix below the threshold.

    The side of a row depends only on its key, never on partitioning or order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.substring(digest, 1, 8) < F.lit(threshold)
