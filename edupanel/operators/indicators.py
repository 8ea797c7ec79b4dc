"""Facility indicators of schools: index, derived flags and yearly shares.

A panel over any number of indicators is one wide aggregation (a sum per
indicator and one row count per group), then an ``inline`` of the small
result into long form.  The scan is shared by all indicators and the only
shuffle carries one partial row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import facility_index, flag_any, flag_exactly, percent

INDEX_COLUMN = "cont_infra"


def with_facility_indicators(
    df: DataFrame,
    index_flags: Sequence[str] = presets.INDEX_FLAGS,
    k_exact: int = presets.EXACT_FACILITIES_K,
    index_col: str = INDEX_COLUMN,
    any_col: str = presets.ANY_FACILITY,
    exact_col: str = presets.EXACT_FACILITIES,
) -> DataFrame:
    """Add the facility index and the any-facility / exactly-k indicators."""
    return (
        df.withColumn(index_col, facility_index(index_flags))
        .withColumn(any_col, flag_any(index_col))
        .withColumn(exact_col, flag_exactly(index_col, k_exact))
    )


def indicator_panel(
    df: DataFrame,
    indicators: Sequence[str],
    year_col: str,
    group_cols: Sequence[str] = (),
    denominator: str = "all",
    digits: int = 2,
) -> DataFrame:
    """Per group, indicator and year: ``contagem`` (sum, missing skipped, 0 if
    all missing), ``total`` and ``proporcao`` (percent, ties to even).

    ``denominator='all'`` counts every row in ``total``, missing values
    included; ``'nonnull'`` counts only rows that reported the indicator.
    """
    if denominator not in ("all", "nonnull"):
        raise ValueError("denominator must be 'all' or 'nonnull'")
    group_cols = list(group_cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(indicators):
        aggs.append(F.sum(F.col(name)).alias(f"_s{i}"))
        if denominator == "nonnull":
            aggs.append(F.count(F.col(name)).alias(f"_n{i}"))
    wide = df.groupBy(*group_cols, year_col).agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("indicador"),
            F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("long").alias("contagem"),
            (F.col(f"_n{i}") if denominator == "nonnull" else F.col("_rows")).cast("long").alias("total"),
        )
        for i, name in enumerate(indicators)
    ]
    long = wide.select(*group_cols, F.col(year_col).cast("int").alias("ano"), F.inline(F.array(*entries)))
    return long.select(*group_cols, "indicador", "ano", "contagem", "total", percent("contagem", "total", digits).alias("proporcao"))


def index_distribution(
    df: DataFrame,
    year_col: str,
    group_cols: Sequence[str] = (),
    index_col: str = INDEX_COLUMN,
    max_index: int = len(presets.INDEX_FLAGS),
    digits: int = 2,
) -> DataFrame:
    """Schools with each index value 0..max_index per group and year, with
    values that no school has included, and their share of the year's rows."""
    group_cols = list(group_cols)
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(index_col) == k).alias(f"_k{k}") for k in range(max_index + 1)]
    wide = df.groupBy(*group_cols, year_col).agg(*aggs)
    entries = [F.struct(F.lit(k).alias("k"), F.col(f"_k{k}").alias("schools")) for k in range(max_index + 1)]
    long = wide.select(*group_cols, F.col(year_col).cast("int").alias("ano"), "total", F.inline(F.array(*entries)))
    return long.select(
        *group_cols, "ano", "k", "schools", "total", percent("schools", "total", digits).alias("proporcao")
    )


def indicator_panel_levels(
    df: DataFrame,
    indicators: Sequence[str],
    year_col: str,
    levels: Sequence[tuple[str, Sequence[str]]],
    digits: int = 2,
) -> DataFrame:
    """The panel at several levels of detail in one pass.

    ``levels`` is a list of (level name, grouping columns); all levels are
    computed by a single grouping-sets aggregation (one scan, one shuffle).
    Output: ``level``, every grouping column (NULL where a level does not
    group by it), ``indicador``, ``ano``, ``contagem``, ``total``,
    ``proporcao``.  Groups whose own key is NULL are left out.
    """
    all_cols = list(dict.fromkeys(c for _, cols in levels for c in cols))
    sets = [[*cols, year_col] for _, cols in levels]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.sum(F.col(n)).alias(f"_s{i}") for i, n in enumerate(indicators)]
    gid = F.grouping_id(*all_cols, year_col).alias("_gid")
    wide = df.groupingSets(sets, *all_cols, year_col).agg(*aggs, gid)
    level_of = None
    keep = None
    for name, cols in levels:
        bits = sum(1 << (len(all_cols) - i) for i, c in enumerate(all_cols) if c not in cols)
        is_level = F.col("_gid") == bits
        level_of = F.when(is_level, F.lit(name)) if level_of is None else level_of.when(is_level, F.lit(name))
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        cond = is_level & present
        keep = cond if keep is None else keep | cond
    entries = [
        F.struct(
            F.lit(n).alias("indicador"),
            F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("long").alias("contagem"),
            F.col("_rows").alias("total"),
        )
        for i, n in enumerate(indicators)
    ]
    long = wide.filter(keep).select(
        level_of.alias("level"), *all_cols, F.col(year_col).cast("int").alias("ano"), F.inline(F.array(*entries))
    )
    return long.select("level", *all_cols, "indicador", "ano", "contagem", "total", percent("contagem", "total", digits).alias("proporcao"))
