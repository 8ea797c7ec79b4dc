"""Nested random intercepts (units within groups) by moments.

Variance components come from grouped sums only: the within-unit variance
from pooled within-unit sums of squares, the between-unit variance from the
spread of unit means inside each group net of their sampling variance, and
the between-group variance from the spread of group means net of theirs
(each floored at 0).  Effects are empirical-Bayes (shrunken) deviations:
a group's mean from the grand mean, a unit's mean from its group's level.
Every step is an aggregation or a join on the unit and group keys; the
driver only receives the three variance components and the grand mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.session import shared_root


def nested_random_intercepts(
    df: DataFrame, value: str, group: str, unit: str, extra_means: Sequence[str] = ()
) -> DataFrame:
    """One row per unit: group, unit, n, mean, group_effect, unit_effect,
    fitted (grand mean + both effects), the variance components sigma2
    (within units), tau2_unit, tau2_group, grand_mean, and the unit mean of
    each ``extra_means`` column (computed in the same aggregation)."""
    y = F.col(value)
    extras = [F.avg(c).alias(c) for c in extra_means]
    per_unit = df.groupBy(group, unit).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("_v"), *extras
    )
    per_unit = per_unit.persist()
    try:
        totals = per_unit.agg(
            F.sum("n").alias("N"),
            F.count(F.lit(1)).alias("units"),
            F.sum(F.col("_v") * F.col("n")).alias("ssw"),
            (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("grand"),
        ).first()
        sigma2 = totals["ssw"] / max(totals["N"] - totals["units"], 1)
        grand = totals["grand"]
        per_group = per_unit.groupBy(group).agg(
            F.count(F.lit(1)).alias("_units"),
            F.sum("n").alias("_n"),
            F.avg("mean").alias("_mean"),
            F.var_samp("mean").alias("_var_means"),
            F.avg(F.lit(sigma2) / F.col("n")).alias("_noise"),
        )
        comp = per_group.agg(
            F.avg(F.col("_var_means") - F.col("_noise")).alias("tau2_unit"),
            F.var_samp("_mean").alias("_var_group_means"),
            F.avg(F.lit(sigma2) / F.col("_n")).alias("_noise_group"),
        ).first()
        tau2_unit = max(comp["tau2_unit"] or 0.0, 0.0)
        tau2_group = max((comp["_var_group_means"] or 0.0) - (comp["_noise_group"] or 0.0), 0.0)

        def shrink(tau2: float, noise):
            total = F.lit(tau2) + noise
            return F.when(total > 0, F.lit(tau2) / total).otherwise(F.lit(0.0))

        group_noise = F.lit(tau2_unit) / F.col("_units") + F.lit(sigma2) / F.col("_n")
        groups = per_group.select(group, (shrink(tau2_group, group_noise) * (F.col("_mean") - F.lit(grand))).alias("group_effect"))
        level = F.lit(grand) + F.col("group_effect")
        unit_effect = shrink(tau2_unit, F.lit(sigma2) / F.col("n")) * (F.col("mean") - level)
        out = per_unit.join(groups, group).select(
            group,
            unit,
            "n",
            "mean",
            "group_effect",
            unit_effect.alias("unit_effect"),
            (level + unit_effect).alias("fitted"),
            F.lit(sigma2).alias("sigma2"),
            F.lit(tau2_unit).alias("tau2_unit"),
            F.lit(tau2_group).alias("tau2_group"),
            F.lit(grand).alias("grand_mean"),
            *extra_means,
        )
        # Materialise in the shared checkpoint folder before the cached unit
        # table is released.
        shared_root(df.sparkSession)
        return out.checkpoint(eager=True)
    finally:
        per_unit.unpersist()
