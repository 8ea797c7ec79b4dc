"""Ordinary least squares from distributed sufficient statistics.

A fit needs only the Gram matrix X'X, X'y, y'y and n.  Those come from one
aggregation, computed per group when models are fitted per group, so only
model-sized numbers ever reach the driver (a 7x7 matrix for six features).
Rows can carry a weight ``w`` standing for ``w`` identical feature vectors
whose label sum and square sum are given; school-level features let
students be pre-aggregated per school and year this way without changing
the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupanel.functions.columns import round_half_even

INTERCEPT = "intercept"


class SingularDesignError(ValueError):
    """The design matrix does not have full column rank."""


def gram_aggregate(
    df: DataFrame,
    features: Sequence[str],
    weight: str | None = None,
    label_sum: str | None = None,
    label_square_sum: str | None = None,
    label: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sums of x_i*x_j, x_i*y and y*y (with a leading intercept term) per group.

    Either ``label`` (one row per observation) or ``weight``, ``label_sum``
    and ``label_square_sum`` (pre-aggregated rows) are given.
    """
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    p = len(xs)
    if label is not None:
        w: Column = F.lit(1.0)
        ys: Column = F.col(label).cast("double")
        yy: Column = ys * ys
    else:
        w = F.col(weight).cast("double")
        ys = F.col(label_sum).cast("double")
        yy = F.col(label_square_sum).cast("double")
    aggs = [F.sum(w).alias("n")]
    aggs += [F.sum(w * xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(xs[i] * ys).alias(f"xy_{i}") for i in range(p)]
    aggs += [F.sum(yy).alias("yy")]
    return df.groupBy(*group_cols).agg(*aggs)


def _matrices(stats: dict, p: int):
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = stats[f"xx_{i}_{j}"] or 0.0
    xty = np.array([stats[f"xy_{i}"] or 0.0 for i in range(p)])
    return xtx, xty, float(stats["yy"] or 0.0), float(stats["n"] or 0.0)


def min_norm_solution(stats: dict, n_features: int, rcond: float = 1e-10) -> dict:
    """The minimum-norm least-squares coefficients from Gram statistics.

    Defined for any design, singular or not: the fitted values are the
    projection of y on the columns of X, and among the coefficient vectors
    that give them this is the shortest (what ``numpy.linalg.lstsq`` returns).
    Standard errors are not identifiable and are left NaN.
    """
    p = n_features + 1
    xtx, xty, yy, n = _matrices(stats, p)
    if n == 0:
        raise SingularDesignError("no rows to fit")
    beta = np.linalg.pinv(xtx, rcond=rcond, hermitian=True) @ xty
    nan = np.full(p, np.nan)
    return {"n": int(round(n)), "beta": beta, "se": nan, "t": nan, "sse": float("nan"), "mse": float("nan")}


def solve_normal_equations(
    stats: dict,
    n_features: int,
    rcond: float = 1e-10,
    allow_singular: bool = False,
    names: Sequence[str] | None = None,
) -> dict:
    """Coefficients, standard errors and t values from Gram statistics.

    Standard errors are sqrt(MSE * diag((X'X)^-1)) with MSE = SSE/(n - p).
    Raises ``SingularDesignError`` when X'X is (numerically) rank deficient,
    for example a constant feature or two identical features; with
    ``allow_singular`` such a design gets the minimum-norm solution instead.
    """
    if allow_singular:
        try:
            return solve_normal_equations(stats, n_features, rcond, names=names)
        except SingularDesignError:
            return min_norm_solution(stats, n_features, rcond)
    p = n_features + 1
    xtx, xty, yy, n = _matrices(stats, p)
    if n <= p:
        raise SingularDesignError(f"singular design: {int(n)} rows cannot identify {p} coefficients")
    d = np.sqrt(np.diag(xtx))
    if np.any(d == 0):
        terms = [INTERCEPT] + list(names or [f"feature {i}" for i in range(1, p)])
        zero = ", ".join(t for t, v in zip(terms, d) if v == 0)
        raise SingularDesignError(f"singular design: {zero} is zero on every row")
    scaled = xtx / np.outer(d, d)
    eig = np.linalg.eigvalsh(scaled)
    if eig.min() <= rcond * eig.max():
        raise SingularDesignError("singular design: a feature is constant or a combination of others")
    inv = np.linalg.inv(scaled) / np.outer(d, d)
    beta = inv @ xty
    sse = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
    mse = sse / (n - p)
    se = np.sqrt(mse * np.diag(inv))
    with np.errstate(divide="ignore", invalid="ignore"):
        t = beta / se
    return {"n": int(round(n)), "beta": beta, "se": se, "t": t, "sse": sse, "mse": mse}


def r2_from_gram(stats: dict | None, beta: Sequence[float], min_rows: int = 2) -> tuple[int, float | None]:
    """Rows and 1 - SSE/SST of a fitted model on the rows summarised by
    ``stats`` (SST around those rows' own mean); R-squared is None below
    ``min_rows`` rows or when the labels do not vary."""
    if not stats or not stats["n"]:
        return 0, None
    p = len(beta)
    xtx, xty, yy, n = _matrices(stats, p)
    b = np.asarray(beta, dtype=float)
    sse = max(yy - 2 * b @ xty + b @ xtx @ b, 0.0)
    sst = yy - xty[0] ** 2 / n
    if n < min_rows or sst <= 0:
        return int(round(n)), None
    return int(round(n)), float(1.0 - sse / sst)


def collect_gram(gram: DataFrame) -> dict:
    """The single row of an ungrouped Gram aggregation (model-sized)."""
    rows = gram.collect()
    if not rows:
        raise SingularDesignError("no rows to fit")
    return rows[0].asDict()


def coefficient_table(
    spark: SparkSession,
    features: Sequence[str],
    fit: dict,
    p_value_df: float | None = None,
    coefficient_digits: int | None = None,
    other_digits: int | None = None,
) -> DataFrame:
    """One row per term (intercept first): coefficient, std_error, t_value and
    a two-sided Student-t p_value with ``p_value_df`` degrees of freedom."""
    terms = [INTERCEPT] + list(features)
    rows = [
        (term, float(fit["beta"][i]), float(fit["se"][i]), float(fit["t"][i]))
        for i, term in enumerate(terms)
    ]
    schema = "term string, coefficient double, std_error double, t_value double"
    table = spark.createDataFrame(rows, schema)
    dof = p_value_df if p_value_df is not None else fit["n"] - len(terms)
    table = table.withColumn("p_value", student_t_two_sided_p(F.col("t_value"), float(dof)))
    if coefficient_digits is not None:
        table = table.withColumn("coefficient", round_half_even("coefficient", coefficient_digits))
    if other_digits is not None:
        for c in ("std_error", "t_value", "p_value"):
            table = table.withColumn(c, round_half_even(c, other_digits))
    return table


def student_t_two_sided_p(t: Column, dof: float) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom.

    Uses the regularized incomplete beta function I_x(dof/2, 1/2) with
    x = dof / (dof + t^2), evaluated on the JVM (Apache Commons Math).
    """
    x = F.lit(dof) / (F.lit(dof) + t * t)
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        F.lit(dof / 2.0).cast("double"),
        F.lit(0.5).cast("double"),
    )
    return F.when(t.isNull() | F.isnan(t), F.lit(None).cast("double")).otherwise(beta.cast("double"))


def linear_prediction(features: Sequence[str], beta: Sequence[float]) -> Column:
    """intercept + sum of slope * feature, as a native expression."""
    expr = F.lit(float(beta[0]))
    for f, b in zip(features, beta[1:]):
        expr = expr + F.lit(float(b)) * F.col(f).cast("double")
    return expr


def fit_per_group(gram: DataFrame, group_cols: Sequence[str], features: Sequence[str], min_rows: int | None = None) -> DataFrame:
    """Fit one model per group of a grouped Gram aggregation.

    Runs in Arrow-batched Python tasks over the aggregated rows (one row per
    group), never on raw rows.  Groups with too few rows or a singular
    design yield no rows.  Output: group columns, term, n, coefficient,
    std_error.
    """
    group_cols = list(group_cols)
    p = len(features) + 1
    terms = [INTERCEPT] + list(features)
    needed = min_rows if min_rows is not None else p + 1
    group_fields = [gram.schema[c] for c in group_cols]
    schema = T.StructType(
        group_fields
        + [
            T.StructField("term", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("coefficient", T.DoubleType()),
            T.StructField("std_error", T.DoubleType()),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            stats = row.to_dict()
            if (stats["n"] or 0) < needed:
                continue
            try:
                fit = solve_normal_equations(stats, len(features))
            except SingularDesignError:
                continue
            for i, term in enumerate(terms):
                out.append([row[c] for c in group_cols] + [term, fit["n"], float(fit["beta"][i]), float(fit["se"][i])])
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return gram.groupBy(*group_cols).applyInPandas(solve, schema)
