"""Property tests on random small tables."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edupanel.operators.indicators import indicator_panel

FLAGS = ("a", "b")
rows_strategy = st.lists(
    st.tuples(st.sampled_from([2015, 2016, 2017]), st.sampled_from([0, 1, None]), st.sampled_from([0, 1, None])),
    min_size=1,
    max_size=60,
)


def _expected(rows):
    out = {}
    for year in {r[0] for r in rows}:
        year_rows = [r for r in rows if r[0] == year]
        for i, flag in enumerate(FLAGS):
            count = sum(r[i + 1] or 0 for r in year_rows)
            total = len(year_rows)
            out[(flag, year)] = (count, total, float(np.round(100.0 * count / total, 2)))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=7))
def test_panel_matches_a_direct_count_and_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "ano int, a int, b int").repartition(parts)
    got = {(r.indicador, r.ano): (r.contagem, r.total, r.proporcao) for r in indicator_panel(df, FLAGS, "ano").collect()}
    assert got == _expected(rows)
    for count, total, _ in got.values():
        assert 0 <= count <= total


versions_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from([2016, 2017]), st.integers(0, 5), st.sampled_from([0, 1, None])),
    min_size=1,
    max_size=60,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions=versions_strategy, parts=st.integers(min_value=1, max_value=7))
def test_latest_version_per_key(spark, versions, parts):
    from edupanel.operators.dedup import latest_per_key

    # Rows tied on key and load time must be copies: derive the flag from them.
    rows = {}
    for school, year, t, _ in versions:
        rows[(school, year, t)] = (school, year, t, (school + year + t) % 2)
    delivered = list(rows.values()) + list(rows.values())[: len(rows) // 2]
    df = spark.createDataFrame(delivered, "k long, y int, t int, f int").repartition(parts)
    got = sorted(tuple(r) for r in latest_per_key(df, ["k", "y"], "t").collect())
    latest = {}
    for school, year, t, f in delivered:
        if (school, year) not in latest or t > latest[(school, year)][2]:
            latest[(school, year)] = (school, year, t, f)
    assert got == sorted(latest.values())


design_strategy = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 1), st.integers(0, 3), st.floats(-50, 50, allow_nan=False)),
    min_size=12,
    max_size=50,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=design_strategy)
def test_gram_fit_equals_lstsq_and_presummed_rows_give_the_same_fit(spark, rows):
    import pytest

    from edupanel.operators import regression as ols

    # Made-up rows: two 0/1 features and a small count feature; the label
    # depends on them plus noise from the strategy.
    data = [(float(a), float(b), float(c), 3.0 + 2 * a - b + 0.5 * c + e) for a, b, c, e in rows]
    x = np.array([[1.0, a, b, c] for a, b, c, _ in data])
    y = np.array([v for *_, v in data])
    if np.linalg.matrix_rank(x) < 4:
        return
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    df = spark.createDataFrame(data, "a double, b double, c double, y double")
    fit = ols.solve_normal_equations(ols.collect_gram(ols.gram_aggregate(df, ["a", "b", "c"], label="y")), 3)
    assert np.allclose(fit["beta"], beta, rtol=1e-7, atol=1e-7)
    from pyspark.sql import functions as F

    summed = df.groupBy("a", "b", "c").agg(
        F.count(F.lit(1)).alias("w"), F.sum("y").alias("ys"), F.sum(F.col("y") * F.col("y")).alias("yq")
    )
    fit2 = ols.solve_normal_equations(
        ols.collect_gram(ols.gram_aggregate(summed, ["a", "b", "c"], weight="w", label_sum="ys", label_square_sum="yq")), 3
    )
    assert np.allclose(fit2["beta"], fit["beta"], rtol=1e-7, atol=1e-7)
    assert np.allclose(fit2["se"], fit["se"], rtol=1e-6, atol=1e-9)
    assert fit2["n"] == fit["n"] == len(data)
    assert fit2["sse"] == pytest.approx(fit["sse"], rel=1e-6, abs=1e-6)
