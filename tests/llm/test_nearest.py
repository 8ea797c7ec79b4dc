import numpy as np
import pytest

from edupanel.llm import nearest as N


def brute_force(vectors, ids, k):
    out = {}
    for q in ids:
        products = [(-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(products)[:k]]
    return out


@pytest.mark.parametrize("spread", ["even", "crowded"])
def test_finds_nearly_all_true_neighbours(spark, spread):
    random = np.random.default_rng(5)
    x = random.standard_normal((3000, 24)) * random.uniform(0.5, 2, (3000, 1))
    if spread == "crowded":
        x[:2000] = x[0] + 0.05 * x[:2000]
        x[2000:2100] = x[2000]  # one vector many times
    vectors = dict(enumerate(x))
    df = spark.createDataFrame([(i, v.tolist(), "b") for i, v in vectors.items()], "vec_id long, embedding array<double>, query string")
    rows = N.nearest_vectors(df, df.where("vec_id % 20 = 0"), 10).collect()
    want = brute_force(vectors, range(0, 3000, 20), 10)
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id], rtol=1e-12)
    assert got.keys() == want.keys() and {len(v) for v in got.values()} == {10}
    assert all(v == sorted(v, key=lambda h: (-h[1], h[0])) for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.93 * 10 * len(want)


def test_odd_vectors_take_no_part(spark):
    # Made-up rows: null, empty, zero and non-finite vectors, another length, repeats, ties.
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, -0.0]), (4, [1.0, float("nan")]), (5, [None, 1.0]), (6, [1.0, 2.0, 3.0]),
            (7, [2.0, 1.0]), (7, [2.0, 1.0]), (8, [2.0, 1.0]), (9, [-1.0, 0.0]), (None, [5.0, 5.0]), (20, [1e-200, 1e200])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in N.nearest_vectors(df, df.where("vec_id % 20 = 0"), 3).orderBy("query_id", "rank").collect()]
    assert got[:3] == [(0, 1, 7, 2.0), (0, 2, 8, 2.0), (0, 3, 20, 1e-200)]
    assert [r[2] for r in got[3:]] == [7, 8, 0]
    assert N.nearest_vectors(df.limit(0), df.limit(0)).count() == 0
