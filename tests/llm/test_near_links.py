"""Links between fingerprints and vectors that lie close together in large numbers."""

import numpy as np
from pyspark.sql import functions as F

from edupanel.llm import embeddings, simhash


def test_crowded_fingerprints_keep_every_link(spark):
    rng = np.random.default_rng(1)
    base, places = int(rng.integers(0, 2**62)), rng.permutation(64)[:14]
    prints = np.array(sorted({base ^ sum(1 << int(p) for p in places[rng.random(14) < 0.3]) for _ in range(1500)}), dtype=np.uint64)
    table = spark.createDataFrame([(p,) for p in prints.view(np.int64).tolist()], "fingerprint long")
    links = {tuple(r) for r in simhash.near_links(table).collect()}
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, 1))
    signed = prints.view(np.int64).tolist()
    assert len(prints) > simhash.DENSE_BUCKET
    assert links == {tuple(sorted((signed[i], signed[j]))) for i, j in zip(a, b, strict=True)}


def test_crowded_vectors_match_brute_force(spark):
    # One bucket of near copies large enough for several blocks, and an id given twice.
    rng = np.random.default_rng(2)
    x = rng.standard_normal(24) + 0.17 * rng.standard_normal((2300, 24))
    x[-1] = -x[0]
    ids = [*range(len(x) - 1), 0]
    table = spark.createDataFrame(list(zip(ids, x.tolist(), strict=True)), "vec_id long, embedding array<double>")
    got = sorted(map(tuple, embeddings.near_duplicate_vectors(table).where(F.col("vec_id") > 0).select("vec_id", "n_links").collect()))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    want, found = links[1:-1], np.array([n for _, n in got])
    assert want.max() > embeddings.BLOCK_ROWS
    assert (found <= want).all() and found.sum() >= 0.998 * want.sum()
