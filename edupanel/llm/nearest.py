"""Nearest vectors by inner product with an adaptive scan of their dimensions.

Vectors get one more coordinate that makes them equally long, which turns the
largest inner product into the smallest distance, and are rotated at random.
After a rotation any few coordinates are a fair sample of a distance.  So each
probed list is scanned in blocks of columns, and a hypothesis test after each
block gives up the candidates whose distance so far is too large for them to
be among the nearest.  What is left is computed exactly on the given vectors.

The lists are the cells of centroids fitted on a bounded sample.  How many of
them a query probes is measured: for a sample of queries the true neighbours
are found by a full scan, and enough lists are probed to reach ``recall`` of
them, however the vectors are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.staging import stage
from edupanel.sources.tables import read_table

NEIGHBOURS = 20
RECALL = 0.97
# Rows that centroids are fitted on, and queries whose true neighbours are found.
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 200
# Rows of a list, and of its queries, that meet in one task.
BLOCK_ROWS = 2048
COLUMN_BLOCK = 16
CHUNK_ROWS = 256
# A candidate is given up this many standard deviations beyond the nearest so far.
DEVIATIONS = 3.0
_SEED = 17


@dataclass(frozen=True)
class Space:
    """Where distances are taken: vectors scaled by ``scale``, one coordinate
    longer so that all have length ``radius``, and rotated."""

    dim: int
    scale: float
    radius: float

    def rotation(self) -> np.ndarray:
        q, r = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((self.dim + 1, self.dim + 1)))
        return q * np.sign(np.diag(r))

    def place(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        x = x / self.scale
        longer = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, self.radius**2 - np.einsum("ij,ij->i", x, x)))
        return np.column_stack([x, longer]) @ self.rotation()


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def scan(x: np.ndarray, q: np.ndarray, space: Space, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per query the positions and products of its ``k`` nearest rows of ``x``,
    largest product first, ties by position; -1 where fewer reach ``least``."""
    places, wanted = space.place(x), space.place(q, query=True)
    length = np.einsum("ij,ij->i", wanted, wanted) + space.radius**2
    found, products = np.full((len(q), k), -1), np.full((len(q), k), -np.inf)
    edges = [*range(0, space.dim + 1, COLUMN_BLOCK), space.dim + 1]
    for start in range(0, len(x), CHUNK_ROWS):
        chunk, rows = places[start : start + CHUNK_ROWS], x[start : start + CHUNK_ROWS]
        limit = np.maximum(least, products[:, -1])
        with np.errstate(over="ignore", invalid="ignore"):
            farthest = np.where(limit > -np.inf, length - 2 * (limit / space.scale / space.scale), np.inf)
        farthest = np.maximum(farthest, 0) + 1e-9 * length
        a = b = so_far = None
        for lo, hi in zip(edges, edges[1:], strict=False):
            if a is None:
                w, c = wanted[:, lo:hi], chunk[:, lo:hi]
                block = (w**2).sum(1)[:, None] + (c**2).sum(1)[None, :] - 2 * w @ c.T
                so_far = block if so_far is None else so_far + block
            else:
                so_far = so_far + ((wanted[a, lo:hi] - chunk[b, lo:hi]) ** 2).sum(1)
            seen, every = hi, space.dim + 1
            most = farthest if hi == every else farthest * (seen / every) * (1 + DEVIATIONS / math.sqrt(2 * seen)) ** 2
            if a is None:
                near = so_far <= most[:, None]
                if hi == every or near.mean() < 0.25:  # from here on pair by pair
                    a, b = np.nonzero(near)
                    so_far = so_far[a, b]
            else:
                near = so_far <= most[a]
                a, b, so_far = a[near], b[near], so_far[near]
        exact = np.full((len(q), len(rows)), -np.inf)
        for at in range(0, len(a), 1 << 16):
            i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            exact[i, j] = np.einsum("ij,ij->i", q[i], rows[j])
        better = np.flatnonzero((exact >= limit[:, None]).any(1) & (exact > -np.inf).any(1))
        both = np.concatenate([products[better], exact[better]], 1)
        names = np.concatenate([found[better], np.broadcast_to(np.arange(start, start + len(rows)), (len(better), len(rows)))], 1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :k]
        products[better], found[better] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
    found[~(products >= least[:, None]) | (products == -np.inf)] = -1
    return found, products


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``raw`` of the rows that can take part, repeats once."""
    rows = vectors.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda c: c.cast("double") + 0.0).alias("raw"))
    finite = F.forall("raw", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("raw", lambda c: c != 0)).distinct()


def _classes(rows: DataFrame, k: int) -> DataFrame:
    """Equal vectors as one row with their ``k`` smallest ids: no search for
    ``k`` neighbours can return further ones."""
    first = Window.partitionBy("raw").orderBy("id")
    ranked = rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k)
    return ranked.groupBy("raw").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def _hits(ids: list, found: np.ndarray, products: np.ndarray, names: pa.Array, k: int) -> pa.Table:
    """Rows (query class, id, product) of found positions, at most ``k`` per query."""
    out = []
    for name, places, scores in zip(names.to_pylist(), found, products, strict=True):
        near = sorted(((-s, i) for p, s in zip(places, scores, strict=True) if p >= 0 for i in ids[p]))[:k]
        out += [(name, i, -s) for s, i in near]
    columns = list(zip(*out, strict=True)) or [(), (), ()]
    return pa.table({"query": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


_HIT = "query long, id long, score double"


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _centroids(classes: DataFrame, space: Space, rows: int) -> np.ndarray:
    """Centroids of about the square root of ``rows`` / 8 cells, fitted on a sample."""
    count = max(2, math.ceil(math.sqrt(rows) / 8))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(space.place(_matrix(batch.column(0), space.dim))), pa.list_(pa.float64()))], names=["z"])

    chosen = classes.orderBy(F.xxhash64("raw"), F.col("ids")[0]).limit(SAMPLE_VECTORS).select("raw")
    sample = stage(chosen.mapInArrow(work, "z array<double>"), "centroid-sample")
    model = KMeans(k=count, maxIter=8, seed=_SEED).fit(sample.select(array_to_vector("z").alias("features")))
    return np.array(model.clusterCenters())


def _by_distance(centroids: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Per row the lists from the nearest centroid on."""
    return np.argsort((centroids**2).sum(1)[None, :] - 2 * z @ centroids.T, axis=1, kind="stable")


def _search_one_length(classes: DataFrame, wanted: DataFrame, dim: int, k: int, recall: float) -> DataFrame:
    """The ``k`` nearest ids of every query class; all vectors have ``dim`` components."""
    scale = classes.agg(F.max(F.array_max(F.transform("raw", F.abs)))).first()[0]
    length = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda s, c: s + c / scale * (c / scale)))
    rows, radius = classes.agg(F.count("*"), F.max(length)).first()
    space = Space(dim, scale, radius * (1 + 1e-12))
    centroids = _centroids(classes, space, rows)
    lists = len(centroids)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _by_distance(centroids, space.place(_matrix(batch.column("raw"), dim)))[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], names=["raw", "ids", "list"])

    listed = stage(classes.select("raw", "ids").mapInArrow(locate, "raw array<double>, ids array<long>, list int"), "vector-lists")

    # How many lists hold the true neighbours of a sample of queries?
    sample = wanted.orderBy(F.xxhash64("query"), "query").limit(SAMPLE_QUERIES).toArrow()
    names, q = sample["query"].combine_chunks(), _matrix(sample["raw"], dim)

    def full_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = q @ _matrix(batch.column("raw"), dim).T
            best = np.argsort(-products, axis=1, kind="stable")[:, :k]
            where = batch.column("list").to_numpy()[best]
            columns = [np.repeat(names.to_numpy(), best.shape[1]), where.ravel().astype(np.int64), np.take_along_axis(products, best, 1).ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "id", "score"])

    true = _best(listed.select("raw", "list").mapInArrow(full_scan, _HIT), k).select("query", "id").toArrow()
    order = dict(zip(names.to_pylist(), np.argsort(_by_distance(centroids, space.place(q, query=True)), axis=1), strict=True))
    needed = np.sort([order[n][i] for n, i in zip(true["query"].to_pylist(), true["id"].to_pylist(), strict=True)])
    probes = int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)))]) + 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _by_distance(centroids, space.place(_matrix(batch.column("raw"), dim), query=True))[:, :probes]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))], names=["query", "raw", "lists"])

    asked = stage(wanted.select("query", "raw").mapInArrow(choose, "query long, raw array<double>, lists array<int>"), "vector-queries")
    sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))

    def search(pairs: DataFrame) -> DataFrame:
        """``pairs``: query, raw, least, list."""
        crowds = pairs.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("crowds"))
        plan = sizes.join(crowds, "list")
        part = F.pmod(F.xxhash64(F.col("ids")[0]), F.col("parts")).cast("int")
        crowd = F.pmod(F.xxhash64("query"), F.col("crowds")).cast("int")
        none, no_ids = F.lit(None).cast("long"), F.lit(None).cast("array<long>")
        # Every part of a list meets every crowd of its queries, once.
        candidates = listed.join(plan, "list").select(
            "list", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"), "raw", "ids", none.alias("query"), F.lit(0.0).alias("least")
        )
        queries = pairs.join(plan, "list").select(
            "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), crowd.alias("crowd"), "raw", no_ids.alias("ids"), "query", "least"
        )

        def compare(group: pa.Table) -> pa.Table:
            here = group["query"].is_null()
            rows, asking = group.filter(here), group.filter(pa.compute.invert(here))
            ids = rows["ids"].to_pylist()
            by_id = sorted(range(len(ids)), key=lambda i: ids[i])
            x = _matrix(rows["raw"], dim)[by_id]
            found, products = scan(x, _matrix(asking["raw"], dim), space, k, asking["least"].to_numpy())
            return _hits([ids[i] for i in by_id], found, products, asking["query"], k)

        return candidates.unionByName(queries).groupBy("list", "part", "crowd").applyInArrow(compare, _HIT)

    near = asked.select("query", "raw", F.lit(float("-inf")).alias("least"), F.col("lists")[0].alias("list"))
    first = stage(_best(search(near), k), "nearest-first")
    if probes == 1:
        return first
    # The nearest list gives every query a product that the other lists must reach.
    least = first.where(F.col("rank") == k).select("query", F.col("score").alias("least"))
    rest = asked.join(least, "query", "left").select(
        "query", "raw", F.coalesce("least", F.lit(float("-inf"))).alias("least"), F.explode(F.slice("lists", 2, max(1, lists))).alias("list")
    )
    return stage(_best(first.drop("rank").unionByName(search(rest)), k), "nearest-all")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = RECALL
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each
    row of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Ids are whole numbers.  A query never finds its own id; equal products go
    by smaller id; with fewer than ``k`` candidates all are returned.  Rows whose
    vector is null, empty, zero or holds null or non-finite components, or whose
    id is null, take no part.  Only vectors of equal length are compared;
    repeated rows count once; other columns are ignored.
    """
    rows, asking = _usable(vectors, id_col, vector_col), stage(_usable(queries, id_col, vector_col), "query-vectors")
    classes = stage(_classes(rows, k + 1), "vector-classes")
    wanted = stage(asking.groupBy("raw").agg(F.min("id").alias("id")).withColumn("query", F.monotonically_increasing_id()), "query-classes")
    result = None
    # Vectors of one table rarely differ in length; each length has lists of its own.
    for (dim,) in wanted.select(F.size("raw")).distinct().collect():
        same = F.size("raw") == dim
        if classes.where(same).limit(1).count():
            found = _search_one_length(classes.where(same), wanted.where(same).select("query", "raw"), dim, k + 1, recall)
            result = found if result is None else result.unionByName(found)
    if result is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    own = asking.join(wanted.select("raw", "query"), "raw").select(F.col("id").alias("query_id"), "query")
    others = own.join(result.drop("rank"), "query").where("query_id != id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
