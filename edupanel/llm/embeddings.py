"""Near-duplicate vectors by cosine, with rotated binary codes as the filter.

Unit vectors are rotated at random and reduced to the signs of their
coordinates.  The stored correction factor, the product of a vector with its
own code, turns the product of a code with another vector into an unbiased
estimate of their cosine with a known error bound.  The other vector is stored
in one byte per coordinate, and the bound allows for that rounding.

Pairs meet in buckets that share the signs of a few further random
directions.  There are enough bucket tables for a pair at the threshold to
meet with probability ``recall``.  Equal vectors count as one, and a large
bucket is cut into blocks of which every pair is a task's work.

Only codes are sent to the buckets.  Whole vectors follow for those that are
in a pair whose upper bound reaches the threshold; such pairs are computed
exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.components import connected_components
from edupanel.llm.staging import stage
from edupanel.sources.tables import read_table

MIN_COSINE = 0.95
RECALL = 0.999
BUCKET_ROWS = 256
BLOCK_ROWS = 1000
# Error bounds of the estimate hold with this many standard deviations.
DEVIATIONS = 4.0
_SEED = 11
# Pairs worked on at a time.
_PAIRS = 1 << 16


def _rotation(dim: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def plan_tables(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket key and number of tables for this many vectors."""
    bits = min(31, max(4, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)) if rows > BUCKET_ROWS else 4))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def _unit(v: list[float]) -> np.ndarray:
    x = np.array(v)
    x /= np.abs(x).max()  # keeps the norm in range
    return x / np.linalg.norm(x)


def _encode(classes: DataFrame, bits: int, tables: int) -> DataFrame:
    """The code of each vector and what its estimates need.

    ``code`` holds the signs of the rotated coordinates and ``factor`` their
    product with the vector; ``small`` holds the coordinates in steps of
    ``step``, ``rounding`` the length of what that loses.  ``keys`` has, per
    table, the signs of ``bits`` random directions.
    """
    schema = "id long, mark long, copies long, length int, code binary, factor double, small binary, step double, rounding double, keys array<int>"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            rows = []
            for v in batch.column("raw"):
                x = _unit(v.as_py())
                dim = len(x)
                if dim not in planes:
                    planes[dim] = _rotation(dim, _SEED), np.random.default_rng(_SEED).standard_normal((tables * bits, dim))
                rotation, directions = planes[dim]
                turned = rotation @ x
                step = np.abs(turned).max() / 127
                small = np.rint(turned / step).astype(np.int8)
                keys = (directions @ x > 0).reshape(tables, bits) @ (1 << np.arange(bits))
                code = np.packbits(turned > 0).tobytes()
                rows.append((dim, code, np.abs(turned).sum() / math.sqrt(dim), small.tobytes(), step, np.linalg.norm(turned - small * step), keys))
            types = [pa.int32(), pa.binary(), pa.float64(), pa.binary(), pa.float64(), pa.float64(), pa.list_(pa.int32())]
            made = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            names = ["id", "mark", "copies", "length", "code", "factor", "small", "step", "rounding", "keys"]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), batch.column("copies"), *made], names=names)

    return classes.select("id", "mark", "copies", "raw").mapInArrow(work, schema)


def _possible_pairs(group: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs a < b whose cosine may reach ``min_cosine`` and that meet
    here first; rows of different blocks only, where there are two."""
    n, dim, table = len(group), group["length"][0].as_py(), group["table"][0].as_py()
    packed = np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(n, -1)
    code = (np.unpackbits(packed, axis=1, count=dim).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(dim))
    small = np.frombuffer(b"".join(group["small"].to_pylist()), np.int8).reshape(n, dim).astype(np.float32)
    own, step, rounding, block = (group[c].to_numpy() for c in ("factor", "step", "rounding", "block"))
    error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - own**2) / max(1, dim - 1))
    # Single precision errs by far less than the last term.
    highest = (code @ (small * step[:, None].astype(np.float32)).T + rounding + error[:, None]) / own[:, None] + 1e-4
    possible = np.triu(highest >= min_cosine, 1)
    if block.min() != block.max():
        possible &= block[:, None] != block[None, :]
    a, b = np.nonzero(possible)
    if table:
        keys = np.array(group["keys"].to_pylist())[:, :table]
        first = np.concatenate([~(keys[a[i : i + _PAIRS]] == keys[b[i : i + _PAIRS]]).any(axis=1) for i in range(0, len(a), _PAIRS)] or [np.zeros(0, bool)])
        a, b = a[first], b[first]
    return a, b


def _linked_pairs(group: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The possible pairs whose exact cosine is at least ``min_cosine``."""
    a, b = _possible_pairs(group, min_cosine)
    x = np.array([_unit(v) for v in group["raw"].to_pylist()])
    exact = np.concatenate([np.einsum("ij,ij->i", x[a[i : i + _PAIRS]], x[b[i : i + _PAIRS]]) for i in range(0, len(a), _PAIRS)] or [np.zeros(0)])
    near = exact >= min_cosine
    return a[near], b[near]


def _lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per index the smallest index it reaches over the pairs."""
    lowest = np.arange(n)
    while True:
        new = lowest.copy()
        np.minimum.at(new, a, lowest[b])
        np.minimum.at(new, b, lowest[a])
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE, recall: float = RECALL
) -> DataFrame:
    """Per row its id, ``n_links`` (other vectors within ``min_cosine``) and
    ``component_id`` (the smallest id reachable over links, itself included).

    A vector that is null, empty, zero or holds null or non-finite components,
    or whose id is null, links with nothing.  Only vectors of equal length are
    compared.  Equal vectors, repeated rows among them, link with each other.
    Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda c: c.cast("double") + 0.0).alias("raw"))
    finite = F.forall("raw", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("raw", lambda c: c != 0), F.lit(False))
    rows = rows.withColumn("raw", F.when(usable, F.col("raw")))
    classes = rows.where("raw is not null").groupBy("raw").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # The mark tells different vectors with the same id apart.
    classes = stage(classes.withColumn("mark", F.xxhash64("raw")), "vector-classes")

    bits, tables = plan_tables(classes.count(), min_cosine, recall)
    codes = stage(_encode(classes, bits, tables), "vector-codes")
    placed = codes.select("*", F.posexplode("keys").alias("table", "key"))
    sizes = placed.groupBy("table", "key", "length").agg(F.count("*").alias("n")).where("n > 1")
    blocks = placed.join(sizes, ["table", "key", "length"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("id", "mark"), F.col("blocks")).cast("int"))
    # Every pair of blocks, and every block by itself, is one group.
    tasks = blocks.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("n", "blocks")
    tasks = tasks.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    group_key = ["table", "key", "length", "low", "high"]

    def choose(group: pa.Table) -> pa.Table:
        return group.take(np.unique(np.concatenate(_possible_pairs(group, min_cosine))))

    def compare(group: pa.Table) -> pa.Table:
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        a, b = _linked_pairs(group, min_cosine)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        lowest = _lowest_reachable(len(ids), a, b)
        met = links > 0
        return pa.table({"id": ids[met], "links": links[met].astype(np.int64), "to": ids[lowest][met]})

    chosen = stage(tasks.groupBy(*group_key).applyInArrow(choose, tasks.schema), "vector-candidates")
    whole = chosen.join(classes.select("id", "mark", "raw"), ["id", "mark"])
    found = stage(whole.groupBy(*group_key).applyInArrow(compare, "id long, links long, to long"), "vector-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("raw", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    return rows.join(named, "raw", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings; the first vector of a group is kept."""
    groups = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
