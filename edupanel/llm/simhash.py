"""Near-duplicate groups by SimHash fingerprints and pigeonring filtering.

A document's 64-bit fingerprint holds, per bit, the majority vote over the
XXH64 hashes of its word shingles.  Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form one group.

Candidates come from the pigeonring principle: cut the fingerprint into ``m``
segments on a ring; if two fingerprints differ in at most ``t`` bits, some
segment starts a chain in which every first ``l`` segments differ in at most
``l * t / m`` bits together.  With ``m = 2 t + 1`` the budget of the first two
segments is below one bit, so they must be equal and serve as the join key;
the longer prefixes of the chain are checked before the full distance.

A bucket that many fingerprints share is cut further by the same principle:
of ``t + 1`` parts of the bits still free, one must be equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.components import connected_components
from edupanel.llm.staging import stage
from edupanel.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
# Buckets with more fingerprints than this are cut further before their pairs
# are compared.  Four cuts leave 8 free bits at a distance of 2, so no bucket
# can then hold more.
DENSE_BUCKET = 256
_CUTS = 4
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of one text; 0 for a text without words.

    A-Z are lower-cased and words are runs without ASCII white space.  A text
    of fewer than ``shingle_words`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(r), 42) for r in rows), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i : i + _BLOCK].astype("<u8").view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a long) per row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "fingerprint"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(work, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def _chains(max_bits: int) -> list[list[tuple[int, int]]]:
    """Per starting segment: (mask of the first l segments, bits they may differ in)."""
    m = 2 * max_bits + 1
    edges = [BITS * i // m for i in range(m + 1)]
    segment = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(m)]
    chains = []
    for start in range(m):
        mask, chain = 0, []
        for length in range(1, m + 1):
            mask |= segment[(start + length - 1) % m]
            chain.append((mask, length * max_bits // m))
        chains.append(chain)
    return chains


def _cut(mask: int, parts: int) -> list[int]:
    """``mask`` widened by each of ``parts`` runs of the bits it leaves free."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    edges = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << i for i in free[low:high]) for low, high in zip(edges, edges[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _near_pairs(buckets: DataFrame, chains: list[list[tuple[int, int]]]) -> DataFrame:
    """Pairs of one bucket that keep within the budget of every chain prefix."""
    left, right = buckets.alias("l"), buckets.alias("r")
    differ = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    near = F.lit(False)
    for start, chain in enumerate(chains):
        held = F.col("l.start") == start
        for mask, most in chain[2:]:
            held = held & (F.bit_count(differ.bitwiseAND(F.lit(_signed(mask)))) <= most)
        near = near | held
    same = (F.col("l.start") == F.col("r.start")) & (F.col("l.mask") == F.col("r.mask")) & (F.col("l.head") == F.col("r.head"))
    found = left.join(right, same & (F.col("l.fingerprint") < F.col("r.fingerprint")) & near)
    return found.select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Every pair ``a``, ``b`` of fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints; a pair may come more than once.
    A fingerprint has at most 2080 others within 2 bits, so the links grow
    with the fingerprints even where very many are alike.
    """
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    spark, chains = prints.sparkSession, _chains(max_bits)
    masks = {chain[1][0] for chain in chains}
    first = F.array(*(F.struct(F.lit(i).alias("start"), F.lit(_signed(c[1][0])).cast("long").alias("mask")) for i, c in enumerate(chains)))
    keyed = prints.select("fingerprint", F.inline(first))
    links = None
    for cuts in range(_CUTS + 1):
        keyed = keyed.withColumn("head", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("start", "mask", "head").agg(F.count("*").alias("n")).where("n > 1")
        keyed = stage(keyed.join(sizes, ["start", "mask", "head"]), "simhash-buckets")
        large = F.col("n") > dense_bucket if cuts < _CUTS else F.lit(False)
        pairs = _near_pairs(keyed.where(~large), chains)
        links = pairs if links is None else links.unionByName(pairs)
        keyed = keyed.where(large)
        if cuts == _CUTS or keyed.isEmpty():
            break
        finer = [(mask, part) for mask in masks for part in _cut(mask, max_bits + 1)]
        masks = {part for _, part in finer}
        table = spark.createDataFrame([(_signed(mask), _signed(part)) for mask, part in finer], "mask long, part long")
        keyed = keyed.join(F.broadcast(table), "mask").select("fingerprint", "start", F.col("part").alias("mask"))
    return links


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` per row.

    ``component_id`` is the smallest id reachable over links.  Texts that are
    null, empty or without words have fingerprint zero and are linked like
    any other; repeated rows come back as often as they came; a null id takes
    part in links but is never a component's id unless all its ids are null.
    Columns other than the two named are ignored.
    """
    prints = stage(add_fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    lowest = stage(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "simhash-distinct")
    roots = connected_components(near_links(lowest.select("fingerprint"), max_bits))
    linked = lowest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
