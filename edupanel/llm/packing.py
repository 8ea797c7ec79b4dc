"""Pack tokenized documents into training sequences by best-two-fit.

Documents of equal length are interchangeable, so the bins are planned on the
histogram of lengths, which never has more entries than a sequence has tokens.
A bin is filled greedily with the longest documents that fit; then its
smallest document gives way to two unpacked ones whenever those fill the
widened gap better.  A filled bin is repeated as often as the lengths last.
The plan maps the k-th document of a length to its sequence and offset; only
that numbering and the plan's lookup touch all rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.staging import stage
from edupanel.llm.token_ids import text_encoder
from edupanel.sources.tables import read_table

MAX_TOKENS = 2048
END_ID = 0
# Texts whose ids a task holds at a time.
TEXTS_AT_ONCE = 500
# Documents of one length are numbered in groups of about this many.
GROUP_ROWS = 1_000_000


def token_pieces(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = MAX_TOKENS, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Tokenize each text, add ``end_id`` and cut what is longer than ``max_tokens``.

    Per piece: ``id_col``, ``piece`` from 0, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids and,
    with ``keep_ids``, the ``ids``.  A null or empty text is one piece that
    holds only ``end_id``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, step = text_encoder(tokenizer_file), 4 * max_tokens
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows: list[tuple] = []
            ids = []
            for i, data in enumerate(encoder.encode([t.as_py() or "" for t in batch.column(1)])):
                data += end
                for piece, at in enumerate(range(0, len(data), step)):
                    part = data[at : at + step]
                    rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if keep_ids:
                        ids.append(np.frombuffer(part, dtype="<i4"))
            at, piece, start, length, crc = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True)) if rows else (pa.array([], pa.int64()),) * 5
            columns = [batch.column(0).take(at), piece.cast(pa.int32()), start, length, crc]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids, names=[id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(id_col, text_col).mapInArrow(work, schema)


def _best_two(free: int, counts: np.ndarray, used: dict[int, int], room: int, least: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum over ``least`` that fit ``room``."""
    best, found = least, None
    a = (free & ((1 << room) - 1)).bit_length() - 1
    while a > 0 and 2 * a > best:
        b = (free & ((1 << (min(a, room - a) + 1)) - 1)).bit_length() - 1
        if b == a and counts[a] - used.get(a, 0) < 2:
            b = (free & ((1 << a) - 1)).bit_length() - 1
        if b > 0 and a + b > best:
            best, found = a + b, (a, b)
            if best == room:
                break
        a = (free & ((1 << a) - 1)).bit_length() - 1
    return found


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins for ``counts[n]`` documents of each length ``n`` from 1 to ``capacity``:
    how often a bin is repeated and how many documents of each length it holds."""
    counts = counts.copy()
    free = sum(1 << int(n) for n in np.flatnonzero(counts))
    plan = []
    while free:
        used: dict[int, int] = {}
        left, gap = free, capacity

        def take(n: int, k: int) -> None:
            nonlocal left, gap
            used[n] = used.get(n, 0) + k
            gap -= n * k
            if used[n] == counts[n]:
                left &= ~(1 << n)

        while n := max(0, (left & ((1 << (gap + 1)) - 1)).bit_length() - 1):
            take(n, min(int(counts[n]) - used.get(n, 0), gap // n))
        while gap and len(used) + max(used.values()) > 2:
            smallest = min(used)
            pair = _best_two(left & ~(1 << smallest), counts, used, gap + smallest, smallest)
            if pair is None:
                break
            used[smallest] -= 1
            if not used[smallest]:
                del used[smallest]
            left |= 1 << smallest
            gap += smallest
            for n in pair:
                take(n, 1)
        times = min(int(counts[n]) // k for n, k in used.items())
        for n, k in used.items():
            counts[n] -= times * k
            if not counts[n]:
                free &= ~(1 << n)
        plan.append((times, used))
    return plan


def _lookup(plan: list[tuple[int, dict[int, int]]], first: np.ndarray) -> np.ndarray:
    """Rows of the plan for the documents numbered by length: first document,
    first sequence, documents per sequence, offset of the first, length."""
    rows, sequence, taken = [], 0, first.copy()
    for times, used in plan:
        offset = 0
        for n, k in sorted(used.items(), reverse=True):
            rows.append((taken[n], sequence, k, offset, n))
            taken[n] += times * k
            offset += n * k
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, capacity: int = MAX_TOKENS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    ``pieces`` must be a stored table: it is read three times.  Sequences have
    no gaps before their end; an empty table stays empty.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    shares = 1 + counts // group_rows
    first_group = np.concatenate([[0], np.cumsum(shares)[:-1]])
    columns = pieces.columns
    spread = F.pmod(F.xxhash64(*columns), F.get(F.lit(shares.tolist()), F.col("length").cast("int")))
    grouped = pieces.withColumn("_group", F.get(F.lit(first_group.tolist()), F.col("length").cast("int")) + spread)

    sizes = np.zeros(int(shares.sum()), dtype=np.int64)
    for row in grouped.groupBy("_group").count().collect():
        sizes[row["_group"]] = row["count"]
    before = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    table = _lookup(plan_bins(counts, capacity), before[first_group])
    numbered = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("_group").orderBy(*columns)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, rank = (batch.column(c).to_numpy() for c in ("_group", "_rank"))
            at = before[group] + rank - 1
            first, sequence, per, offset, length = table[np.searchsorted(table[:, 0], at, side="right") - 1].T
            kept = batch.select(columns)
            placed = [pa.array(sequence + (at - first) // per), pa.array(offset + (at - first) % per * length)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *placed], names=[*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents (``doc_id``, ``text``) with their place in a
    sequence; see ``token_pieces`` and ``assign_sequences``.  Other columns of
    ``docs`` are ignored and repeated rows are packed as often as they come.

    Token ids are neither sorted nor sent through Python again: the places are
    found without them and joined to the stored pieces by row number.
    """
    pieces = token_pieces(docs, tokenizer_file, max_tokens=max_tokens, end_id=end_id, keep_ids=keep_ids)
    if not keep_ids:
        return assign_sequences(stage(pieces, "packing-pieces"), max_tokens)
    pieces = stage(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing-pieces")
    places = assign_sequences(pieces.drop("ids"), max_tokens).select("_row", "sequence_id", "offset")
    return pieces.join(places.hint("shuffle_hash"), "_row").drop("_row")


def word_tokenizer_file() -> str:
    """The word-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), word_tokenizer_file())
