"""Repair the turn structure of conversations at least cost.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  Turns can be kept, given another role, deleted or
inserted.  The cheapest edits come from iterative-deepening A*: a depth-first
search tries the edits in the order of their initials (Delete, Insert, Keep,
Rerole) under a cost bound that rises until a path fits it.  States that
failed are remembered with the budget they failed on.  The first path found is
therefore the cheapest, and of equally cheap ones the first in ASCII order.

Only a few bytes per turn take part in the search.  Texts stay in the rows they
came in: a global sort numbers the turns, so a very long conversation is spread
over many tasks, and the edits are joined back to the texts by number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.staging import stage

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_WHITE = " \t\n\x0b\x0c\r"
# What has been put out so far ends with: nothing, a system, a user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_STARTS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_FOLLOWS = {(_NOTHING, _SYSTEM), (_NOTHING, _USER), (_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}
_END = 4
_MAY_END = {_NOTHING, _ASSISTANT}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}


def _clash(before: int | None, after: int | None) -> int:
    """1 if two neighbours can't both stay as they are with nothing between them."""
    if before is None or after is None:
        return 0
    return int(before not in _MAY_END if after == _END else (before, after) not in _FOLLOWS)


def _least_costs(initials: Sequence[str], faults: Sequence[int]) -> list[list[int]]:
    """A cost that no repair of the turns from ``i`` on, after each of the four
    endings, can stay below.

    Blank and repeated turns must go and truncated ones cost extra.  Beyond
    that, every two neighbours that clash need an edit of their own, as long as
    no turn is counted in two such pairs.
    """
    n = len(initials)
    floor = [[0] * 4 for _ in range(n + 1)]
    forced, kind, pairs, pairs_after = 0, _END, 0, 0
    for i in range(n, -1, -1):
        if i < n:
            if faults[i] in (BLANK, DUPLICATE):
                forced += DELETE_COST
            else:
                known = _STARTS.get(initials[i])
                forced += (TRUNCATED_COST if faults[i] == TRUNCATED else 0) + (REROLE_COST if known is None else 0)
                pairs, pairs_after = max(pairs, _clash(known, kind) + pairs_after), pairs
                kind = known
        for ending in range(4):
            floor[i][ending] = forced + 2 * max(pairs, _clash(ending, kind) + pairs_after)
    return floor


def cheapest_edits(initials: Sequence[str], faults: Sequence[int]) -> tuple[int, str]:
    """Cost and edit initials of the best repair of one conversation, given the
    first letter of each turn's role and its fault."""
    n, floor = len(initials), _least_costs(initials, faults)
    failed: dict[tuple[int, int], int] = {}

    def steps(i: int, ending: int) -> Iterator[tuple[str, int, int, int]]:
        following = _USER if ending != _USER else _ASSISTANT
        if i < n:
            yield "D", DELETE_COST, i + 1, ending
        yield "I", INSERT_COST, i, following
        if i < n and faults[i] not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if faults[i] == TRUNCATED else 0
            own = _STARTS.get(initials[i])
            if (ending, own) in _FOLLOWS:
                yield "K", extra, i + 1, own
            yield "R", REROLE_COST + extra, i + 1, following

    bound = floor[0][_NOTHING]
    while True:
        beyond = None
        path, stack = [], [((0, _NOTHING), bound, steps(0, _NOTHING))]
        while stack:
            (i, ending), left, edits = stack[-1]
            if i == n and ending in _MAY_END:
                return bound - left, "".join(path)
            for edit, cost, j, then in edits:
                rest = left - cost
                need = max(floor[j][then], failed.get((j, then), -1) + 1)
                if need <= rest:
                    path.append(edit)
                    stack.append(((j, then), rest, steps(j, then)))
                    break
                beyond = need - rest if beyond is None else min(beyond, need - rest)
            else:
                failed[i, ending] = max(left, failed.get((i, ending), -1))
                stack.pop()
                if path:
                    path.pop()
        bound += beyond


def _repair(turns: list[dict]) -> dict:
    """Report and edits of one conversation from its turns in order."""
    initials, faults = [t["initial"] for t in turns], [t["fault"] for t in turns]
    cost, audit = cheapest_edits(initials, faults)
    edits, i, ending = [], 0, _NOTHING
    for at, edit in enumerate(audit):
        place = turns[i]["place"] if edit != "I" else None
        if edit == "K":
            ending = _STARTS[initials[i]]
        elif edit != "D":
            ending = _USER if ending != _USER else _ASSISTANT
        if edit != "D":
            edits.append({"at": at, "place": place, "role": None if edit == "K" else _NAMES[ending]})
        i += edit != "I"
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(k) for name, k in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "edits": edits,
    }


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, turns)`` of conversations given as ``conv_id``, ``turn``,
    ``role`` and ``text``.

    The report has one row per conversation: ``gaps`` in its turn numbers, its
    ``blank``, ``duplicate`` and ``truncated`` turns (the first that applies
    counts), ``illegal`` neighbours, and the ``cost`` and ``audit`` (initials
    of the edits) of its repair.  The turns are the repaired conversations:
    ``conv_id``, ``at`` (ascending), ``role`` and ``text``.

    Turns go by ``turn``, nulls first, then by role and text.  Null roles and
    texts count as one space; a role that starts with none of s, u and a can't
    be kept.  A null ``conv_id`` is a conversation of its own.  Repeated rows
    are duplicates; other columns are ignored; an empty table gives two empty
    ones.
    """
    said = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *said).orderBy("conv_id", "turn", "role", "text")
    turns = stage(ordered.withColumn("place", F.monotonically_increasing_id()), "numbered-turns")

    words = F.rtrim("text", F.lit(_WHITE))
    light = turns.select("conv_id", "place", "turn", "role", F.sha2("text", 256).alias("digest"), F.right(words, F.lit(1)).alias("last"))
    repeats = light.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    same = F.col("l.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("l.role") == F.col("r.role")) & (F.col("l.digest") == F.col("r.digest"))
    marked = light.alias("l").join(repeats.alias("r"), same, "left")
    fault = (
        F.when(F.col("last") == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    fields = F.struct("place", "turn", F.left("l.role", F.lit(1)).alias("initial"), fault.alias("fault"))
    conversations = marked.groupBy(F.col("l.conv_id").alias("conv_id")).agg(F.array_sort(F.collect_list(fields)).alias("turns"))

    @F.arrow_udf(f"struct<{_REPORT.replace(' ', ':').replace(',:', ',')},edits:array<struct<at:int,place:long,role:string>>>")
    def repair(batch: pa.Array) -> pa.Array:
        edit = pa.struct([("at", pa.int32()), ("place", pa.int64()), ("role", pa.string())])
        kinds = [(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in _REPORT.split(", ")]
        return pa.array([_repair(turns) for turns in batch.to_pylist()], pa.struct([*kinds, ("edits", pa.list_(edit))]))

    repaired = stage(conversations.select("conv_id", repair("turns").alias("r")).select("conv_id", "r.*"), "turn-repairs")
    edits = repaired.select("conv_id", F.inline("edits")).alias("e")
    texts = turns.select("place", F.col("role").alias("own"), "text").alias("t")
    whole = edits.join(texts, F.col("e.place") == F.col("t.place"), "left").select(
        "conv_id", "at", F.coalesce("e.role", "t.own").alias("role"), F.coalesce("t.text", F.lit("")).alias("text")
    )
    return repaired.drop("edits"), whole


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the hash of a conversation's lines
    ``role:text``.  Turns stream through the hash one by one, so a conversation
    of any length needs no more memory than one batch."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digest_batch(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if digest is not None:
            yield _digest_batch([(current, digest.hexdigest())], kind)

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "role", "text")
    return sorted_turns.mapInArrow(work, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame, rows: DataFrame) -> DataFrame:
    """The report with the hash of each repaired conversation, for every
    ``conv_id`` of ``conversations``; those without ``rows`` have zeros, an
    empty audit and the hash of an empty text."""
    report, turns = repair_conversations(rows)
    every = conversations.select("conv_id").distinct().alias("c")
    joined = every.join(report.alias("r"), F.col("c.conv_id").eqNullSafe(F.col("r.conv_id")), "left")
    joined = joined.join(conversation_digests(turns).alias("d"), F.col("c.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    counts = [F.coalesce(f"r.{c}", F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = hashlib.sha256(b"").hexdigest()
    return joined.select("c.conv_id", *counts, F.coalesce("r.audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
