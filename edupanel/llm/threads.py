"""Turn reply trees into training conversations.

Every way from a first message to a message without replies is one
conversation.  The paths come from self-joins that double their reach, so a
thread of n messages takes about log2(n) rounds.  A tree's branches are ranked
by the summed scores of their messages, and each path is written in a chat
template that can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupanel.llm.staging import stage

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """Texts hold no ``<|`` afterwards: one backslash more goes between the two."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and the code-point spans of the trained role's texts."""
    parts, at, spans = [], 0, []
    for role, text in turns:
        head = f"{START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        body = escape(text)
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a rendered conversation."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``leaf``, ``message_id`` and ``back``, its distance from the
    leaf, for every message on every path from a root to a leaf."""
    nodes = messages.select("conv_id", "message_id", "parent_id")
    parents = nodes.select("conv_id", F.col("message_id").alias("parent_id"))
    up = stage(nodes.join(parents, ["conv_id", "parent_id"]).select("conv_id", "message_id", F.col("parent_id").alias("above")), "thread-links")
    answered = up.select("conv_id", F.col("above").alias("message_id"))
    leaves = nodes.join(answered, ["conv_id", "message_id"], "left_anti")
    paths = leaves.select("conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("back"))
    reach, links = 1, up.count()
    most = links
    while links:
        if reach > most:
            raise ValueError("messages reply to each other in a circle")
        higher = paths.join(up, ["conv_id", "message_id"]).select("conv_id", "leaf", F.col("above").alias("message_id"), (F.col("back") + reach).alias("back"))
        paths = stage(paths.unionByName(higher), "thread-paths")
        further = up.select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("_next"))
        up = stage(up.join(further, ["conv_id", "above"]).select("conv_id", "message_id", F.col("_next").alias("above")), "thread-links")
        reach, links = 2 * reach, up.count()
    return paths


def format_threads(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Per path: ``conv_id``, ``leaf``, ``branch`` (1 for the best-scored path of
    its conversation), ``n_turns``, ``formatted`` and ``loss_spans``, the code
    points to train on.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``.  A message whose parent is null or missing starts a
    tree.  Null roles and texts are empty, null scores are 0.  Rows without a
    conversation or message id are left out; of rows that repeat a message id
    the smallest counts.  Equal scores rank by leaf id.  Other columns are
    ignored.
    """
    known = messages.where("conv_id is not null and message_id is not null")
    fields = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    single = stage(known.groupBy("conv_id", "message_id").agg(F.min(fields).alias("m")).select("conv_id", "message_id", "m.*"), "thread-messages")
    rows = reply_paths(single).join(single, ["conv_id", "message_id"])
    turn = F.struct((-F.col("back")).alias("at"), "role", "text")
    threads = rows.groupBy("conv_id", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.sum("score").alias("score"))

    @F.arrow_udf("struct<formatted:string,loss_spans:array<struct<start:int,end:int>>>")
    def chat(conversations: pa.Array) -> pa.Array:
        out = []
        for turns in conversations:
            text, spans = render([(t["role"], t["text"]) for t in turns.as_py()], trained_role)
            out.append({"formatted": text, "loss_spans": [{"start": s, "end": e} for s, e in spans]})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(span))]))

    best_first = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")
    ranked = threads.select("conv_id", "leaf", F.row_number().over(best_first).alias("branch"), F.size("turns").cast("long").alias("n_turns"), chat("turns").alias("chat"))
    return ranked.select("conv_id", "leaf", "branch", "n_turns", "chat.*")


def _read_back(formatted: Column, loss_spans: Column) -> Column:
    """What a reader of the formatted text finds: digests of turns and trained text."""

    @F.arrow_udf("struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, s in zip(texts, spans, strict=True):
            text = t.as_py()
            turns = read_turns(text)
            loss = "".join(unescape(text[x["start"] : x["end"]]) for x in s.as_py())
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            out.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=list(names))

    return digest(formatted, loss_spans)


def thread_digests(messages: DataFrame) -> DataFrame:
    """Format all threads and report, from the formatted text alone, what each holds."""
    formatted = format_threads(messages)
    return formatted.select("conv_id", _read_back(F.col("formatted"), F.col("loss_spans")).alias("read"), "branch").select("conv_id", "read.*", "branch")
