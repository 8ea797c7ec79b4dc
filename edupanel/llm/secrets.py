"""Find credentials: fixed patterns, plus strings in a learnt credential format.

Three patterns give the base spans: an assigned value (``assign``), an access
key (``access``) and a long hexadecimal string (``hex``).  They also label
credentials from which formats are inferred: strings of one kind form a
prefix tree, and states whose continuations do not differ significantly are
merged into a probabilistic automaton (the ALERGIA algorithm).  Every other
unbroken string as long as a learnt credential is then scored; it is reported as
``format`` when an automaton of credentials explains it better than the
automaton of ordinary long strings does and about as well as its own kind.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.staging import stage
from edupanel.sources.tables import read_table

KINDS = ("assign", "access", "hex")
LEARNT = "format"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6
# Unbroken strings that can hold an access key or a long hexadecimal string.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

SAMPLE_STRINGS = 1_000
# Longer strings, such as embedded files, are no examples of a format.
LONGEST_STRING = 2000
MIN_STRINGS = 10
# Bits per character by which a credential format must beat ordinary text.
MARGIN_BITS = 0.5
_CLASSES = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")}
_SPANS = "array<struct<kind:string,start:int,end:int,value_start:int>>"


def base_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every pattern match, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    for run in LONG.finditer(text):
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [(kind, m.start(), m.end(), m.start()) for m in pattern.finditer(text, run.start(), run.end())]
    return found


@cache
def _candidate(shortest: int) -> re.Pattern[str]:
    """Strings that can be a credential by themselves; ``=`` only pads their end,
    so that a value is apart from the name before it."""
    return re.compile(rf"[A-Za-z0-9+/_-]{{{max(1, shortest - 2)},}}(?:={{1,2}}(?![A-Za-z0-9+/_=-]))?")


def _free_candidates(text: str, spans: Sequence[tuple[str, int, int, int]], shortest: int) -> Iterator[re.Match[str]]:
    for run in _candidate(shortest).finditer(text):
        if run.end() - run.start() >= shortest and not any(start < run.end() and run.start() < end for _, start, end, _ in spans):
            yield run


class FormatAutomaton:
    """Probabilistic automaton over character classes, learnt from strings."""

    def __init__(self, strings: Iterable[str], alpha: float = 0.05):
        self.visits, self.ends, self.next = [0], [0], [{}]
        for s in strings:
            at = 0
            self.visits[0] += 1
            for c in s:
                symbol = _CLASSES.get(c, c)
                if symbol not in self.next[at]:
                    self.next[at][symbol] = len(self.next)
                    self.visits.append(0)
                    self.ends.append(0)
                    self.next.append({})
                at = self.next[at][symbol]
                self.visits[at] += 1
            self.ends[at] += 1
        # Transition counts live apart from visits once states are merged.
        self.uses = [{c: self.visits[t] for c, t in n.items()} for n in self.next]
        self._merge_compatible(math.sqrt(0.5 * math.log(2 / alpha)))

    def _merge_compatible(self, bound: float) -> None:
        kept, queue = [0], [(0, c) for c in sorted(self.next[0])]
        while queue:
            parent, symbol = queue.pop(0)
            state = self.next[parent][symbol]
            if state in kept:
                continue
            twin = next((k for k in kept if self._compatible(k, state, bound)), None)
            if twin is None:
                kept.append(state)
                queue += [(state, c) for c in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = twin
                self._fold(twin, state)
                queue += [(k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in kept and (k, c) not in queue]

    def _compatible(self, a: int, b: int, bound: float) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = self.visits[a], self.visits[b]
            most = bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            if abs(self.ends[a] / na - self.ends[b] / nb) > most:
                return False
            for c in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(c, 0) / na - self.uses[b].get(c, 0) / nb) > most:
                    return False
            todo += [(self.next[a][c], t) for c, t in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, t in self.next[b].items():
                self.uses[a][c] = self.uses[a].get(c, 0) + self.uses[b][c]
                if c in self.next[a]:
                    todo.append((self.next[a][c], t))
                else:
                    self.next[a][c] = t

    def bits(self, s: str) -> float:
        """Mean bits per character that the automaton needs for ``s`` (lower: likelier)."""
        total, at = 0.0, 0
        for c in s:
            symbol = _CLASSES.get(c, c)
            used = self.uses[at].get(symbol, 0) if at is not None else 0
            visits = self.visits[at] if at is not None else 0
            total -= math.log2((used + 0.1) / (visits + 1.0))
            at = self.next[at].get(symbol) if at is not None else None
        return total / max(1, len(s))


@dataclass(frozen=True)
class SecretFinder:
    """Base patterns plus learnt formats: (automaton, most bits and least length of its own kind)."""

    formats: tuple[tuple[FormatAutomaton, float, int], ...] = ()
    ordinary: FormatAutomaton | None = None

    def spans(self, text: str | None) -> list[tuple[str, int, int, int]]:
        """All spans by start, then by kind in the order of ``KINDS``, learnt ones last."""
        found = base_spans(text or "")
        if self.formats and text:
            shortest = min(least for _, _, least in self.formats)
            extra = [(LEARNT, m.start(), m.end(), m.start()) for m in _free_candidates(text, found, shortest) if self._is_credential(m.group())]
            found += extra
        return sorted(found, key=lambda s: (s[1], (*KINDS, LEARNT).index(s[0]), s[2]))

    def _is_credential(self, s: str) -> bool:
        own = [bits for automaton, most, least in self.formats if len(s) >= least and (bits := automaton.bits(s)) <= most]
        return bool(own) and min(own) < self.ordinary.bits(s) - MARGIN_BITS

    def column(self, text: Column | str) -> Column:
        """Array of ``kind``, ``start``, ``end`` (exclusive) and ``value_start``;
        empty for null and empty texts."""
        finder = self

        @F.arrow_udf(_SPANS)
        def secrets(texts: pa.Array) -> pa.Array:
            rows = [[dict(zip(("kind", "start", "end", "value_start"), s, strict=True)) for s in finder.spans(t.as_py())] for t in texts]
            fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())]
            return pa.array(rows, pa.list_(pa.struct(fields)))

        return secrets(text)

    def redacted(self, text: Column | str, mask: str = "[secret]") -> Column:
        """The text with every secret's value replaced by ``mask``; null stays null."""
        finder = self

        @F.arrow_udf("string")
        def without_secrets(texts: pa.Array) -> pa.Array:
            def clean(t: str | None) -> str | None:
                parts, at = [], 0
                for _, _, end, start in sorted(finder.spans(t), key=lambda s: s[3]):
                    if start >= at:
                        parts += [t[at:start], mask]
                    at = max(at, end)
                return t if not parts else "".join(parts) + t[at:]

            return pa.array([clean(t.as_py()) for t in texts], pa.string())

        return without_secrets(text)


def _sampled(docs: DataFrame, text_col: str, strings_of: Callable[[str], Iterable[tuple[str, str]]], kinds: Sequence[str], most: int) -> dict[str, list[str]]:
    """Per kind, the ``most`` different strings with the smallest hashes in all documents.

    Each task keeps only its own smallest, which hold all that can be among
    the smallest of the table.
    """

    def rank(value: str) -> int:
        return xxhash.xxh64_intdigest(value) >> 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, set[str]] = defaultdict(set)
        for batch in batches:
            for t in batch.column(0):
                for kind, value in strings_of(t.as_py() or ""):
                    if len(value) <= LONGEST_STRING:
                        found[kind].add(value)
            for kind, values in found.items():
                if len(values) > most:
                    found[kind] = set(heapq.nsmallest(most, values, key=rank))
        rows = [(kind, value, rank(value)) for kind, values in found.items() for value in values]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["kind", "value", "rank"])

    strings = stage(docs.select(text_col).mapInArrow(work, "kind string, value string, rank long").distinct(), "secret-strings")
    return {kind: [r["value"] for r in strings.where(F.col("kind") == kind).orderBy("rank", "value").limit(most).collect()] for kind in kinds}


def learn_formats(docs: DataFrame, text_col: str = "text", sample_strings: int = SAMPLE_STRINGS) -> SecretFinder:
    """Infer credential formats from the base spans of all documents, with at
    most ``sample_strings`` different strings of a kind, each of ``LONGEST_STRING``
    characters at most.

    A kind with fewer than ``MIN_STRINGS`` strings gives no automaton; without
    any the finder keeps to the base patterns.
    """
    labelled = _sampled(docs, text_col, lambda text: ((k, text[v:e]) for k, _, e, v in base_spans(text)), KINDS, sample_strings)
    formats = []
    for kind in KINDS:
        if len(labelled[kind]) >= MIN_STRINGS:
            automaton = FormatAutomaton(labelled[kind])
            own = sorted(automaton.bits(s) for s in labelled[kind])
            formats.append((automaton, own[int(0.95 * (len(own) - 1))], min(map(len, labelled[kind]))))
    if not formats:
        return SecretFinder()
    shortest = min(least for _, _, least in formats)
    others = _sampled(docs, text_col, lambda text: (("", m.group()) for m in _free_candidates(text, base_spans(text), shortest)), [""], sample_strings)
    return SecretFinder(tuple(formats), FormatAutomaton(others[""]))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the base spans and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", learn_formats(docs).column("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != LEARNT)
    return found.select("doc_id", *map(of, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
