"""Token counts that follow edits without encoding whole documents again.

A document is cut after white space into leaves of about ``LEAF_CHARS``
characters.  Token counts of the leaves are summed up in a binary tree, kept
beside the text.  An edit marks only the leaves it touches, joined with a
neighbour where it removed the white space between them; the marked leaves of
many documents are then encoded together and the sums above them updated.
Counts are those of a whole encoding, for tokenizers that never join
characters across a space or line break.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.llm.staging import stage
from edupanel.llm.token_ids import TextEncoder, text_encoder

LEAF_CHARS = 512
_CUT = re.compile(r"[ \n]")
_TREE = pa.struct([("ends", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])
_TREE_DDL = "struct<ends:array<int>,sums:array<int>>"


def leaf_ends(text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Where each leaf ends; a run without white space is never cut."""
    ends: list[int] = []
    while not ends or ends[-1] < len(text):
        cut = _CUT.search(text, (ends[-1] if ends else 0) + leaf_chars)
        ends.append(cut.end() if cut else len(text))
    return ends


class TokenTree:
    """Leaf ends and a heap of token sums; the root is ``sums[1]``."""

    def __init__(self, ends: list[int], sums: list[int]):
        self.ends, self.sums = ends, sums
        self._touched: set[int] = set()

    @classmethod
    def build(cls, texts: list[str], encoder: TextEncoder) -> Iterator[TokenTree]:
        """A tree for each text; the leaves of all are encoded together."""
        all_ends = [leaf_ends(t) for t in texts]
        leaves = [t[a:b] for t, ends in zip(texts, all_ends, strict=True) for a, b in zip([0, *ends], ends, strict=False)]
        encoded = encoder.encode(leaves)
        for ends in all_ends:
            yield cls(ends, cls._heap([len(next(encoded)) // 4 for _ in ends]))

    @staticmethod
    def _heap(counts: list[int]) -> list[int]:
        width = 1 << (len(counts) - 1).bit_length()
        sums = [0] * width + counts + [0] * (width - len(counts))
        for i in range(width - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return sums

    @property
    def tokens(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, count: int) -> None:
        i = leaf + len(self.sums) // 2
        change = count - self.sums[i]
        while change and i:
            self.sums[i] += change
            i //= 2

    def edit(self, text: str, at: int, removed: int, inserted: str) -> str:
        """The text with ``removed`` characters at ``at`` replaced; the leaves
        touched keep their old sums until ``recount``."""
        at = min(max(at, 0), len(text))
        stop = min(at + max(removed, 0), len(text))
        last = len(self.ends) - 1
        first, end = (min(bisect_right(self.ends, p), last) for p in (at, max(at, stop - 1)))
        while first and text[self.ends[first - 1] - 1] not in " \n":
            first -= 1
        start = self.ends[first - 1] if first else 0
        region = text[start:at] + inserted + text[stop : self.ends[end]]
        while end < last and region and region[-1] not in " \n":
            region += text[self.ends[end] : self.ends[end + 1]]
            end += 1
        change = len(inserted) - (stop - at)
        for leaf in range(first + 1, end + 1):
            self._set(leaf, 0)
        self._touched = self._touched.difference(range(first + 1, end + 1)) | {first}
        self.ends[first : end + 1] = [start + len(region)] * (end + 1 - first)
        self.ends[end + 1 :] = [e + change for e in self.ends[end + 1 :]]
        return text[:at] + inserted + text[stop:]

    def _split_long_leaves(self, text: str) -> None:
        """Cut edited leaves that outgrew twice their size, so that later edits
        there encode little again, and drop empty ones."""
        starts = [0, *self.ends[:-1]]
        if all(self.ends[leaf] - starts[leaf] <= 2 * LEAF_CHARS for leaf in self._touched):
            return
        ends, counts, touched, half = [], [], set(), len(self.sums) // 2
        for leaf, (start, end) in enumerate(zip(starts, self.ends, strict=True)):
            if leaf in self._touched:
                cuts = [start + e for e in leaf_ends(text[start:end])]
                touched.update(range(len(ends), len(ends) + len(cuts)))
                ends += cuts
                counts += [0] * len(cuts)
            elif end > start:
                ends.append(end)
                counts.append(self.sums[half + leaf])
        self.ends, self.sums, self._touched = ends, self._heap(counts), touched

    @staticmethod
    def recount(texts: list[str], trees: list[TokenTree], encoder: TextEncoder) -> list[int]:
        """Bring the sums of edited trees up to date with their texts; how many
        characters of each were encoded."""
        for text, tree in zip(texts, trees, strict=True):
            tree._split_long_leaves(text)
        touched = [(tree, leaf, text[tree.ends[leaf - 1] if leaf else 0 : tree.ends[leaf]]) for text, tree in zip(texts, trees, strict=True) for leaf in sorted(tree._touched)]
        chars = dict.fromkeys(map(id, trees), 0)
        for (tree, leaf, region), ids in zip(touched, encoder.encode([r for _, _, r in touched]), strict=True):
            tree._set(leaf, len(ids) // 4)
            chars[id(tree)] += len(region)
        for tree in trees:
            tree._touched.clear()
        return [chars[id(tree)] for tree in trees]


def token_tree(text: Column | str, tokenizer_file: str) -> Column:
    """The tree of every text; a null text is an empty one."""

    @F.arrow_udf(_TREE_DDL)
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(tokenizer_file)
        for texts in batches:
            trees = TokenTree.build([t.as_py() or "" for t in texts], encoder)
            yield pa.array([{"ends": t.ends, "sums": t.sums} for t in trees], _TREE)

    return build(text)


def apply_edits(docs: DataFrame, tokenizer_file: str, text_col: str = "text", tree_col: str = "token_tree", edits_col: str = "edits") -> DataFrame:
    """Apply each row's edits and bring its token tree up to date.

    ``edits_col`` is an array of ``at``, ``removed`` and ``inserted``, applied
    in order, each to the text the previous one left; positions beyond the
    text are moved to its end.  Null edits, and a null text, change nothing.
    Adds ``n_tokens_before``, ``n_tokens`` and ``n_encoded_chars``; rows are
    independent of each other and other columns stay.
    """
    ddl = f"struct<text:string,tree:{_TREE_DDL},before:long,tokens:long,encoded:long>"
    kind = pa.struct([("text", pa.string()), ("tree", _TREE), ("before", pa.int64()), ("tokens", pa.int64()), ("encoded", pa.int64())])

    @F.arrow_udf(ddl)
    def update(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = text_encoder(tokenizer_file)
        for texts, trees, edits in batches:
            edited, before = [], []
            now = [TokenTree(t["ends"], t["sums"]) for t in trees.to_pylist()]
            for text, tree, changes in zip(texts.to_pylist(), now, edits.to_pylist(), strict=True):
                before.append(tree.tokens)
                for e in (changes or []) if text is not None else []:
                    if e is not None:
                        text = tree.edit(text, e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                edited.append(text)
            encoded = TokenTree.recount([t or "" for t in edited], now, encoder)
            out = [
                {"text": text, "tree": {"ends": tree.ends, "sums": tree.sums}, "before": n, "tokens": tree.tokens, "encoded": chars}
                for text, tree, n, chars in zip(edited, now, before, encoded, strict=True)
            ]
            yield pa.array(out, kind)

    names = {"n_tokens_before": "before", "n_tokens": "tokens", "n_encoded_chars": "encoded"}
    updated = docs.withColumn("_updated", update(text_col, tree_col, edits_col))
    kept = [c for c in docs.columns if c not in (text_col, tree_col, edits_col, *names)]
    return updated.select(*kept, F.col("_updated.text").alias(text_col), F.col("_updated.tree").alias(tree_col), *(F.col(f"_updated.{v}").alias(k) for k, v in names.items()))


def counts_after_edits(edited: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token counts before and after the ``edits`` of documents whose trees are
    first built and stored beside them."""
    stored = stage(edited.withColumn("token_tree", token_tree("text", tokenizer_file)), "token-trees")
    return apply_edits(stored, tokenizer_file).drop("text", "token_tree")
