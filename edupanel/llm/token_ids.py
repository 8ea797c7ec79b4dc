"""Token ids of whole texts, many texts at a time."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How vocabularies with marked word ends cut a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
# ASCII and the Latin-1 letters: one case rule, nothing to normalise.
_PLAIN = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ]*")
# Other texts are encoded in parts that end before white space.
_PART = re.compile(r"(?s).{1,20000}[^ \n]*")
_GROUP_CHARS = 1 << 20

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_CLASS = np.full(256, _MARK, dtype=np.uint8)
_CLASS[np.frombuffer(b"\t\n\r ", np.uint8)] = _SPACE
_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_CLASS[ord("a") : ord("z") + 1] = _LETTER
_CLASS[128:] = _LETTER
_NEW_LINE = np.uint8(ord("\n"))


def _word_lines(data: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Lower-case plain text with each word on its own line, and where the
    words end in ``data``, which must end in three line breaks."""
    kind = _CLASS[data]
    following = np.append(kind[1:], _SPACE)
    ends = (kind != following) | (kind == _DIGIT)

    # An apostrophe that opens a word takes the letters of a contraction with it.
    quotes = np.flatnonzero(data == ord("'"))
    quotes = quotes[(quotes == 0) | (kind[quotes - 1] != _MARK)]
    first, second = data[quotes + 1], data[quotes + 2]
    short = np.isin(first, np.frombuffer(b"stmd", np.uint8))
    long = (np.isin(first, np.frombuffer(b"rv", np.uint8)) & (second == ord("e"))) | ((first == ord("l")) & (second == ord("l")))
    ends[quotes[short | long]] = False
    ends[quotes[short] + 1] = True
    ends[quotes[long] + 2] = True

    ends &= kind != _SPACE
    lines = np.insert(np.where(kind == _SPACE, _NEW_LINE, data), np.flatnonzero(ends & (following != _SPACE)) + 1, _NEW_LINE)
    return lines.tobytes(), np.flatnonzero(ends)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of texts, for tokenizers that never join characters across a
    space or line break.

    Where the vocabulary marks word ends, plain texts are put one word to a
    line and merged together, with the line break in place of the mark; the
    ids are those of the tokenizer, at less than half its time.  All other
    texts go through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._added = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = None
        with open(tokenizer_file, encoding="utf-8") as f:
            settings = json.load(f)
        normalizers = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        cuts = [p.get("pattern", {}).get("Regex") for p in (settings["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if settings["model"].get("end_of_word_suffix") == WORD_END and "Lowercase" in normalizers and WORD_PATTERN in cuts:
            self._use_word_lines()

    def _use_word_lines(self) -> None:
        byte = _byte_characters()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        ranks = {}
        for token, i in vocabulary.items():
            body = token.removesuffix(WORD_END) or token
            self._ends_word[i] = body != token
            ranks[bytes(byte[c] for c in body) + b"\n" * (body != token)] = i
        self._words = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def _is_plain(self, text: str) -> bool:
        if self._words is None or not _PLAIN.fullmatch(text):
            return False
        lower = text.lower()
        return not any(a in lower for a in self._added)

    def _encode_plain(self, texts: list[str]) -> Iterator[bytes]:
        parts = [t.lower().encode() for t in texts]
        lines, word_ends = _word_lines(np.frombuffer(b"\n".join([*parts, b"\n\n"]), np.uint8))
        ids = self._words.encode_to_numpy(lines.decode(), disallowed_special=()).astype("<u4")
        after_word = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        stops = after_word[np.searchsorted(word_ends, np.cumsum([len(p) + 1 for p in parts]))]
        data, start = ids.tobytes(), 0
        for stop in (4 * stops).tolist():
            yield data[start:stop]
            start = stop

    def _encode_other(self, text: str) -> bytes:
        encoded = self._tokenizer.encode_batch_fast(_PART.findall(text), add_special_tokens=False)
        return b"".join(np.array(e.ids, dtype="<u4").tobytes() for e in encoded)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        at = 0
        while at < len(texts):
            start, chars = at, 0
            while at < len(texts) and chars < _GROUP_CHARS:
                chars += len(texts[at])
                at += 1
            group = texts[start:at]
            plain = [self._is_plain(t) for t in group]
            merged = self._encode_plain([t for t, p in zip(group, plain, strict=True) if p]) if any(plain) else iter(())
            for text, p in zip(group, plain, strict=True):
                yield next(merged) if p else self._encode_other(text)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker, kept from task to task."""
    return TextEncoder(tokenizer_file)
