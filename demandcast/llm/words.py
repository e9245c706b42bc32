"""Words of whole texts as NumPy arrays, one Arrow batch at a time.

A word is a maximal run of bytes other than space and the controls 9 to 13;
A to Z are lower-cased first, all other bytes stay as they are. Hashes are 64
bits wide and depend on the word alone, so every task gives a word the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BATCH_CHARS = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    n_texts: int
    text: np.ndarray  # index of the text that holds each word
    start: np.ndarray  # byte offsets into ``data``
    end: np.ndarray
    data: np.ndarray  # lower-cased bytes of all texts
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.text, minlength=self.n_texts)

    def spelled(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column laid end to end, and each text's offsets (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array) -> Words:
    """Split and hash the words of a string column."""
    raw, offsets = text_bytes(column)
    data = _LOWER[raw]
    inside = _IS_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    cuts = edges[(edges > 0) & (edges < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # one text ends and the next begins within a run
    first[cuts], last[cuts - 1] = True, True
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(column), text, start, end, data, _hash(data, inside, start, end))


def _hash(data: np.ndarray, inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.zeros(0, np.uint64)
    terms = _BYTE_CODES[data] * _powers(_BASE, len(data))
    terms[~inside] = 0
    sums = np.add.reduceat(terms, start)
    return mix(sums * _powers(_BASE_INVERSE, len(data))[start] + (end - start).astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text: text index and hash, sorted by both.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    counts = words.counts
    ends = np.cumsum(counts)
    position = np.arange(len(words.text)) - (ends - counts)[words.text]
    left = counts[words.text] - position
    keep = (left >= size) | (position == 0)
    at = np.flatnonzero(keep)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = left[at] > k
        part = np.zeros(len(at), np.uint64)
        part[there] = words.hash[at[there] + k]
        total = mix(total * _BASE + part)
    text = words.text[at]
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    return text[new], total[new]


def slices(batches: Iterator[pa.RecordBatch], column: str, chars: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``chars`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chars, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
