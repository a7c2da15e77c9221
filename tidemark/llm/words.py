"""Words of UTF-8 texts as NumPy arrays, for functions that run on Arrow batches.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Each word gets a 64-bit hash of its bytes, so n-grams can be compared, counted
and looked up without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# White space and ASCII punctuation, for words without the marks around them.
PUNCTUATION = SPACES.copy()
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True

# Texts are handled in pieces of about this many bytes, so that a task's memory
# follows its longest document and not the size of its Arrow batch.
SLICE_BYTES = 4 << 20
HASH_SPAN = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64; kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, HASH_SPAN + 4096), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


@dataclass
class Words:
    """Words of several texts: byte positions in ``data``, hashes, and the first word of each text."""

    data: np.ndarray      # uint8, all texts joined
    offsets: np.ndarray   # byte offset of each text, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray     # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
        return self.spans(self.starts, self.ends, fold_case)

    def spans(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit hash of the bytes in each of these ascending spans, which don't overlap."""
        values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        out = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            begin = starts[at]
            stop = max(at + 1, int(np.searchsorted(ends, begin + HASH_SPAN, side="right")))
            span = values[self.data[begin:ends[stop - 1]]]
            span *= _power_table(_BASE, len(span))[:len(span)]
            sums = np.empty(len(span) + 1, dtype=np.uint64)
            sums[0] = 0
            np.cumsum(span, out=sums[1:])
            low, high = starts[at:stop] - begin, ends[at:stop] - begin
            out[at:stop] = (sums[high] - sums[low]) * _power_table(_BASE_INVERSE, len(span) + 1)[low]
            at = stop
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and each text's offset; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, between: np.ndarray = SPACES) -> Words:
    """Find the words of each text: what lies between bytes that ``between`` marks."""
    data, offsets = text_bytes(texts)
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def windows(values: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` values inside one text, and the first run of each text.

    ``first`` holds the index of each text's first value, and the number of values.
    A text with fewer than ``n`` values has no run.
    """
    counts = np.maximum(np.diff(first) - n + 1, 0)
    starts = np.concatenate(([0], np.cumsum(counts)))
    if len(values) < n or not starts[-1]:
        return np.zeros(0, np.uint64), starts
    total = np.zeros(len(values) - n + 1, dtype=np.uint64)
    for k in range(n):
        total *= np.uint64(0xD1342543DE82EF95)
        total += values[k:len(values) - n + 1 + k]
    keep = np.repeat(first[:-1], counts) + np.arange(starts[-1]) - np.repeat(starts[:-1], counts)
    return mix(total[keep]), starts


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of ``column``, and one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
