"""Whole Arrow batches of texts as NumPy arrays: words, lines and their 64-bit hashes.

A text column arrives in Python as one UTF-8 buffer with offsets.  The
functions here work on that buffer at once, so no Python code runs per word or
per line.  A span's hash is a polynomial hash of its bytes taken from running
sums, then mixed; it depends on the bytes alone, not on where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

BLANKS = b" \t\n\x0b\x0c\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or of one row with a longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        sums = np.cumsum(lengths.astype(np.int64))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, end - at)
            at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def batch_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with one line break after each, and where each text starts (one more entry than texts).

    NULL counts as the empty text.  ``lower`` lower-cases A-Z only.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    lengths = np.diff(offsets)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(int(starts[-1]), 10, np.uint8)
    if n and offsets[-1] > offsets[0]:
        source = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        keep = np.ones(len(out), bool)
        keep[starts[1:] - 1] = False
        out[keep] = source
    return (_LOWER[out] if lower else out), starts


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the worker's next batch."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + (n >> 3), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``data[start:end]`` for every span."""
    up, down = _powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:-1])])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def spans_between(data: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs free of the separator bytes."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    inside = np.concatenate([[False], ~table[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all blank-separated words in order, and per text the position of its first word (one more entry than texts)."""
    data, at = batch_bytes(texts, lower)
    starts, ends = spans_between(data, BLANKS)
    return span_hashes(data, starts, ends), np.searchsorted(starts, at)


def shingles(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``size``-word shingle hashes of every text, and where each text's begin.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    n = len(first) - 1
    counts = np.diff(first)
    total = len(word_hashes)
    owner = np.repeat(np.arange(n), counts)
    value = np.zeros(total, np.uint64)
    left = first[1:][owner] - np.arange(total)  # words from here to the end of the text
    for k in range(size):
        part = np.zeros(total, np.uint64)
        part[:total - k] = word_hashes[k:]
        value = np.where(left > k, mix(value * _BASE + part + _U(k + 1)), value)
    keep = (left >= size) | ((left == counts[owner]) & (counts[owner] < size))
    value = value[keep]
    ends = np.cumsum(np.bincount(owner[keep], minlength=n))
    sets = [np.unique(value[s:e]) for s, e in zip(np.concatenate([[0], ends])[:-1], ends)]
    return (np.concatenate(sets) if sets else value), np.cumsum([0, *map(len, sets)])
