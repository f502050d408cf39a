"""Vectorised words and shingles of whole texts, for operators that run on Arrow batches.

Texts stay UTF-8 bytes. A word is a run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z counts as a-z. Words are known by a
64-bit hash, shingles by a hash of their words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about two megabytes of text, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, joined, and the n + 1 offsets between them; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the n + 1 offsets of the texts' words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return _hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # about a megabyte at a time, so that a long text needs little memory
        last = max(int(np.searchsorted(ends, starts[first] + (1 << 20))), first + 1)
        lengths = ends[first:last] - starts[first:last]
        at = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        letters = _CODES[data[place + np.repeat(starts[first:last], lengths)]]
        powers = np.cumprod(np.full(int(lengths.max()), _FACTOR))
        out[first:last] = np.add.reduceat(letters * powers[place], at)
        first = last
    return mix(out)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within a text, in order, and the texts' offsets.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    new = np.concatenate([[0], np.cumsum(kept)])
    if not new[-1]:
        return np.zeros(0, np.uint64), new
    at = np.arange(new[-1]) + np.repeat(offsets[:-1] - new[:-1], kept)
    out = np.full(len(at), size, np.uint64)
    for k in range(size):
        out = out * _FACTOR + hashes[np.minimum(at + k, len(hashes) - 1)]
    for i in short:
        value = np.full(1, counts[i], np.uint64)
        for h in hashes[offsets[i]:offsets[i + 1]]:
            value = value * _FACTOR + h
        out[new[i]] = value[0]
    return mix(out), new
