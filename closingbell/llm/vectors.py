"""Vectorised hashing of words, word windows and byte windows in Arrow batches.

All functions work on the UTF-8 bytes of many documents at once, so a task's
cost is a few array passes and no Python object exists per word.  A word is a
run of bytes other than the space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if len(have) <= 1 << 22:
            _powers[int(base)] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def batches_of(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        at = 0
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    buf = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buf[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(buf: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word."""
    word = ~SEPARATOR[buf]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[edges] = word[edges]
    edges = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    last[edges] = word[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def _sums(values: np.ndarray, base: np.uint64) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), dtype=np.uint64, out=out[1:])
    return out


def word_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # whole words of about a megabyte at a time, for long texts
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), "right")))
        low, high = starts[at], ends[stop - 1]
        sums = _sums(_BYTE[buf[low:high]], _BASE)
        s, e = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mix((sums[e] - sums[s]) * _power(_INVERSE, high - low + 1)[s] + (e - s).astype(np.uint64))
        at = stop
    return out


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` successive values (one per start)."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _sums(values, _BASE)
    return mix((sums[length:] - sums[:n]) * _power(_INVERSE, n))


def byte_window_hashes(buf: np.ndarray, length: int) -> np.ndarray:
    return window_hashes(_BYTE[buf], length)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of all windows of ``length`` that lie within one text."""
    ok = np.zeros(int(bounds[-1]) + 1, np.int8)
    fits = bounds[1:] - bounds[:-1] >= length
    np.add.at(ok, bounds[:-1][fits], 1)
    np.add.at(ok, bounds[1:][fits] - length + 1, -1)
    return np.flatnonzero(np.cumsum(ok[:-1], dtype=np.int8))


def anchors(hashes: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Positions of the least hash among ``span`` successive ones, for each start.

    ``starts`` are the places where such a span begins.  The choice depends
    on the hashes in the span alone, so equal texts choose equal places.
    Returns one position per start; ties take the first.
    """
    if not len(starts):
        return starts
    place = np.uint64((1 << 24) - 1)
    out = np.empty(len(starts), np.int64)
    step = 1 << 23
    for a in range(0, len(starts), step):
        part = starts[a : a + step]
        low, high = part[0], part[-1] + span
        best = (hashes[low:high] & ~place) | np.arange(high - low, dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < span:
            best = np.minimum(best[: len(best) - (span - width)], best[span - width :])
        out[a : a + step] = (best[part - low] & place).astype(np.int64) + low
    return out


def owners(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The index of the text that each position lies in."""
    return np.searchsorted(bounds, positions, "right") - 1


def merged(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by windows of ``length`` at sorted ``starts``."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return starts[np.r_[0, gap + 1]], starts[np.r_[gap, len(starts) - 1]] + length
