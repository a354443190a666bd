"""Words of Arrow text columns as 64-bit hashes, whole batches at a time.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). All texts of a batch are handled in
one set of numpy operations, so no Python code runs per word. Hashes depend on
the bytes alone: the same word has the same hash in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 15
_rng = np.random.Generator(np.random.PCG64(20260302))
_BYTE_VALUE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64)
_PLACE_VALUE = _rng.integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between search terms: all ASCII characters but letters and digits.
NOT_ALPHANUMERIC = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each text starts (plus the end). NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes of each span, A-Z read as a-z if lower. Spans are in order and don't overlap."""
    full = ends > starts
    if not full.all():
        out = np.zeros(len(starts), dtype=np.uint64)
        out[full] = hash_spans(data, starts[full], ends[full], lower)
        return out
    out = np.empty(len(starts), dtype=np.uint64)
    values = _BYTE_VALUE_LOWER if lower else _BYTE_VALUE
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        s, high = (starts[first:last] - low).astype(np.int32), int(ends[last - 1] - low)
        place = np.arange(high, dtype=np.int32)
        place -= np.repeat(s, np.diff(np.append(s, np.int32(high))))
        weight = _PLACE_VALUE[place & 4095]
        if high > 4096 and place.max() > 4095:
            weight *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        weight *= values[data[low:low + high]]
        # Sums from each start to its end, and from there to the next start; the latter are of no use.
        bounds = np.empty(2 * len(s), np.int64)
        bounds[::2], bounds[1::2] = s, ends[first:last] - low
        out[first:last] = np.add.reduceat(np.append(weight, np.uint64(0)), bounds)[::2]
        first = last
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (plus the total).

    `gap` says of each byte value whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = gap[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = True
    before[1:] = space
    after = before[1:].copy()
    after[:-1] = space[1:]
    before[offsets] = True
    after[offsets[offsets > 0] - 1] = True
    starts = np.flatnonzero(before[:-1] & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, lower: bool = True, gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start (plus the total)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, gap)
    return hash_spans(data, starts, ends, lower), first


def owner(first: np.ndarray) -> np.ndarray:
    """For offsets of texts in a flat array, the text that each element belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` words within a text, and the index of each window's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = owner(first)
    at = np.flatnonzero(text[:n] == text[size - 1:])
    h = hashes[at]
    for k in range(1, size):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k])
    return h, at


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text, so that working arrays stay small.

    A single text longer than that makes a batch of its own.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = size[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(size, done + most, side="right")))
            yield batch.slice(first, last - first)
            first = last
