"""Vectorised words and shingles of Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and shingles are represented by 64-bit hashes;
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time; a longer text is handled whole, in blocks of this size.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Words(NamedTuple):
    """Words of several texts: those of text i are [offsets[i], offsets[i + 1]) of the other arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 1 << 21)
_INVERSE_POWERS = _powers(_BASE_INVERSE, 1 << 21)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str | int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text, so that memory does not follow the batch size."""
    for batch in batches:
        _, offsets = flat_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def _range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, which ascend and do not overlap. Ranges longer than a block are summed by parts."""
    out = np.zeros(len(starts), np.uint64)
    room = len(_POWERS) - 1
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + room, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        if high - low <= room:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(values[data[low:high]] * _POWERS[: high - low], out=sums[1:])
            a, b = starts[first:last] - low, ends[first:last] - low
            out[first:last] = (sums[b] - sums[a]) * _INVERSE_POWERS[a]
        else:
            total = np.zeros(1, np.uint64)
            for at in range(low, high, room):
                part = values[data[at : min(high, at + room)]]
                total = mix(total + np.sum(part * _POWERS[: len(part)], keepdims=True))
            out[first] = total[0]
        first = last
    return mix(out ^ (ends - starts).astype(np.uint64))


def words(texts: pa.Array, lower: bool = True) -> Words:
    """All words of the texts, with A-Z taken as a-z if `lower`."""
    data, offsets = flat_bytes(texts)
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = _range_hashes(data, starts, ends, _LOWER_VALUES if lower else _BYTE_VALUES)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` consecutive words of each text, in order, and the texts' offsets among them.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], sizes)
    left = np.repeat(offsets[1:], sizes) - at
    out = np.full(len(at), width, np.uint64)
    short = left < width
    for k in range(width):
        if short.any():
            more = np.flatnonzero(left > k)
            out[more] = out[more] * _BASE + hashes[at[more] + k]
        else:
            out = out * _BASE + hashes[at + k]
    out[short] += left[short].astype(np.uint64)
    return mix(out), out_offsets


def unique(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. Sorting is several times as fast as the hash table of ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and the texts' new offsets."""
    parts = [unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    out_offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)]).astype(np.int64)
    return (np.concatenate(parts) if parts else values[:0]), out_offsets
