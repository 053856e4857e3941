"""Benchmark items inside long documents, found by MinHash and confirmed on all shingles.

A document holds an item if it has at least a given share of the item's
distinct word shingles, however long the document is. Items are partitioned by
size. An item's sketch is the start of its shingles in the order of their
hashes, just long enough for its partition that a document which misses all of
it can't have enough of the others. So the search by sketches loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furorscope.llm.frames import map_texts
from furorscope.llm.words import distinct, shingles, unique, words

#: Text of the items that are sent to the executors at a time.
BLOCK_BYTES = 32_000_000

MATCHES = T.ArrayType(
    T.StructType([T.StructField(n, T.LongType()) for n in ("item_id", "n_shared", "n_shingles")])
)
_ARROW_MATCHES = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "n_shared", "n_shingles")]))


class Items(NamedTuple):
    """A block of items: the shingles of item i are [offsets[i], offsets[i + 1]) of `shingles`."""

    ids: list[int]
    shingles: np.ndarray
    offsets: np.ndarray
    sketch: np.ndarray
    sketch_item: np.ndarray


def sketch_length(size: int, threshold: float) -> int:
    """Shingles in the sketch of an item whose partition ends at `size`, the next power of two."""
    upper = 1 << max(0, int(size) - 1).bit_length()
    return min(size, int((1 - threshold) * upper + 1e-9) + 1)


def build_items(ids: list[int], texts: list[str | None], width: int, threshold: float) -> Items:
    found = words(pa.array(texts, pa.string()))
    values, offsets = distinct(*shingles(found.hashes, found.offsets, width))
    own = [np.arange(a, a + sketch_length(b - a, threshold)) for a, b in zip(offsets[:-1], offsets[1:], strict=True) if b > a]
    at = np.concatenate(own) if own else np.zeros(0, np.int64)
    order = np.argsort(values[at], kind="stable")
    return Items(ids, values, offsets, values[at][order], (np.searchsorted(offsets, at, "right") - 1)[order])


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[int], list[str | None]]]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_id).cast("long"), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += 4 * len(row[1] or "")
        if size > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _find(texts: pa.Array, items: Items, width: int, threshold: float) -> list[list[dict]]:
    found = words(texts)
    values, offsets = shingles(found.hashes, found.offsets, width)
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    if not len(values) or not len(items.sketch):
        return out
    first = np.searchsorted(items.sketch, values)
    hits = np.flatnonzero(items.sketch[np.minimum(first, len(items.sketch) - 1)] == values)
    last = np.searchsorted(items.sketch, values[hits], "right")
    counts = last - first[hits]
    ends = np.cumsum(counts)
    entry = np.arange(counts.sum()) - np.repeat(ends - counts, counts) + np.repeat(first[hits], counts)
    doc = np.repeat(np.searchsorted(offsets, hits, "right") - 1, counts)
    pairs = unique(doc * len(items.ids) + items.sketch_item[entry])
    before, own = -1, values[:0]
    for d, i in zip((pairs // len(items.ids)).tolist(), (pairs % len(items.ids)).tolist(), strict=True):
        if d != before:
            before, own = d, unique(values[offsets[d] : offsets[d + 1]])
        wanted = items.shingles[items.offsets[i] : items.offsets[i + 1]]
        at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
        shared = int(np.count_nonzero(own[at] == wanted))
        if shared >= threshold * len(wanted) - 1e-9:
            out[d].append({"item_id": items.ids[i], "n_shared": shared, "n_shingles": len(wanted)})
    return out


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """``docs`` with ``matches``: the items that each text holds, with shared and all distinct shingles.

    Words are compared with A-Z in lower case. A text with fewer than ``width``
    words has its whole sequence as its only shingle, so a very short item
    matches only a text that says nothing else. Null and empty texts and items
    match nothing. Items with the same text are all reported. A column named
    ``matches`` is replaced.

    Items are read in blocks of bounded size, and each block is compared with
    all documents in the same pass over them.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(build_items(*block, width, threshold)) for block in _blocks(items, item_id, item_text)]

    def compute(texts: pa.Array) -> list[pa.Array]:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for block in blocks:
            for own, more in zip(out, _find(texts, block.value, width, threshold), strict=True):
                own.extend(more)
        return [pa.array(out, _ARROW_MATCHES)]

    return map_texts(docs, text, [T.StructField("matches", MATCHES)], compute)
