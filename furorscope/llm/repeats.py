"""Remove byte strings that occur more than once anywhere in a collection.

Every string of `LENGTH` bytes holds an anchor: the `ANCHOR` bytes with the
least hash in it. Equal strings have equal anchors at the same place, so only
bytes around anchors that occur again can belong to a repeated string. Those
surroundings are laid under each other by anchor, and equal strings are then
found column by column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furorscope.llm.components import stored
from furorscope.llm.words import _BASE, _BASE_INVERSE, _BYTE_VALUES, _INVERSE_POWERS, _POWERS, _powers, flat_bytes, mix, slices

LENGTH, ANCHOR = 200, 100
#: Bytes before an anchor that a string which holds it may begin with.
BEFORE = LENGTH - ANCHOR
#: Surroundings of one anchor that are compared in one task. Those of more frequent anchors are dealt out by string.
LARGEST_GROUP = 10_000


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def find_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor of a text of at least `LENGTH` bytes, with hash and end of its surroundings."""
    size = len(data)
    powers, inverse = (_POWERS, _INVERSE_POWERS) if size < len(_POWERS) else (_powers(_BASE, size + 1), _powers(_BASE_INVERSE, size + 1))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:size], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: size - ANCHOR + 1])
    least = np.zeros(len(hashes) + BEFORE, np.uint64)
    least[BEFORE : len(hashes)] = _extreme(hashes, BEFORE + 1, np.minimum)
    at = np.flatnonzero(_extreme(least, BEFORE + 1, np.maximum) == hashes)
    first, end = np.maximum(at - BEFORE, 0), np.minimum(at + LENGTH, size)
    around = mix((sums[end] - sums[first]) * inverse[first] + (at - first).astype(np.uint64))
    return hashes[at].view(np.int64), at, around.view(np.int64), end


def anchors(docs: DataFrame) -> DataFrame:
    """``anchor``, ``around``, ``id``, ``at`` and ``end`` for each anchor of ``docs`` (``id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = flat_bytes(batch.column(1))
            ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
            for i in np.flatnonzero(np.diff(offsets) >= LENGTH).tolist():
                hashes, at, around, end = find_anchors(data[offsets[i] : offsets[i + 1]])
                parts.append((hashes, around, np.full(len(at), ids[i]), at.astype(np.int32), end.astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)], ["anchor", "around", "id", "at", "end"])

    return docs.mapInArrow(run, "anchor long, around long, id long, at int, end int")


def _rows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place where a string may begin around an anchor, hashes of the strings there, a row for each; which are whole; and the rows' first bytes' places."""
    at, raw = table.column("at").to_numpy(), table.column("bytes").to_pylist()
    before = np.minimum(at, BEFORE)
    laid = b"".join([bytes(BEFORE - b) + x + bytes(LENGTH + b - len(x)) for b, x in zip(before.tolist(), raw, strict=True)])
    data = np.frombuffer(laid, np.uint8).reshape(-1, BEFORE + LENGTH)
    sums = np.zeros((len(data), BEFORE + LENGTH + 1), np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _POWERS[: BEFORE + LENGTH], axis=1, out=sums[:, 1:])
    column = np.arange(BEFORE + 1)
    sizes = np.array([len(x) for x in raw])
    whole = (column >= (BEFORE - before)[:, None]) & (column + LENGTH <= (BEFORE - before + sizes)[:, None])
    anchor = table.column("anchor").to_numpy().view(np.uint64)[:, None]
    return mix((sums[:, LENGTH:] - sums[:, : BEFORE + 1]) ^ anchor), whole, at - BEFORE


def _spans(ids: np.ndarray, first: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    """``id``, ``first`` and ``end`` of the runs of strings that occur again."""
    edges = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), (_, after) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    arrays = [ids[row], (first[row] + begin).astype(np.int32), (first[row] + after - 1 + LENGTH).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["id", "first", "end"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of rows that come sorted by anchor."""

    def spans(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        strings, whole, first = _rows(table)
        again = np.zeros(whole.shape, bool)
        for k in range(BEFORE + 1):
            rows = np.flatnonzero(whole[:, k])
            order = rows[np.argsort(strings[rows, k])]
            same = np.flatnonzero(strings[order[1:], k] == strings[order[:-1], k])
            again[order[same], k] = again[order[same + 1], k] = True
        return _spans(table.column("id").to_numpy(), first, again)

    held: list[pa.RecordBatch] = []
    for whole_batch in batches:
        for at in range(0, whole_batch.num_rows, 4000):
            batch = whole_batch.slice(at, 4000)
            keys = batch.column(0).to_numpy()
            changes = np.flatnonzero(np.append(held[-1].column(0)[-1].as_py() if held else keys[0], keys[:-1]) != keys)
            if len(changes):
                cut = int(changes[-1])
                if held or cut:
                    yield spans([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            held.append(batch)
    if held:
        yield spans(held)


def _deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``string``, ``id`` and ``first`` for every whole string around the anchors."""
    for whole_batch in batches:
        for at in range(0, whole_batch.num_rows, 2000):
            batch = whole_batch.slice(at, 2000)
            strings, whole, first = _rows(batch)
            row, column = np.nonzero(whole)
            arrays = [strings[row, column].view(np.int64), batch.column("id").to_numpy()[row], (first[row] + column).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["string", "id", "first"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """``id``, ``first`` and ``end`` of byte ranges of ``docs`` (``id``, ``text``) that repeated strings cover. Ranges may overlap."""
    found = anchors(docs)
    frequent = found.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1").select("anchor")
    found = stored(found.join(frequent, "anchor"), "anchors")
    same = found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min_by(F.struct("id", "at"), F.struct("id", "at")).alias("one"))
    same = stored(same, "surroundings")
    equal = found.join(same.where("n > 1").select("anchor", "around"), ["anchor", "around"])
    first = F.greatest(F.col("at") - BEFORE, F.lit(0))
    equal = equal.select("id", first.alias("first"), "end").where(F.col("end") - F.col("first") >= LENGTH)

    groups = same.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    places = same.select("anchor", "one.id", "one.at").join(groups, "anchor")
    text = F.encode("text", "UTF-8")
    start = F.greatest(F.col("at") - BEFORE, F.lit(0))
    cut = F.substring(text, start + 1, F.col("at") - start + LENGTH)
    around = docs.join(places, "id").select("anchor", "id", "at", "size", cut.alias("bytes"))
    around = stored(around, "contexts")
    usual = around.where(F.col("size") <= LARGEST_GROUP).drop("size").repartition("anchor").sortWithinPartitions("anchor")
    strings = around.where(F.col("size") > LARGEST_GROUP).drop("size").mapInArrow(_deal_out, "string long, id long, first int")
    again = strings.groupBy("string").agg(F.count("*").alias("_n")).where("_n > 1").select("string")
    hot = strings.join(again, "string").select("id", "first", (F.col("first") + LENGTH).alias("end"))
    return equal.union(usual.mapInArrow(_compare, "id long, first int, end int")).union(hot)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` and ``kept_bytes`` for each row of ``docs``.

    A byte of the UTF-8 text is removed if a string of `LENGTH` bytes that also
    begins anywhere else covers it, be it in the same text or across an overlap
    with itself. All copies go, the first included. ``spans`` are the removed
    runs as ``first`` and ``end``; ``kept_bytes`` is what remains, which may
    cut characters apart. Null is an empty text. Ids are distinct integers.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    ranges = find_repeats(plain).groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = flat_bytes(batch.column(1))
            spans, kept = [], []
            for i, found in enumerate(batch.column(2).to_pylist()):
                own = data[offsets[i] : offsets[i + 1]]
                cover = np.zeros(len(own) + 1, np.int32)
                for r in found or ():
                    cover[r["first"]] += 1
                    cover[r["end"]] -= 1
                gone = np.cumsum(cover[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.pad(gone, 1).astype(np.int8))).tolist()
                spans.append([{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(own[~gone].tobytes())
            kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            arrays = [batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "spans", "kept_bytes"])

    schema = "doc_id long, n_bytes long, spans array<struct<first: long, end: long>>, kept_bytes binary"
    return plain.join(ranges, "id", "left").select("id", "text", "ranges").mapInArrow(run, schema)
