"""Near duplicates by a multi-index Hamming join of MinHash signatures, confirmed on the full sets.

A document is its set of word shingles. Its signature has `PARTS` numbers of 8
bits, cut into chunks of `CHUNK`. By the pigeonhole principle, two signatures
that differ in fewer than twice as many numbers as there are chunks have a
chunk that differs in one number at most. So each chunk is indexed once for
every number that may be wrong, without that number, and such pairs meet in at
least one bucket. Pairs that just reach the usual similarity of 0.8 and differ
in more numbers still meet all but once in 70,000 times.

Buckets may be huge. So a bucket's members are first linked to its least one
only. Buckets that this leaves in parts are gathered into clusters, whose members
are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from furorscope.llm.components import connect, stored
from furorscope.llm.words import distinct, mix, shingles, slices, words
from furorscope.operators.broadcast import bounded_broadcast

PARTS, CHUNK = 128, 8
#: Signatures of a pair with the wanted similarity differ in at most so many numbers more than expected, in standard deviations.
DEVIATIONS = 5
#: Members of a cluster that are compared with each other in one go.
BLOCK = 256

_ODD = mix(np.arange(1, PARTS + 1, dtype=np.uint64)) | np.uint64(1)
_MASK = mix(np.arange(1001, PARTS + 1001, dtype=np.uint64))


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of `PARTS` bytes for each set, none of which may be empty."""
    out = np.empty((len(offsets) - 1, PARTS), np.uint8)
    for k in range(PARTS):
        least = np.minimum.reduceat((values ^ _MASK[k]) * _ODD[k], offsets[:-1])
        out[:, k] = mix(least) >> np.uint64(56)
    return out


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``size``, ``digest`` and ``signature`` of each document's set; the last two are null for an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = words(batch.column(1))
            values, offsets = distinct(*shingles(found.hashes, found.offsets, width))
            full = np.flatnonzero(np.diff(offsets))
            digests: list[bytes | None] = [None] * batch.num_rows
            parts: list[bytes | None] = [None] * batch.num_rows
            if len(full):
                for i, row in zip(full.tolist(), signatures(values, np.append(offsets[full], offsets[-1])), strict=True):
                    digests[i], parts[i] = xxh3_128_digest(values[offsets[i] : offsets[i + 1]]), row.tobytes()
            arrays = [batch.column(0), pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "size", "digest", "signature"])

    return docs.mapInArrow(run, "id long, size long, digest binary, signature binary")


def bucket_keys(rows: np.ndarray) -> np.ndarray:
    """For each signature a key for every chunk and number of it that may differ."""
    parts = rows.astype(np.uint64).reshape(len(rows), -1, CHUNK)
    place = np.arange(PARTS, dtype=np.uint64).reshape(-1, CHUNK)
    each = mix(parts + (place << np.uint64(8)) + np.uint64(1))
    return mix(each.sum(axis=2, keepdims=True) - each + place).reshape(len(rows), PARTS).view(np.int64)


def index(sets: DataFrame) -> DataFrame:
    """``key`` and ``id`` for each bucket that a set is in.

    Signatures are small next to their keys, so they are spread before the keys are made.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                keys = bucket_keys(np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(-1, PARTS))
                ids = np.repeat(part.column(0).to_numpy(), PARTS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], ["key", "id"])

    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sets.select("id", "signature").repartition(partitions).mapInArrow(run, "key long, id long")


def full_sets(rows: DataFrame, width: int) -> DataFrame:
    """``id``, ``to`` and ``own``, the sorted hashes of the text's shingles, for ``id``, ``to`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            found = words(batch.column(2))
            values, offsets = distinct(*shingles(found.hashes, found.offsets, width))
            own = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(own, pa.binary())], ["id", "to", "own"])

    return rows.select("id", "to", "text").mapInArrow(run, "id long, to long, own binary")


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
    return bool(100 * shared >= percent * (len(x) + len(y) - shared))


def confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(k)] for k in (2, 3)]
            kept = [similar(x, y, percent) for x, y in zip(*sets, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    wanted = bounded_broadcast(pairs.select(F.col("a").alias("id"), F.col("b").alias("to")))
    others = bounded_broadcast(pairs.select(F.col("b").alias("id")).distinct())
    left = full_sets(docs.join(wanted, "id"), width)
    right = full_sets(docs.join(others, "id").withColumn("to", F.col("id")), width)
    both = left.join(right.select("to", F.col("own").alias("other")), "to")
    return both.select(F.col("id").alias("a"), F.col("to").alias("b"), "own", "other").mapInArrow(run, "a long, b long")


def _named(frame: DataFrame, labels: DataFrame, column: str, name: str) -> DataFrame:
    """``frame`` with the component of ``column``, which is itself if ``labels`` doesn't have it."""
    own = labels.select(F.col("id").alias(column), F.col("component").alias("_label"))
    return frame.join(own, column, "left").withColumn(name, F.coalesce("_label", column)).drop("_label")


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs that no chain of links joins so far."""
    return _named(_named(pairs, labels, "a", "_a"), labels, "b", "_b").where("_a != _b").drop("_a", "_b")


def compare_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links between members of a cluster that are in different components so far.

    ``members`` has ``cluster``, ``id``, ``component``, ``signature`` and
    ``own``. A cluster is cut into blocks of about `BLOCK` rows, and each pair
    of blocks is a group of its own, so that a large cluster is spread over many
    tasks. Signatures that differ too much rule out most pairs; the full sets
    decide on the others.
    """
    differ = 1 - percent / 100
    most = round(PARTS * differ + DEVIATIONS * (PARTS * differ * (1 - differ)) ** 0.5)
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("_n"))
    own = F.pmod(F.xxhash64("id"), F.col("_n"))
    other = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    dealt = members.join(sizes, "cluster").withColumn("_own", own).withColumn("_other", other)
    group = F.xxhash64("cluster", F.least("_own", "_other"), F.greatest("_own", "_other"))
    dealt = dealt.select(group.alias("_group"), "id", "component", "signature", "own")

    def links(table: pa.Table) -> Iterator[tuple[int, int]]:
        ids, components = table.column(1).to_pylist(), table.column(2).to_numpy().copy()
        rows = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint8).reshape(-1, PARTS)
        sets = [np.frombuffer(x, np.uint64) for x in table.column(4).to_pylist()]
        for i in range(len(ids) - 1):
            near = np.flatnonzero(components[i + 1 :] != components[i]) + i + 1
            near = near[np.count_nonzero(rows[near] != rows[i], axis=1) <= most]
            for k in near.tolist():
                if components[k] != components[i] and similar(sets[i], sets[k], percent):
                    components[components == components[k]] = components[i]
                    yield ids[i], ids[k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            groups = batch.column(0).to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            for a, b in pairwise(bounds):
                if held and a < b and held[-1].column(0)[0].as_py() != groups[a]:
                    yield pairs(held)
                    held = []
                if a < b:
                    held.append(batch.slice(a, b - a))
        if held:
            yield pairs(held)

    def pairs(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = np.array([*links(pa.Table.from_batches(held))], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

    return dealt.repartition("_group").sortWithinPartitions("_group").mapInArrow(run, "a long, b long")


def link_sets(sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of the ``sets``, no two of which are equal, that are linked with one of a smaller id."""
    keys = index(sets)
    least = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("_max")).where("b != _max").drop("_max")
    shared = stored(keys.join(least, "key"), "buckets")
    star = stored(shared.where("id != b").select(F.col("id").alias("a"), "b").distinct(), "pairs")

    first = star.groupBy("a").agg(F.min("b").alias("b"))
    links = stored(confirm(first, docs, width, percent), "links")
    labels = connect(links)
    rest = stored(_apart(star.join(first, ["a", "b"], "left_anti"), labels), "pairs")
    links = stored(links.union(confirm(rest, docs, width, percent)), "links")
    labels = connect(links)

    members = _named(shared.select("key", "id"), labels, "id", "component")
    split = members.groupBy("key").agg(F.min("component").alias("_x"), F.max("component").alias("_y")).where("_x != _y")
    open_pairs = stored(shared.join(split.select("key"), "key").select(F.col("id").alias("a"), "b").distinct(), "pairs")
    clusters = _named(open_pairs.select(F.col("a").alias("id")).distinct(), connect(open_pairs), "id", "cluster")
    clusters = stored(clusters, "clusters")
    members = _named(clusters, labels, "id", "component").join(sets, "id")
    unresolved = bounded_broadcast(clusters.select("id"))
    own = full_sets(docs.join(unresolved, "id").withColumn("to", F.col("id")), width).select("id", "own")
    return connect(links.union(compare_blocks(members.join(own, "id"), percent)))


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` of their union; A-Z count as a-z. A text with fewer words
    is one shingle; one without words, or null, is linked with nothing.
    ``component_id`` is the least id that links lead to, and ``kept`` marks the
    document that has it. Equal texts are linked. Ids are integers; rows
    with the same id are taken for one document each time.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(shingle_sets(plain, width), "sets")
    unique = sets.where("size > 0").groupBy("digest").agg(F.min("id").alias("first"), F.first("signature").alias("signature"))
    unique = stored(unique, "unique")
    labels = link_sets(unique.select(F.col("first").alias("id"), "signature"), plain, width, percent)
    named = _named(unique.select("digest", "first"), labels, "first", "component")
    out = sets.select("id", "size", "digest").join(named.select("digest", "component"), "digest", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
