"""Near-duplicate passages across documents, by compact windows.

Two passages that are nearly equal have a run of words in common, whose least
length follows from the threshold. The tokens of a text are shingles of half that
length. A Cartesian tree over their hashes gathers all runs whose least hash is
the same token into one compact window. Windows of different documents with
the same token meet, so every common run is found, and what surrounds it in both
is compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furorscope.llm.components import stored
from furorscope.llm.repeats import _extreme
from furorscope.llm.words import shingles, slices, words
from furorscope.operators.broadcast import bounded_broadcast

#: The columns of a passage found.
NAMES = ["doc_id", "first_word", "n_words", "source_id", "source_first_word", "similarity"]
PASSAGE = ", ".join(f"{n} {'double' if n == 'similarity' else 'long'}" for n in NAMES)
WINDOW = "key long, id long, at int, first int, last int"


#: Rows and bytes of tokens that a batch of passages holds at most, but for a single longer passage.
BATCH_ROWS, BATCH_BYTES = 5_000, 4_000_000


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes))
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch], rows: int = 100) -> Iterator[tuple]:
    """The rows of ``batches``, few of them as Python values at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, rows).columns), strict=True)


def common_run(least: int, width: int, threshold: float) -> int:
    """Words in a row that two passages of at least `least` shingles have in common at least, if they reach the threshold.

    Each of the places where they differ costs both of them ``width - 1``
    shingles or more, so that a passage with many has to be long.
    """
    runs = [least]
    for breaks in range(1, least if threshold < 1 else 1):
        lost = (width - 1) * breaks
        shingles_needed = max(least, lost * (1 + threshold) / (1 - threshold))
        runs.append(int(np.ceil(threshold * (shingles_needed + lost) / (breaks + 1) - 1e-9)))
    return max(1, min(runs)) + width - 1


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the least value, first and last place of every compact window of at least `least` values.

    Each passage of that length lies in exactly the windows of its least value.
    Only values that are the least of such a passage are nodes of the tree, as
    all others have shorter windows. Of equal values, the first counts as less.
    """
    lowest = np.zeros(len(values) + least - 1, np.uint64)
    lowest[least - 1 : len(values)] = _extreme(values, least, np.minimum)
    nodes = np.flatnonzero(_extreme(lowest, least, np.maximum) == values).tolist()
    own = values[nodes].tolist()
    first, last, stack = [0] * len(nodes), [len(values) - 1] * len(nodes), []
    for i, value in enumerate(own):
        while stack and own[stack[-1]] > value:
            last[stack.pop()] = nodes[i] - 1
        first[i] = nodes[stack[-1]] + 1 if stack else 0
        stack.append(i)
    at, first, last = np.array(nodes), np.array(first), np.array(last)
    long = last - first + 1 >= least
    return at[long], first[long], last[long]


def windows(docs: DataFrame, run_words: int, least_words: int) -> DataFrame:
    """The compact windows of ``docs`` (``id``, ``text``) for runs of `run_words`. Places are those of words.

    Of a token that follows itself within a run, as in a text that repeats a
    word, one window for each run's length stays.
    """
    width = (run_words + 1) // 2
    least = run_words - width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = words(batch.column(1))
            values, offsets = shingles(found.hashes, found.offsets, width)
            ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
            for i in np.flatnonzero(np.diff(found.offsets) >= least_words).tolist():
                own = values[offsets[i] : offsets[i + 1]]
                at, first, last = compact_windows(own, least)
                order = np.lexsort((at // least, own[at]))
                kept = np.ones(len(at), bool)
                kept[order[1:]] = (own[at[order[1:]]] != own[at[order[:-1]]]) | (np.diff(at[order] // least) != 0)
                at, first, last = at[kept], first[kept], last[kept]
                parts.append((own[at].view(np.int64), np.full(len(at), ids[i]), at, first, last + width - 1))
            if parts:
                kinds = (np.int64, np.int64, np.int32, np.int32, np.int32)
                arrays = [pa.array(np.concatenate(x).astype(t)) for x, t in zip(zip(*parts, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "id", "at", "first", "last"])

    return docs.mapInArrow(run, WINDOW)


def regions(pair: np.ndarray, first: np.ndarray, last: np.ndarray, ahead: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Windows of a pair that touch, as one: pair, first and last place, and how far the other document's are ahead, at least and at most.

    Only windows that are about as far ahead are joined, as passages that touch
    here may lie apart in the other document. Words inserted into a passage of
    the least length move its end by less than half of that length.
    """
    order = np.lexsort((ahead, pair))
    pair, first, last, ahead = (x[order].astype(np.int64) for x in (pair, first, last, ahead))
    group = np.concatenate([[0], np.cumsum((np.diff(pair) != 0) | (np.diff(ahead) > least // 2))])
    order = np.lexsort((first, group))
    pair, first, last, ahead, group = (x[order] for x in (pair, first, last, ahead, group))
    # Every group has its own range of numbers, so that the largest place so far is that of the group.
    apart = group << 32
    reached = np.maximum.accumulate(last + apart)
    starts = np.flatnonzero(np.concatenate([[True], (first + apart)[1:] > reached[:-1] + least]))
    return pair[starts], first[starts], np.maximum.reduceat(last, starts), np.minimum.reduceat(ahead, starts), np.maximum.reduceat(ahead, starts)


def _candidates(asking: DataFrame, hubs: DataFrame, least: int) -> DataFrame:
    """``id``, ``source``, ``first``, ``last``, ``ahead`` and ``most`` of passages to compare."""
    hub = hubs.select("key", F.struct("id", "at", "first", "last").alias("hub"))
    before = F.least(F.col("at") - F.col("first"), F.col("hub.at") - F.col("hub.first"))
    after = F.least(F.col("last") - F.col("at"), F.col("hub.last") - F.col("hub.at"))
    common = asking.join(hub, "key").where(F.col("id") > F.col("hub.id")).select(
        "id",
        F.col("hub.id").alias("source"),
        F.struct((F.col("at") - before).alias("first"), (F.col("at") + after).alias("last"), (F.col("hub.at") - F.col("at")).alias("ahead")).alias("w"),
    )
    names = ["id", "source", "first", "last", "ahead", "most"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = batch.column(2)
            pair = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
            at, *places = regions(pair, *(x.to_numpy() for x in found.flatten().flatten()), least)
            ids = [batch.column(k).take(pa.array(at)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, *(pa.array(x.astype(np.int32)) for x in places)], names)

    pairs = common.groupBy("id", "source").agg(F.collect_list("w").alias("w"))
    return pairs.mapInArrow(run, "id long, source long, first int, last int, ahead int, most int")


def _tokens(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``pair``, ``role``, ``begin`` and ``tokens``, hashes of the tokens in order, of each passage of ``wanted``."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches, 0):
            found = words(batch.column(0))
            values, offsets = shingles(found.hashes, found.offsets, width)
            for i, own in enumerate(batch.column(1)):
                for p in own:
                    p = p.as_py()
                    a, b = max(0, p["first"]), min(p["last"] + 1, int(offsets[i + 1] - offsets[i]))
                    part = (values[offsets[i] + a : offsets[i] + b] >> np.uint64(32)).astype(np.uint32)
                    yield p["pair"], p["role"], a, part.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("pair", pa.int64()), ("role", pa.int32()), ("begin", pa.int32()), ("tokens", pa.binary())]
        yield from batches_of(passages(batches), pa.schema(fields))

    own = wanted.groupBy("id").agg(F.collect_list(F.struct("pair", "role", "first", "last")).alias("wanted"))
    return docs.join(own, "id").select("text", "wanted").mapInArrow(run, "pair long, role int, begin int, tokens binary")


def best_passages(own: np.ndarray, other: np.ndarray, least: int, threshold: float) -> Iterator[tuple[int, int, int, float]]:
    """First and last of the tokens in ``own`` that ``other`` nearly has, their place there and their similarity.

    A token found in the other document counts for a passage and a missing one
    against it, so that a passage ends where it falls below the threshold.
    """
    order = np.argsort(other, kind="stable")
    at = order[np.minimum(np.searchsorted(other, own, sorter=order), len(other) - 1)]
    shared = other[at] == own
    parts = [(0, len(own))]
    while parts:
        a, b = parts.pop()
        sums = np.concatenate([[0], np.cumsum(np.where(shared[a:b], 1 - threshold, -threshold))])
        gains = sums - np.minimum.accumulate(sums)
        end = int(np.argmax(gains))
        first = int(np.argmin(sums[: end + 1]))
        if end - first < least:
            continue
        parts += [(a, a + first), (a + end, b)]
        places = at[a + first : a + end][shared[a + first : a + end]]
        low, high = np.quantile(places, [0.02, 0.98], method="nearest")
        there = other[max(0, int(low) - len(places) // 40) : int(high) + len(places) // 40 + 1]
        both = len(np.intersect1d(own[a + first : a + end], there))
        similarity = both / (len(np.unique(own[a + first : a + end])) + len(np.unique(there)) - both)
        if similarity >= threshold:
            yield a + first, a + end - 1, int(low), similarity


def _compare(plain: DataFrame, pairs: DataFrame, width: int, least: int, threshold: float) -> DataFrame:
    """The passages that candidates hold."""
    pairs = stored(pairs.withColumn("pair", F.xxhash64("id", "source", "first", "ahead")), "passages")
    # A passage can begin before the first run that both have, and end after the last.
    here = pairs.select("pair", F.lit(0).alias("role"), "id", (F.col("first") - least).alias("first"), (F.col("last") + least).alias("last"))
    there = pairs.select("pair", F.lit(1).alias("role"), F.col("source").alias("id"), (F.col("first") + F.col("ahead") - 2 * least).alias("first"), (F.col("last") + F.col("most") + 2 * least).alias("last"))
    tokens = stored(_tokens(plain, here.union(there), width), "tokens")
    other = tokens.where("role = 1").select("pair", F.col("begin").alias("there"), F.col("tokens").alias("other"))
    both = tokens.where("role = 0").join(other, "pair").join(pairs.select("pair", "id", "source"), "pair")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for i, begin, own, source, there, other in rows_of(batches):
            own, other = np.frombuffer(own, np.uint32), np.frombuffer(other, np.uint32)
            if len(other):
                for first, last, at, similarity in best_passages(own, other, least, threshold):
                    yield i, begin + first, last - first + width, source, there + at, similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(found(batches), pa.schema([(n, pa.float64() if n == "similarity" else pa.int64()) for n in NAMES]))

    return both.select("id", "begin", "tokens", "source", "there", "other").mapInArrow(run, PASSAGE)


def hopeful_spans(hashes: np.ndarray, alone: np.ndarray, width: int, least: int, threshold: float) -> Iterator[tuple[int, int]]:
    """First and last tokens of the parts of a text that can hold a passage, given its words and which tokens no other text has.

    Such tokens count against a passage. Where they part it, the other text has
    tokens across the gap that this one lacks, ``width - 1`` at least, unless the
    words beside the gap occur again.
    """
    triples, _ = shingles(hashes, np.array([0, len(hashes)]), 3)
    _, kind, times = np.unique(triples, return_inverse=True, return_counts=True)
    again = np.append(times[kind] > 1, np.ones(len(alone) + 2, bool))
    edges = np.diff(np.concatenate([[0], alone.astype(np.int8), [0]]))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    weights = np.where(alone, -threshold, 1 - threshold)
    weights[begins] -= threshold * (width - 1) * ~(again[begins + width - 4] | again[ends])
    sums = np.concatenate([[0], np.cumsum(weights)])
    # The last place whose sum isn't below that of each first one.
    highest = np.maximum.accumulate(sums[::-1])
    last = len(sums) - 1 - np.searchsorted(highest, sums - 1e-6)
    first = np.flatnonzero(last - np.arange(len(sums)) >= least)
    reached = np.maximum.accumulate(last[first])
    starts = np.flatnonzero(np.concatenate([[True], first[1:] > reached[:-1]])) if len(first) else first
    yield from zip(first[starts].tolist(), (np.append(reached[starts[1:] - 1], reached[-1:]) - 1).tolist(), strict=True)


def _hopeful(plain: DataFrame, ids: DataFrame, width: int, least: int, threshold: float) -> DataFrame:
    """``id``, ``_first`` and ``_last`` of the parts of the documents ``ids`` that can be near copies of others among them."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 200_000):
            found = words(batch.column(1))
            values, offsets = shingles(found.hashes, found.offsets, width)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(offsets)))), pa.array(values.view(np.int64))], ["id", "token"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches, 1, 200_000):
            found = words(batch.column(1))
            values, offsets = shingles(found.hashes, found.offsets, width)
            for i, (own_id, alone) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2), strict=True)):
                own = np.isin(values[offsets[i] : offsets[i + 1]].view(np.int64), alone.values.to_numpy() if alone.is_valid else [])
                for first, last in hopeful_spans(found.hashes[found.offsets[i] : found.offsets[i + 1]], own, width, least, threshold):
                    yield own_id, first, last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(spans(batches), pa.schema([("id", pa.int64()), ("_first", pa.int64()), ("_last", pa.int64())]))

    docs = stored(plain.join(ids, "id").select("id", "text"), "asking")
    every = docs.mapInArrow(tokens, "id long, token long").groupBy("token").agg(F.min("id").alias("id"), F.max("id").alias("_most"))
    alone = every.where("id = _most").groupBy("id").agg(F.collect_list("token").alias("alone"))
    return docs.join(alone, "id", "left").select("id", "text", "alone").mapInArrow(run, "id long, _first long, _last long")


def fewest(passages: list[tuple]) -> Iterator[tuple]:
    """The fewest passages of a document (first word, words, and more) that cover the same words as all."""
    reached, best = -1, None
    for p in sorted(passages):
        if best and p[0] > reached:
            yield best
            reached, best = best[0] + best[1], None
        reached = reached if best else max(reached, p[0])
        if p[0] + p[1] > (best[0] + best[1] if best else reached):
            best = p
    if best:
        yield best


def _fewest(passages: DataFrame) -> DataFrame:
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for own_id, found in rows_of(batches):
            for p in fewest([tuple(x.values()) for x in found]):
                yield own_id, *p

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(kept(batches), pa.schema([(n, pa.float64() if n == "similarity" else pa.int64()) for n in NAMES]))

    return passages.groupBy("doc_id").agg(F.collect_list(F.struct(*NAMES[1:])).alias("found")).mapInArrow(run, PASSAGE)


def exact_copies(plain: DataFrame) -> DataFrame:
    """``id`` and ``source``, the least id with the same text, of every text that isn't the first."""
    digests = plain.select("id", F.md5("text").alias("digest")).where("digest is not null")
    first = digests.groupBy("digest").agg(F.min("id").alias("source"))
    return digests.join(first, "digest").where("id != source").select("id", "source")


def find_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, least_words: int = 50, threshold: float = 0.8
) -> DataFrame:
    """Passages of at least ``least_words`` words that another document of ``docs`` nearly has, too.

    Returns ``doc_id``, ``first_word``, ``n_words``, ``source_id``,
    ``source_first_word`` and ``similarity``, the share of the union of both
    passages' shingles that they have in common. ``source_id`` is a document
    with a lesser id. Each window is compared with the first one of its token,
    and while no passage is found around it, with ever more of those before it.
    So a passage in many documents gives a few rows for each, not one for each
    pair, and the first document with it has none. A text that equals an earlier one is a single
    passage of it, and only the first of them is compared with others. Null and
    short texts have no passages. Ids are distinct integers.
    """
    every = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    copies = bounded_broadcast(stored(exact_copies(every), "exact-copies"))
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    whole = every.join(copies, "id").select(
        F.col("id").alias("doc_id"), F.lit(0).cast("long").alias("first_word"), size.alias("n_words"), F.col("source").alias("source_id"),
        F.lit(0).cast("long").alias("source_first_word"), F.lit(1.0).alias("similarity"),
    ).where(F.col("n_words") >= least_words)
    plain = every.join(copies, "id", "left_anti")
    least = least_words - width + 1
    found = windows(plain, common_run(least, width, threshold), least_words)
    several = found.groupBy("key").agg(F.min("id").alias("_a"), F.max("id").alias("_b"), F.count("*").alias("n")).where("_a != _b")
    shared = stored(found.join(several.select("key", "n"), "key"), "windows")
    place = F.row_number().over(Window.partitionBy("key").orderBy("id", "at"))
    asking, done, upto, out = shared, 0, 1, whole
    while True:
        hubs = shared.where(F.col("n") > done + 1).withColumn("_place", place).where(F.col("_place") <= upto).where(F.col("_place") > done)
        passages = stored(_fewest(_compare(plain, _candidates(asking, hubs, least), width, least, threshold)), "compared")
        out = out.union(passages)
        around = passages.select(F.col("doc_id").alias("id"), F.col("first_word").alias("_from"), (F.col("first_word") + F.col("n_words")).alias("_to"))
        left = asking.where(F.col("n") > upto + 1).alias("w").join(around.alias("p"), F.expr("w.id = p.id and w.at >= p._from and w.at < p._to"), "left_anti")
        asking = stored(left, "windows")
        if upto == 4:
            # Parts with too many words of their own would be compared with all others in vain.
            spans = _hopeful(plain, shared.where(F.col("n") > upto + 1).select("id").distinct(), width, least, threshold)
            asking = stored(asking.alias("w").join(spans.alias("s"), F.expr("w.id = s.id and w.at >= s._first and w.at <= s._last"), "left_semi"), "windows")
        if asking.isEmpty():
            return out.dropDuplicates(["doc_id", "first_word", "n_words", "source_id"])
        done, upto = upto, 4 * upto
