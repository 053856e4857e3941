"""Periodic runs in texts: stretches of words that repeat with a period.

A run of period q is a stretch in which words q apart are identical, as long as
it goes. If it has at least ``MIN_WORDS`` words and two periods, then the stretch
and the same stretch q words later share at least q words, and never fewer than
half of ``MIN_WORDS``. So it is found from equal k-grams of that size: those of 6
words for the shortest periods, of 12 for periods from 12 on, and so on, doubled
each time. A pair of equal k-grams is a seed on the diagonal of its lag, which is
extended word by word; a table of how far each lag is covered keeps seeds on a
finished stretch from being extended again.

Texts of one repeated phrase have very many equal k-grams. Where a k-gram follows
itself within half its length, its text is periodic by itself. Pairs from within
such a chain only find that period or a multiple of it, and a pair without the
first k-gram of a chain continues a stretch that starts earlier. Neither is tried,
so the number of pairs follows the length of the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furorscope.llm.frames import map_texts
from furorscope.llm.words import Words, flat_bytes, mix, words

#: Words that a run has at least.
MIN_WORDS = 12
_FIRST_GRAM = MIN_WORDS // 2

FIELDS = [
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))),
    T.StructField("collapsed_text", T.StringType()),
]


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _seeds(keys: np.ndarray, places: np.ndarray, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of equal k-grams ``least`` to ``most`` words apart, as place and lag, and the places of all that occur again."""
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    again = same[1:] | same[:-1]
    follows = same[:-1] & (np.diff(places, prepend=0) <= size // 2)
    places, group, first = places[again], np.cumsum(~same[:-1])[again], ~follows[again]
    chain, heads = np.cumsum(first), np.flatnonzero(first)

    # The k-grams of one kind lie together on this line, as far apart as in the text.
    line = group * np.int64(places.max(initial=0) + most + 1) + places
    pairs = []
    for near, far in ((-most, -least), (least, most)):
        low = np.searchsorted(line, line[heads] + near)
        counts = np.searchsorted(line, line[heads] + far, "right") - low
        head = np.repeat(heads, counts)
        other = np.arange(len(head)) + np.repeat(low - np.cumsum(counts) + counts, counts)
        tried = (chain[head] != chain[other]) | (np.abs(head - other) == 1)
        pairs.append(np.sort(np.stack([places[head], places[other]])[:, tried], axis=0))
    early, late = np.concatenate(pairs, axis=1)
    return early, late - early, places


def _shared(line: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` and from ``b`` > ``a`` on are equal."""
    done, step = 0, 32
    while True:
        size = min(step, len(line) - b - done)
        if size <= 0:
            return done
        equal = line[a + done : a + done + size] == line[b + done : b + done + size]
        if not equal.all():
            return done + int(np.argmin(equal))
        done, step = done + size, 2 * step


def find_runs(line: np.ndarray) -> list[Run]:
    """All runs of a sequence of numbers, by start and period."""
    size, grams = 1, line.astype(np.uint64)
    while size < _FIRST_GRAM:
        grams = mix(grams[:-1]) * np.uint64(3) + line[size:].astype(np.uint64)
        size += 1
    best: dict[tuple[int, int], int] = {}
    covered: dict[int, int] = {}
    least, places = 1, np.arange(len(grams))
    while len(places) > 1 and 2 * least <= len(line):
        starts, lags, places = _seeds(grams[places], places, size, least, 2 * size - 1)
        # If the words before both are equal, the stretch starts earlier and has a seed there.
        tried = (starts == 0) | (line[starts - 1] != line[starts + lags - 1])
        last = starts + np.maximum(lags, MIN_WORDS - lags) - size
        tried &= last + lags < len(grams)
        starts, lags, last = starts[tried], lags[tried], last[tried]
        # A run's last guaranteed k-gram is equal, too.
        tried = grams[last] == grams[last + lags]
        starts, lags = starts[tried], lags[tried]
        order = np.lexsort((starts, lags))
        for start, lag in zip(starts[order].tolist(), lags[order].tolist(), strict=True):
            if start < covered.get(lag, 0):
                continue
            shared = _shared(line, start, start + lag)
            covered[lag] = start + shared
            if shared + lag >= max(MIN_WORDS, 2 * lag):
                # Multiples of a period span the same stretch.
                best[start, shared + lag] = min(lag, best.get((start, shared + lag), lag))

        # A longer k-gram occurs again only if both its halves do.
        repeated = np.zeros(len(grams) + size, bool)
        repeated[places] = True
        places = np.sort(places[repeated[places + size]])
        longer = np.zeros(max(0, len(grams) - size), np.uint64)
        longer[places] = mix(grams[places]) * np.uint64(5) + grams[places + size]
        least, grams, size = 2 * size, longer, 2 * size
    return sorted((Run(start, length, period) for (start, length), period in best.items()), key=lambda r: (r.start, r.period))


def _repeating(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold a k-gram of the smallest size twice."""
    n = len(hashes) - _FIRST_GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    grams = owner[:n].astype(np.uint64)
    for k in range(_FIRST_GRAM):
        grams = mix(grams) + hashes[k : k + n]
    grams = np.sort((mix(grams) & ~np.uint64(0xFFFFFF)) | (owner[:n].astype(np.uint64) & np.uint64(0xFFFFFF)))
    twice = grams[1:][grams[1:] == grams[:-1]] & np.uint64(0xFFFFFF)
    return np.unique(twice.astype(np.int64))


def _joined(data: np.ndarray, found: Words, offsets: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    chosen = np.flatnonzero(kept)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[found.starts[chosen]] = 1
    edges[found.ends[chosen]] -= 1
    shown = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    owner = np.searchsorted(found.offsets, chosen, "right")
    gaps = found.ends[chosen[:-1][owner[1:] == owner[:-1]]]
    data = data.copy()
    data[gaps], shown[gaps] = 32, True
    sizes = np.concatenate([[0], np.cumsum(shown)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes[offsets]), pa.py_buffer(data[shown])).cast(pa.string())


def examine(texts: pa.Array) -> list[pa.Array]:
    """The runs of each text, and its text without their repetitions."""
    data, offsets = flat_bytes(texts)
    found = words(texts, lower=False)
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    kept = np.ones(len(found.hashes), bool)
    for i in _repeating(found.hashes, found.offsets).tolist():
        first, end = found.offsets[i : i + 2].tolist()
        for run in find_runs(found.hashes[first:end]):
            runs[i].append(run._asdict())
            kept[first + run.start + run.period : first + run.start + run.length] = False
    return [pa.array(runs, pa.list_(_RUN)), _joined(data, found, offsets, kept)]


_RUN = pa.struct([(n, pa.int64()) for n in Run._fields])


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed_text``.

    ``runs`` lists every stretch of at least ``MIN_WORDS`` words and two periods
    that no neighbouring word extends, with its first word's number, its length
    and its smallest period, by start and period. ``collapsed_text`` has the words
    left when each run keeps its first period only, joined by one space. Words are
    compared exactly. A null or empty text has no runs and an empty
    ``collapsed_text``; repeated rows get the same result each. Columns named like
    a new column are replaced.
    """
    return map_texts(docs, text, FIELDS, examine)


def summarize_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each of ``docs``: how many runs it has, the longest, and digests of all runs and of the collapsed text.

    Of runs of the same length the first counts, then that of the smallest
    period; without a run its columns are null. The digests are SHA-256 of a line
    ``start,length,period`` for each run, and of the text.
    """
    found = find_periodic_runs(docs.select(key, text), text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("_top", longest).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_top.start")).alias("start"),
        F.col("_top.length").alias("length"),
        (-F.col("_top.period")).alias("period"),
        F.expr("1000 * _top.length div -_top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
