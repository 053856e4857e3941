"""Toxic texts, told from ordinary ones by how well zstandard dictionaries shorten them.

Two dictionaries are made from labelled texts. That of ordinary text is trained
by zstandard. That of toxic text holds the strings that stand in many toxic
passages and in hardly any ordinary one. A window of a text, a word with the
spaces around it, is compressed with each of them; the bytes that the toxic
dictionary saves are the window's gain. A logistic curve, fitted to labelled
texts that the dictionaries were not made from, turns a text's gains into a score.
"""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furorscope.llm.frames import map_texts
from furorscope.llm.words import unique

#: Bytes of the strings that are counted, and of the text before them that tells one passage from another.
GRAM, CONTEXT = 5, 8
#: A toxic string stands in so many different passages of toxic text, and is so many times as frequent there.
MIN_PASSAGES, MIN_RATIO = 3, 30.0
ORDINARY_BYTES, TOXIC_BYTES = 60_000, 16_000
#: A window in a text without spaces is cut to so many bytes on each side of the string that it holds.
REACH = 48

#: A phrase in both dictionaries. It stands around a window, as zstandard stores very short inputs as they are.
FRAME = bytes(range(200, 240))
_PLAIN = bytes(32 if b in (*range(9, 14), 32) else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = np.uint64(20)

FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]


@dataclass(frozen=True)
class Model:
    """The two dictionaries, the strings that make a window worth comparing, and the curve's weights.

    The weights are for the two largest gains of a text and for a text without gains.
    """

    ordinary: bytes
    toxic: bytes
    strings: tuple[int, ...]
    weights: tuple[float, float, float]


def _plain(texts: list[str]) -> tuple[bytes, np.ndarray]:
    """All texts in one, in small ASCII letters, with a space around each; and where each begins."""
    parts = [t.encode() for t in texts]
    starts = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return (b" " + b" ".join(parts) + b" ").translate(_PLAIN), starts


def _grams(data: np.ndarray) -> np.ndarray:
    """The strings of ``GRAM`` bytes as numbers, one from each byte on."""
    n = max(0, len(data) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for k in range(GRAM):
        out = (out << np.uint64(8)) | data[k : k + n]
    return out


def _passages(texts: list[str], among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Strings, if given only those ``among`` these, and in how many different passages each stands.

    Copies of a passage count once, as the bytes before a string are the same in them.
    """
    seen = []
    for at in range(0, len(texts), 200):
        data = np.frombuffer(b" " * CONTEXT + _plain(texts[at : at + 200])[0], np.uint8)
        grams = _grams(data[CONTEXT:])
        before = np.zeros(len(grams), np.uint64)
        for k in range(CONTEXT):
            before = (before + data[k : k + len(grams)] + np.uint64(1)) * _SPREAD
        both = (grams << np.uint64(24)) | (before >> np.uint64(40))
        seen.append(unique(both if among is None else both[np.isin(grams, among)]))
    found = unique(np.concatenate(seen)) >> np.uint64(24)
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
    return found[first], np.diff(np.append(first, len(found)))


def _toxic_strings(toxic: list[str], ordinary: list[str]) -> np.ndarray:
    grams, counts = _passages(toxic)
    grams, counts = grams[counts >= MIN_PASSAGES], counts[counts >= MIN_PASSAGES]
    found, times = _passages(ordinary, grams)
    elsewhere = np.zeros(len(grams))
    elsewhere[np.searchsorted(grams, found)] = times
    sizes = [1 + sum(map(len, x)) for x in (toxic, ordinary)]
    return grams[counts / sizes[0] >= MIN_RATIO * (elsewhere + 0.5) / sizes[1]]


def toxic_dictionary(toxic: list[str], wanted: np.ndarray) -> bytes:
    """Stretches of toxic text that hold ``wanted`` strings, the most frequent last, each for a string that no other has."""
    stretches: Counter[bytes] = Counter()
    for text in toxic:
        raw, _ = _plain([text])
        hits = np.flatnonzero(np.isin(_grams(np.frombuffer(raw, np.uint8)), wanted))
        parts = np.split(hits, np.flatnonzero(np.diff(hits) > GRAM) + 1) if len(hits) else []
        stretches.update({raw[p[0] : p[-1] + GRAM] for p in parts})
    covered: set[int] = set()
    chosen: list[bytes] = []
    size = 0
    known = set(wanted.tolist())
    for part in sorted(stretches, key=lambda p: (-stretches[p], len(p), p)):
        new = (set(_grams(np.frombuffer(part, np.uint8)).tolist()) & known) - covered
        if new and size + len(part) <= TOXIC_BYTES:
            covered |= new
            chosen.append(part)
            size += len(part)
    return b"".join(reversed(chosen))


def ordinary_dictionary(ordinary: list[str]) -> bytes:
    """Trained by zstandard on pieces of the texts; few texts are their own dictionary."""
    raw, _ = _plain(ordinary)
    if len(raw) <= 20 * ORDINARY_BYTES:
        return raw[:ORDINARY_BYTES]
    pieces = [raw[i : i + 256] for i in range(0, len(raw), 256)]
    return zstandard.train_dictionary(ORDINARY_BYTES, pieces, k=64, d=8, steps=4, threads=1).as_bytes()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    shape = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=17, chain_log=17, search_log=9, min_match=3, target_length=32,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    words = zstandard.ZstdCompressionDict(content + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=shape)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=shape)


class Gains:
    """Finds what the toxic dictionary saves in the windows of texts that hold a toxic string."""

    def __init__(self, ordinary: bytes, toxic: bytes, strings: tuple[int, ...]):
        self.shorten = _compressor(ordinary), _compressor(toxic)
        self.known = np.zeros(1 << int(_TABLE_BITS), bool)
        self.known[self._places(np.array(strings, np.uint64))] = True
        self.seen: dict[bytes, int] = {}

    @staticmethod
    def _places(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> (np.uint64(64) - _TABLE_BITS)

    def _gain(self, window: bytes) -> int:
        if window not in self.seen:
            if len(self.seen) > 100_000:
                self.seen.clear()
            framed = FRAME + window + FRAME[:9]
            ordinary, toxic = (len(c.compress(framed)) for c in self.shorten)
            self.seen[window] = ordinary - toxic
        return self.seen[window]

    def of(self, texts: list[str]) -> np.ndarray:
        """For each text the largest gains of two different windows, 0 if there are none."""
        out = np.zeros((len(texts), 2))
        raw, starts = _plain(texts)
        data = np.frombuffer(raw, np.uint8)
        hits = np.flatnonzero(self.known[self._places(_grams(data))])
        spaces = np.flatnonzero(data == 32)
        word = np.searchsorted(spaces, hits, "right") - 1
        first, last = spaces[word], spaces[np.minimum(word + 1, len(spaces) - 1)] + 1
        inside = hits + GRAM <= last
        first, last = np.maximum(first, hits - REACH)[inside], np.minimum(last, hits + REACH)[inside]
        new = np.ones(len(first), bool)
        new[1:] = first[1:] >= last[:-1] - 1
        first, last = first[new], last[new]
        owner = np.searchsorted(starts, first + 1, "right") - 1
        best: dict[tuple[int, bytes], int] = {}
        for i, a, b in zip(owner.tolist(), first.tolist(), last.tolist(), strict=True):
            best[i, raw[a:b]] = self._gain(raw[a:b])
        for (i, _), gain in best.items():
            if gain > out[i, 1]:
                out[i] = (gain, out[i, 0]) if gain > out[i, 0] else (out[i, 0], gain)
        return out


def _fit(gains: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a weak pull to zero, by Newton's method."""
    x = np.column_stack([gains, np.ones(len(gains))])
    w, pull = np.zeros(3), np.diag([0.05, 0.05, 0.01])
    for _ in range(50):
        p = _curve(gains, w)
        slope = x.T @ (p - labels) + pull @ w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
    return float(w[0]), float(w[1]), float(w[2])


def _curve(gains: np.ndarray, weights) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(gains @ np.asarray(weights[:2]) + weights[2], -30, 30)))


def train(toxic: list[str], ordinary: list[str]) -> Model | None:
    """A model from labelled texts, or None if there are under four of a kind.

    A quarter of them sets the curve for dictionaries made from the others;
    the model's dictionaries are then made from all.
    """
    if min(len(toxic), len(ordinary)) < 4:
        return None
    toxic, ordinary = (random.Random(7).sample(sorted(x), len(x)) for x in (toxic, ordinary))
    shown, kept_back = zip(*((x[len(x) // 4 :], x[: len(x) // 4]) for x in (toxic, ordinary)), strict=True)
    gains = Gains(*_dictionaries(*shown)).of([*kept_back[0], *kept_back[1]])
    weights = _fit(gains, np.repeat([1.0, 0.0], [len(kept_back[0]), len(kept_back[1])]))
    return Model(*_dictionaries(toxic, ordinary), weights)


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes, tuple[int, ...]]:
    strings = _toxic_strings(toxic, ordinary)
    return ordinary_dictionary(ordinary), toxic_dictionary(toxic, strings), tuple(strings.tolist())


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    most: int = 3_000, longest: int = 20_000,
) -> Model | None:
    """A model from at most ``most`` texts of each kind, of at most ``longest`` characters each.

    ``labels`` has the key and the label, 1 for toxic and 0 for ordinary; other
    labels count as none. Which texts are taken depends on a hash of their
    keys only. Null and empty texts teach nothing.
    """
    kinds = []
    for kind in (1, 0):
        keys = labels.where(F.col(label) == kind).select(key).distinct()
        # `most` rows at most reach the driver and the broadcast.
        chosen = F.broadcast(keys.orderBy(F.xxhash64(key), key).limit(most))
        usable = (F.length(text) > 0) & (F.length(text) <= longest)
        rows = docs.where(usable).select(key, text).join(chosen, key, "left_semi").select(text).limit(2 * most)
        kinds.append([r[0] for r in rows.collect()])
    return train(*kinds)


@lru_cache(maxsize=1)
def _gains(ordinary: bytes, toxic: bytes, strings: tuple[int, ...]) -> Gains:
    """One for all tasks of a Python worker."""
    return Gains(ordinary, toxic, strings)


def score_texts(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on.

    Whole texts are read. A null or empty text gets the score of a text without
    any gain. Without a model every score is 0. Equal texts have equal scores.
    Columns named like a new column are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        if model is None:
            scores = np.zeros(len(texts))
        else:
            gains = _gains(model.ordinary, model.toxic, model.strings).of(texts.fill_null("").to_pylist())
            scores = _curve(gains, model.weights)
        return [pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]

    return map_texts(docs, text, FIELDS, compute)
