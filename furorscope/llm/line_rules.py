"""Line-first cleaning: drop bad lines, then drop the texts that lost too much.

Every line is judged on its own: by symbols, capitals and end punctuation, as
a navigation bar, and as boilerplate. What passes stays in order. A text that
loses more than a given share of its characters is rejected as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from furorscope.llm.frames import map_texts
from furorscope.llm.words import _BYTE_VALUES, _range_hashes, flat_bytes, shingles, unique, words


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the verdict on a text."""

    #: Symbols, and exclamation marks in pairs, per character that is no white space.
    max_symbol_share: float = 0.1
    #: Capitals among the letters A-Z and a-z, in lines with at least `min_letters` of them.
    max_capital_share: float = 0.6
    min_letters: int = 8
    #: A line with this many words needs a sentence mark somewhere.
    unpunctuated_words: int = 25
    #: Separators (``|``) per word that make a line a navigation bar.
    max_separator_share: float = 0.3
    #: The share of its characters that a text may lose.
    max_lost_share: float = 0.5
    #: Words that a text needs, and the share of them in repeated 5-word windows that it may have, in percent.
    min_words: int = 10
    max_repeated_percent: int = 20


#: Phrases of notices that stand on many pages and say nothing of the text.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "privacy policy",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
)

FIELDS = [
    *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("n_lines_removed", T.LongType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("clean_text", T.StringType()),
]


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _flags(b"#*$%&|<>")
_CAPITALS = _flags(bytes(range(65, 91)))
_SMALL = _flags(bytes(range(97, 123)))
_MARKS = _flags(b".!?:;,\"'")
_WORD_START_OF_CODE_POINT = np.array([b & 0xC0 != 0x80 and b != 0x20 and not 9 <= b <= 13 for b in range(256)])


def _sums(flags: np.ndarray) -> np.ndarray:
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def per(sums: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What running sums gained in each range."""
    return sums[end] - sums[first]


def _repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a 5-word window found at least twice in it."""
    counts = np.diff(offsets)
    windows, at = shingles(hashes, offsets, 5)
    sizes = np.diff(at)
    owner = np.repeat(np.arange(len(counts)), sizes)
    usable = np.repeat(counts >= 5, sizes)
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    first = (np.arange(len(windows)) - np.repeat(at[:-1], sizes) + np.repeat(offsets[:-1], sizes))[repeated & usable]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + 5, -1)
    covered = _sums(np.cumsum(cover[:-1]) > 0)
    return covered[offsets[1:]] - covered[offsets[:-1]]


def judge(texts: pa.Array, rules: LineRules) -> list[pa.Array]:
    data, offsets = flat_bytes(texts)
    found = words(texts, lower=False)
    n_words = np.diff(found.offsets)
    chars, symbols = _sums(_WORD_START_OF_CODE_POINT[data]), _sums(_SYMBOLS[data])
    pairs = np.zeros(len(data), bool)
    if len(data) > 1:
        pairs[1:] = (data[1:] == 33) & (data[:-1] == 33)
    noise = _sums(_SYMBOLS[data] | pairs)
    capitals, small, marks, bars = (_sums(t[data]) for t in (_CAPITALS, _SMALL, _MARKS, _flags(b"|")))

    breaks = np.flatnonzero(data == 10)
    starts = unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[owner + 1])
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    line_words = np.searchsorted(found.starts, ends) - np.searchsorted(found.starts, starts)

    order = np.lexsort((hashes := _range_hashes(data, starts, ends, _BYTE_VALUES), owner))
    again = np.zeros(len(starts), bool)
    again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again &= line_words > 0
    n_again = np.bincount(owner[again], minlength=len(n_words))

    size = np.maximum(per(chars, starts, ends), 1)
    letters = per(capitals, starts, ends) + per(small, starts, ends)
    bad = per(noise, starts, ends) > rules.max_symbol_share * size
    bad |= (letters >= rules.min_letters) & (per(capitals, starts, ends) > rules.max_capital_share * letters)
    bad |= (line_words >= rules.unpunctuated_words) & (per(marks, starts, ends) == 0)
    bad |= (line_words > 2) & (per(bars, starts, ends) > rules.max_separator_share * line_words)
    notice = re.compile("|".join(map(re.escape, BOILERPLATE)).encode(), re.IGNORECASE)
    raw = data.tobytes()
    for m in notice.finditer(raw):
        bad[np.searchsorted(starts, m.start(), "right") - 1] = True
    bad |= again
    bad &= line_words > 0

    n_chars = per(chars, offsets[:-1], offsets[1:])
    lost = np.bincount(owner[bad], weights=size[bad], minlength=len(n_words))
    repeats = _repeated_words(found.hashes, found.offsets)
    failed = (n_words < rules.min_words) | (100 * repeats > rules.max_repeated_percent * n_words)
    kept = ~failed & (lost <= rules.max_lost_share * n_chars)

    clean: list[str | None] = texts.to_pylist()
    n_bad = np.bincount(owner[bad], minlength=len(n_words))
    for i in np.flatnonzero(n_bad):
        a, b = np.searchsorted(owner, [i, i + 1])
        clean[i] = "\n".join(raw[starts[k] : ends[k]].decode() for k in range(a, b) if not bad[k])
    numbers = (n_words, n_chars, per(symbols, offsets[:-1], offsets[1:]), n_again, repeats)
    return [
        *(pa.array(x.astype(np.int64)) for x in numbers),
        pa.array(failed),
        pa.array(n_bad.astype(np.int64)),
        pa.array(kept),
        pa.array(clean, pa.string()),
    ]


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with its counts, the verdict ``kept`` and the remaining lines as ``clean_text``.

    A null or empty text has no words and is not kept; its ``clean_text`` is
    what it was. Repeated rows get the same verdict each. Columns of ``docs``
    named like a new column are replaced.
    """
    return map_texts(docs, text, FIELDS, lambda texts: judge(texts, rules))
