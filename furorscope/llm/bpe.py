"""BPE encoding and decoding that encodes content-defined chunks once.

Texts are cut where a rolling hash of the last bytes says so, so that texts
which share a passage share its chunks wherever it stands. Texts with a common
chunk are brought together, each distinct chunk is encoded once for all texts
of a partition, and joins between chunks are checked by encoding the words around
them as one. Where that differs, what the join separates becomes one again and
is encoded anew, until all joins agree.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furorscope.llm.frames import map_texts
from furorscope.llm.words import _BYTE_VALUES, _INVERSE_POWERS, _POWERS, flat_bytes, mix, slices, unique

#: Bytes that the rolling hash sees, and the mean bytes between cuts.
WINDOW, MEAN_CHUNK = 24, 1024
#: Text bytes encoded at a time: more of them share more words.
SLICE_BYTES = 4_000_000
#: What a Python worker remembers of chunks and words. Beyond that it forgets all chunks, and the words not seen lately.
REMEMBERED_BYTES, REMEMBERED_WORDS = 2_000_000, 120_000
#: Words encoded in one call, as each takes about a kilobyte until it ends.
WORDS_AT_ONCE = 4_000

_WORD = re.compile(r"[ \n]?[^ \n]+|[ \n]")

#: A tokenizer with these parts takes the letters and the punctuation of a plain word as one piece each, in lower case.
PLAIN_WORD = re.compile(r"[ \n]?([A-Za-z]+)([!-&(-/:;=?@\[-`{}~]*)")
LOWER_CASE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECES = [
    {"type": "Split", "pattern": {"Regex": RUNS}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]

FIELDS = [
    T.StructField("token_ids", T.BinaryType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("decoded_text", T.StringType()),
]


def cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start in the bytes of all texts, and each text's first among them.

    A cut lies before the first space or line feed after a place that the
    rolling hash picks, so that it depends on nearby bytes only.
    """
    picked = []
    room = len(_POWERS) - 1
    for low in range(0, len(data), room - WINDOW):
        part = data[low : low + room]
        if len(part) <= WINDOW:
            break
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)], out=sums[1:])
        rolling = mix((sums[WINDOW:] - sums[:-WINDOW]) * _INVERSE_POWERS[: len(part) - WINDOW + 1])
        picked.append(np.flatnonzero(rolling % np.uint64(MEAN_CHUNK) == 0) + low + WINDOW)
    gaps = np.flatnonzero(((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] != 32) & (data[:-1] != 10)) + 1
    at = np.concatenate(picked) if picked else np.zeros(0, np.int64)
    after = np.searchsorted(gaps, at)
    places = gaps[after[after < len(gaps)]]
    starts = unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], places]).astype(np.int64))
    return starts, np.searchsorted(starts, offsets)


def _touching(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for the character before each place, the byte there and the character after it."""
    padded = np.concatenate([np.zeros(4, np.uint8), data, np.zeros(5, np.uint8)])
    out = padded[at + 4].astype(np.uint64)
    open_before, open_after = np.ones(len(at), bool), np.ones(len(at), bool)
    for k in range(4):
        before, after = padded[at + 3 - k], padded[at + 5 + k]
        open_after &= (k == 0) | (after & 0xC0 == 0x80)
        for byte, taken in ((before, open_before), (after, open_after)):
            out = mix(out) + np.where(taken, byte, 0).astype(np.uint64) + np.uint64(1)
        open_before &= before & 0xC0 == 0x80
    return out


def has_plain_words(tokenizer) -> bool:
    """Whether the pieces of a `PLAIN_WORD` can go to the tokenizer's model as they are."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None or tokenizer.post_processor is not None:
        return False
    normalizer, pieces = (json.loads(x.__getstate__()) for x in (tokenizer.normalizer, tokenizer.pre_tokenizer))
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return normalizer.get("normalizers") == LOWER_CASE and pieces.get("pretokenizers") == PIECES and not any(PLAIN_WORD.fullmatch("x" + t) for t in added)


class ChunkEncoder:
    """Encodes and decodes texts by chunks, and remembers what it has encoded.

    A new chunk is put together from its words in the same way: every distinct
    word is encoded once. A join is known by the characters that touch it.
    Without ``decode``, texts are not decoded.
    """

    def __init__(self, path: str, decode: bool = True):
        self.decode = decode
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Without a decoder of its own, a tokenizer decodes ids one by one and puts spaces between them.
        self.decodes_apart = self.tokenizer.decoder is None
        if decode and self.decodes_apart:
            self.tokens = pa.array(self._decode([[i] for i in range(max(self.tokenizer.get_vocab().values()) + 1)]), pa.string())
        self.model = self.tokenizer.model if has_plain_words(self.tokenizer) else None
        self.joins: dict[str, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Forget all words and chunks, but not the tokenizer, which takes longer to read than a small task."""
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, str, str]] = {}
        self.chunk_bytes = 0

    def _known(self, words: list[str]) -> list[bytes]:
        """Ids of each word."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.older_words = {}, self.words
        known, older = self.words, self.older_words
        out = [known.get(w) or older.get(w) for w in words]
        missing = []
        for i, x in enumerate(out):
            if x is None:
                if self.model and (plain := PLAIN_WORD.fullmatch(words[i])):
                    out[i] = array("I", [t.id for piece in plain.groups() if piece for t in self.model.tokenize(piece.lower())]).tobytes()
                else:
                    missing.append(i)
        for at in range(0, len(missing), WORDS_AT_ONCE):
            part = missing[at : at + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)
            for i, x in zip(part, found, strict=True):
                out[i] = array("I", x.ids).tobytes()
        known.update(zip(words, out, strict=True))
        return out

    def _decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def _texts(self, ids: list[bytes]) -> pa.Array:
        """The text that the ids of each text decode to."""
        if not self.decodes_apart:
            return pa.array(self._decode([array("I", x).tolist() for x in ids]), pa.string())
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]), pa.int32())
        tokens = self.tokens.take(pa.array(np.frombuffer(b"".join(ids), np.uint32)))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")

    def _agrees(self, left: str, right: str) -> bool:
        """Whether the two encode to the same ids apart as together; tried once for the characters that touch."""
        key = left[-1] + right[:2]
        if key not in self.joins:
            a, b, both = (x.ids for x in self.tokenizer.encode_batch_fast([left, right, left + right], add_special_tokens=False))
            self.joins[key] = a + b == both
        return self.joins[key]

    def _in_one(self, chunk: str) -> bytes:
        """Ids of a chunk some of whose words have to be encoded in one."""
        parts: list[str] = []
        before = ""
        for word in _WORD.findall(chunk):
            if parts and not self._agrees(before, word):
                parts[-1] += word
            else:
                parts.append(word)
            before = word
        return b"".join(self._known(parts))

    def _encode(self, chunks: list[bytes]) -> dict[bytes, tuple[bytes, str, str]]:
        """Ids, first and last word of each chunk."""
        data = np.frombuffer(b"".join(chunks), np.uint8)
        ends = np.cumsum([len(c) for c in chunks])
        starts = unique(np.concatenate([[0], ends[:-1], np.flatnonzero((data == 32) | (data == 10))]))
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        words = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
        names, index = words.dictionary.to_pylist(), words.indices.to_numpy()
        last = np.searchsorted(starts, ends)
        first = np.concatenate([[0], last[:-1]])

        keys = pa.array(_touching(data, starts[1:])).dictionary_encode()
        kind = keys.indices.to_numpy()
        places = np.zeros(len(keys.dictionary), np.int64)
        places[kind] = np.arange(len(kind))
        apart = [self._agrees(names[index[i]], names[index[i + 1]]) for i in places.tolist()]
        broken = np.concatenate([[False], ~np.array(apart, bool)[kind]])
        broken[first] = False
        broken = np.concatenate([[0], np.cumsum(broken)])

        ids = pa.array(self._known(names), pa.large_binary()).take(words.indices)
        bounds, raw = np.frombuffer(ids.buffers()[1], np.int64), (ids.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        out = {}
        for c, a, b in zip(chunks, first.tolist(), last.tolist(), strict=True):
            own = self._in_one(c.decode()) if broken[b] > broken[a] else raw[bounds[a] : bounds[b]]
            out[c] = own, names[index[a]], names[index[b - 1]]
        return out

    def encode(self, texts: pa.Array) -> tuple[list[bytes], pa.Array | None]:
        """The ids of each text as little-endian unsigned 32-bit integers and, if asked to decode, the texts that they decode to."""
        data, offsets = flat_bytes(texts)
        starts, firsts = cuts(data, offsets)
        raw, ends = data.tobytes(), np.append(starts[1:], len(data))
        pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        if self.chunk_bytes > REMEMBERED_BYTES:
            self.chunks, self.chunk_bytes = {}, 0
        new = self._encode([*{c for c in pieces if c not in self.chunks}])
        self.chunks |= new
        self.chunk_bytes += sum(map(len, new))
        out = []
        for a, b in pairwise(firsts.tolist()):
            own = [self.chunks[c] for c in pieces[a:b]]
            if not all(self._agrees(x[2], y[1]) for x, y in pairwise(own)):
                own = [*self._encode([b"".join(pieces[a:b])]).values()]
            out.append(b"".join([x[0] for x in own]))
        return out, self._texts(out) if self.decode else None


#: The last encoder of a Python worker, for all tasks that want the same.
_encoders: dict[tuple[str, bool], ChunkEncoder] = {}


def _encoder(path: str, decode: bool) -> ChunkEncoder:
    if (path, decode) not in _encoders:
        _encoders.clear()
        _encoders[path, decode] = ChunkEncoder(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)), decode)
    return _encoders[path, decode]


def _forget() -> None:
    """Python workers go on to other work, which needs the memory."""
    for encoder in _encoders.values():
        encoder.forget()
    pa.default_memory_pool().release_unused()
    # The C library keeps freed memory for the process unless it is told to return it; not every C library can.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def gather_shared(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with texts that share their least chunk side by side.

    Groups larger than a partition are split by adaptive execution, so copies
    of one text that are a large part of all rows do not meet in one task.
    """
    at, name = docs.columns.index(text), "_least_chunk"
    schema = T.StructType([*docs.schema, T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            data, offsets = flat_bytes(batch.column(at))
            starts, firsts = cuts(data, offsets)
            raw, ends = data.tobytes(), np.append(starts[1:], len(data)).tolist()
            keys = [hash_of(raw[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
            least = [min(keys[a:b], default=0) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], schema.fieldNames())

    from xxhash import xxh3_64_intdigest

    def hash_of(chunk: bytes) -> int:
        return xxh3_64_intdigest(chunk) >> 1

    return docs.mapInArrow(run, schema).hint("rebalance", F.col(name)).drop(name)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and, if asked to ``decode``, ``decoded_text``.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    open, or one sent with ``SparkContext.addFile``. Null counts as an empty
    text, which has no ids and decodes to an empty text. The rows come in
    another order. Columns named like a new column are replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, plain = _encoder(tokenizer, decode).encode(texts)
        columns = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
        return [*columns, plain] if decode else columns

    fields = FIELDS if decode else FIELDS[:2]
    return map_texts(gather_shared(docs, text), text, fields, compute, SLICE_BYTES, _forget)
