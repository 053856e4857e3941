"""How two tokenizers cut the same texts: a byte-level one (A) and one of sentence pieces (B).

Texts are shuffled by their whole text, so that each distinct one is tokenised and
aligned once, with the number of its copies as its weight. Neither tokenizer has
a token that goes on from a visible ASCII character to a space, so texts fall into chunks
there, and equal chunks of a block of texts are tokenised and aligned once, too.

Where a token of A and one of B end at the same byte, a group ends. Two tokens
whose bytes overlap are linked. How often each pair of ids is linked in all texts
is counted by block first; the counts then go back to the blocks that hold the
pair, which are of bounded size, and from there to the texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furorscope.llm.words import flat_bytes, slices, unique
from furorscope.session import work_path

#: Text bytes of a block: more of them share more chunks and pairs.
BLOCK_BYTES = 4_000_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

#: A row for each block. ``texts`` and ``chunks`` hold numbers, those of a text or chunk side by side.
BLOCKS = T.StructType(
    [
        T.StructField("block", T.LongType()),
        T.StructField("digests", T.ArrayType(T.BinaryType())),
        T.StructField("groups_sha256", T.ArrayType(T.StringType())),
        T.StructField("text_sizes", T.BinaryType()),
        T.StructField("text_chunks", T.BinaryType()),
        T.StructField("chunk_counts", T.BinaryType()),
        T.StructField("chunk_links", T.BinaryType()),
        T.StructField("pairs", T.ArrayType(T.LongType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones for themselves, then the others."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabularies:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=pieces)
        known = _bytes_of_characters()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(known.get(c, 63) for c in t) for t in tokens]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.b_bytes = [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in names]
        self.space = self.b.piece_to_id("▁")
        self.numbers = np.array([str(i) for i in range(max(len(tokens), len(names)))], object)

    def encode(self, chunks: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and of B for each chunk; a chunk starts with a space, which B puts there itself."""
        texts = [c.decode() for c in chunks]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)
        return a, [ids if text != " " else [self.space] for ids, text in zip(b, texts, strict=True)]


@lru_cache(maxsize=1)
def _vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    """One for all tasks of a Python worker."""
    return Vocabularies(*(p if os.path.exists(p) else SparkFiles.get(os.path.basename(p)) for p in (byte_level, pieces)))


def _spans(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


class Aligned:
    """Distinct chunks with their groups as text, and their links as pairs of ids, those of a chunk side by side."""

    def __init__(self, vocabularies: Vocabularies, chunks: list[bytes]):
        ids = vocabularies.encode(chunks)
        tables = vocabularies.a_bytes, vocabularies.b_bytes
        self.sound = np.array(
            [all(b"".join([t[i] for i in own]) == c for t, own in zip(tables, both, strict=True)) for c, *both in zip(chunks, *ids, strict=True)],
            bool,
        )
        # What either tokenizer changes has no tokens.
        a, b = ([own if ok else [] for own, ok in zip(x, self.sound, strict=True)] for x in ids)
        self.n_a, self.n_b = (np.array([len(own) for own in x], np.int64) for x in (a, b))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        ends_a, ends_b = (np.cumsum(np.array([len(x) for x in t], np.int64)[own]) for t, own in zip(tables, (a, b), strict=True))
        ends = unique(np.concatenate([ends_a, ends_b]))
        self.links = (a[np.searchsorted(ends_a, ends)] << 32) | b[np.searchsorted(ends_b, ends)]
        owner_a, owner_b = (np.repeat(np.arange(len(chunks)), n) for n in (self.n_a, self.n_b))
        self.n_links = np.bincount(owner_a[np.searchsorted(ends_a, ends)], minlength=len(chunks))

        shared = ends_a[np.isin(ends_a, ends_b, assume_unique=True)]
        self.n_groups = np.bincount(owner_a[np.searchsorted(ends_a, shared)], minlength=len(chunks))
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        # A group's tokens of A stand before its tokens of B.
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        written = np.empty(2 * (len(a) + len(b)), object)
        written[2 * place_a], written[2 * place_b] = vocabularies.numbers[a], vocabularies.numbers[b]
        for place, own, last in ((place_a, ends_a, "|"), (place_b, ends_b, ";")):
            written[2 * place + 1] = np.where(np.isin(own, shared, assume_unique=True), last, ",")
        at = 2 * _spans(self.n_a + self.n_b)
        parts = written.tolist()
        self.groups = np.array(["".join(parts[i : max(i, j - 1)]) for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], object)


def _chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of each text, with a space put before it, and where each text's first one is."""
    data, offsets = flat_bytes(texts)
    spaced = np.insert(data, offsets[:-1], 32)
    offsets = offsets + np.arange(len(offsets))
    cuts = np.flatnonzero((spaced[1:] == 32) & (spaced[:-1] > 32) & (spaced[:-1] < 127)) + 1
    starts = unique(np.concatenate([cuts, offsets[:-1]]))
    ends = pa.py_buffer(np.append(starts, len(spaced)))
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(spaced)])
    return pieces.dictionary_encode(), np.searchsorted(starts, offsets)


def align_block(texts: pa.Array, copies: np.ndarray, vocabularies: Vocabularies, block: int) -> dict:
    """A row of ``BLOCKS`` for some distinct texts, none of which is empty."""
    pieces, firsts = _chunks(texts)
    chunk = pieces.indices.to_numpy().astype(np.int64)
    aligned = Aligned(vocabularies, pieces.dictionary.to_pylist())
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    sound = np.bincount(owner[~aligned.sound[chunk]], minlength=len(texts)) == 0
    chunk, owner = chunk[sound[owner]], owner[sound[owner]]
    sizes = np.bincount(owner, minlength=len(texts))
    groups = aligned.groups[chunk].tolist()
    at = _spans(sizes).tolist()
    digests = [hashlib.sha256(";".join(groups[i:j]).encode()).hexdigest() if j > i else "" for i, j in zip(at[:-1], at[1:], strict=True)]

    times = np.bincount(chunk, weights=copies[owner], minlength=len(aligned.groups))
    pairs = unique(aligned.links)
    link = np.searchsorted(pairs, aligned.links)
    counts = np.bincount(link, weights=np.repeat(times, aligned.n_links), minlength=len(pairs))
    return {
        "block": block,
        "digests": [hashlib.sha256(t.encode()).digest() for t in texts.to_pylist()],
        "groups_sha256": digests,
        "text_sizes": sizes.astype(np.int64).tobytes(),
        "text_chunks": chunk.astype(np.uint32).tobytes(),
        "chunk_counts": np.stack([aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links]).astype(np.int64).tobytes(),
        "chunk_links": link.astype(np.uint32).tobytes(),
        "pairs": pairs,
        "counts": counts.astype(np.int64),
    }


def align_texts(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """The distinct texts of ``docs`` aligned in blocks, written to the session's shared folder.

    ``byte_level`` is a file of the tokenizers library, ``pieces`` one of
    sentencepiece; every executor can open them, or they were sent with
    ``SparkContext.addFile``. Names of special tokens are ordinary text.
    """
    schema = pa.schema(
        [(f.name, _ARROW[type(f.dataType)] if not isinstance(f.dataType, T.ArrayType) else pa.list_(_ARROW[type(f.dataType.elementType)])) for f in BLOCKS]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, 0, BLOCK_BYTES):
            row = align_block(batch.column(0), batch.column(1).to_numpy(), _vocabularies(byte_level, pieces), number)
            yield pa.RecordBatch.from_pylist([row], schema)
            number += 1

    texts = docs.where(F.length(text) > 0).groupBy(F.col(text).alias("text")).agg(F.count("*").alias("copies"))
    path = work_path(docs.sparkSession, "aligned")
    texts.mapInArrow(run, BLOCKS).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(BLOCKS).parquet(path)


_ARROW = {T.LongType: pa.int64(), T.BinaryType: pa.binary(), T.StringType: pa.string()}


def count_pairs(blocks: DataFrame) -> DataFrame:
    """How often each id of A (``a``) is linked with each id of B (``b``) in all texts: ``n``, and whether it is ``b``'s ``best``."""
    each = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).where("p.counts > 0")
    totals = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n"))
    totals = totals.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n")
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("pair", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _measure(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """The measures of each text of a block from the counts of its pairs."""
    row = block.to_pylist()[0]
    sizes = np.frombuffer(row["text_sizes"], np.int64)
    chunk = np.frombuffer(row["text_chunks"], np.uint32)
    counts = np.frombuffer(row["chunk_counts"], np.int64).reshape(4, -1)
    link = np.frombuffer(row["chunk_links"], np.uint32)
    known = np.array(row["pairs"], np.int64)
    n, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    at = np.searchsorted(known, pairs["pair"].to_numpy())
    n[at], best[at] = pairs["n"].to_numpy(), pairs["best"].to_numpy().astype(np.int64)
    spans = _spans(counts[3])
    for values in (best, n):
        sums = _spans(values[link])
        counts = np.vstack([counts, sums[spans[1:]] - sums[spans[:-1]]])
    at = _spans(sizes)
    measures = [_spans(own[chunk]) for own in counts]
    columns = [pa.array(sums[at[1:]] - sums[at[:-1]], pa.int64()) for sums in measures]
    return pa.table([pa.array(row["digests"], pa.binary()), *columns, pa.array(row["groups_sha256"], pa.string())], ["digest", *MEASURES, "groups_sha256"])


def measure_texts(docs: DataFrame, blocks: DataFrame, pairs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs`` its key, tokens, groups and links, from its aligned text.

    ``n_best`` counts the links whose pair is the most frequent one of its id of
    B, ties included; ``count_sum`` adds up the counts of all links' pairs.
    ``groups_sha256`` is the digest of the groups, written ``a1,a2|b1;a3|b2,b3``.
    A text that is null or empty, or that a tokenizer changes, has no tokens: its
    numbers are 0 and its digest is ''. Repeated rows get the same result each.
    """
    wanted = blocks.select(F.col("block").alias("holder"), F.explode("pairs").alias("pair")).join(pairs.select("pair", "n", "best"), "pair")
    fields = [T.StructField("digest", T.BinaryType()), *(T.StructField(m, T.LongType()) for m in MEASURES)]
    schema = T.StructType([*fields, T.StructField("groups_sha256", T.StringType())])
    found = blocks.groupBy("block").cogroup(wanted.groupBy("holder")).applyInArrow(_measure, schema)
    rows = docs.select(F.col(key), F.when(F.length(text) > 0, F.unhex(F.sha2(text, 256))).alias("digest"))
    numbers = [F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES]
    return rows.join(found, "digest", "left").select(key, *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
