"""Chunked encoding against encoding each text as a whole."""

from __future__ import annotations

import ctypes
import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from furorscope.llm.bpe import ChunkEncoder, _encoder, _forget, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Texts made up for the test.
TEXTS = [
    None,
    "",
    "   ",
    "It's we'll I'd can 't 's\n'm",
    "ΣΑΣ Σ ς İstanbul ﬁne é ́x a ́ b",
    "<|endoftext|> x<|startoftext|>y <|end of text|>",
    "tab\tand nbsp em\r\nline sep\x00zero",
    "12345 67 8,9.10 !!! ??? ... 😀😀 日本語 テスト",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(PATH)
    found.no_truncation()
    found.no_padding()
    return found


def check(got, texts, tokenizer):
    for r in got:
        want = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert array("I", bytes(r.token_ids)).tolist() == want
        assert r.n_tokens == len(want)
        assert r.decoded_text == tokenizer.decode(want, skip_special_tokens=False)


def test_odd_and_long_texts(spark, tokenizer):
    draw = random.Random(5)
    alphabet = ["ab", "c", "'s", "'", " ", " ", "\n", "É", "9", "-", "Σ", "́", "!", "the", "<|endoftext|>"]
    texts = TEXTS + ["".join(draw.choices(alphabet, k=draw.randint(1, 6000))) for _ in range(60)]
    texts += ["x" * 30_000, texts[-1] + texts[-2], texts[-1] + " " + texts[-3]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = encode_texts(rows, PATH).collect()
    assert len(got) == len(texts)
    check(got, texts, tokenizer)


def test_plain_words_go_to_the_model(tokenizer):
    draw, encoder = random.Random(3), ChunkEncoder(PATH)
    assert encoder.model
    marks = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    words = [draw.choice(["", " ", "\n"]) + "".join(draw.choices("abcdeirstABST", k=draw.randint(1, 12))) + "".join(draw.choices(marks, k=draw.randint(0, 3))) for _ in range(5000)]
    for word, ids in zip(words, encoder._known(words), strict=True):
        assert array("I", ids).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_a_worker_reads_the_tokenizer_once():
    encoder = _encoder(PATH, True)
    encoder._known(["word"])
    _forget()
    assert _encoder(PATH, True) is encoder and not encoder.words


def test_whole_table(spark, data_root, tokenizer):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = encode_texts(docs, PATH).collect()
    assert len(got) == len(texts)
    check(got, texts, tokenizer)


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


def test_freed_memory_goes_back_to_the_system():
    def resident() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    c = ctypes.CDLL(None)
    c.malloc.restype, c.free.argtypes = ctypes.c_void_p, [ctypes.c_void_p]
    blocks = [c.malloc(1000) for _ in range(100_000)]
    for b in blocks:
        ctypes.memset(b, 1, 1000)
    # The last block stays, so that the C library can't shrink its heap by itself.
    for b in blocks[:-1]:
        c.free(b)
    before = resident()
    _forget()
    assert before - resident() > 50_000_000
    c.free(blocks[-1])
