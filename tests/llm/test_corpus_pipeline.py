"""All stages over a few made-up documents, odd ones among them."""

from __future__ import annotations

import random
import struct

from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from furorscope.llm.queries import tokenizer_file

SYLLABLES = ["ta", "ren", "ou", "lis", "mar", "en", "ti", "so", "de", "kal", "pi", "nu"]


def text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    parts = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(parts[i : i + 10]).capitalize() + "." for i in range(0, words, 10))


def test_clean_documents_stay_and_the_others_go(spark, scratch):
    leaked = text(50, 30)
    rows = [
        (1, text(1), "en", "a", 7),
        (2, text(1), "en", "a", 7),
        (3, text(3) + "\n" + leaked, None, "b", None),
        (4, text(4), None, None, None),
        (5, None, "en", "a", 0),
        (6, "", "en", "a", 0),
        (7, "too short", "en", "a", 9),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in run(spark, scratch).collect()}
    assert sorted(got) == [1, 4] and all(r.n_tokens * 4 == len(r.token_ids) > 0 for r in got.values())
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for r in got.values():
        ids = [x for (x,) in struct.iter_unpack("<I", r.token_ids)]
        assert r.decoded_text == tokenizer.decode(ids, skip_special_tokens=False) != ""


def test_no_documents_no_tokens(spark, scratch):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert run(spark, scratch).count() == 0 and len(STAGES) == 5
