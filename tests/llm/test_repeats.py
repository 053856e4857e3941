"""Removed byte ranges against looking up every string."""

from __future__ import annotations

import random

import pytest

from furorscope.llm import repeats
from furorscope.llm.repeats import LENGTH, remove_repeats


def brute_force(docs: list[tuple]) -> dict:
    places: dict[bytes, list] = {}
    for i, text in docs:
        data = (text or "").encode()
        for k in range(len(data) - LENGTH + 1):
            places.setdefault(data[k : k + LENGTH], []).append((i, k))
    gone = {i: bytearray(len((t or "").encode())) for i, t in docs}
    for found in places.values():
        if len(found) > 1:
            for i, k in found:
                gone[i][k : k + LENGTH] = b"\1" * LENGTH
    out = {}
    for i, text in docs:
        data, flags = (text or "").encode(), gone[i]
        runs = sum(1 for k in range(len(flags)) if flags[k] and not (k and flags[k - 1]))
        out[i] = len(data), runs, bytes(b for b, f in zip(data, flags, strict=True) if not f)
    return out


def check(df, docs):
    got = df.collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept_bytes)) for r in got} == brute_force(docs)


@pytest.mark.parametrize("largest", [repeats.LARGEST_GROUP, 3])
def test_made_up_passages(spark, monkeypatch, largest):
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest)
    draw = random.Random(6)
    say = lambda n: "".join(draw.choices("abcdeé \n", k=n))
    passages = [say(n) for n in (150, 190, 199, 200, 201, 230, 400, 900)]
    texts = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 700, passages[6], passages[6]]
    texts += ["".join(draw.choice([say(draw.randint(0, 300)), draw.choice(passages)]) for _ in range(5)) for _ in range(60)]
    docs = list(enumerate(texts))
    check(remove_repeats(spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, first int")), docs)


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    check(remove_repeats(docs), [tuple(r) for r in docs.collect()])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
