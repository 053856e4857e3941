"""Groups of near duplicates against comparing all pairs of sets."""

from __future__ import annotations

import random
import re

from furorscope.llm.components import connect
from furorscope.llm.near_duplicates import group_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, width: int) -> frozenset:
    found = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return frozenset(tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))) if found else frozenset()


def brute_force(docs: list[tuple], width: int) -> dict:
    sets = {i: shingle_set(t, width) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders: dict = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j > i}:
            both = len(s & sets[j])
            if 100 * both >= 80 * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def check(df, docs, width):
    got = df.collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(docs, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_made_up_copies(spark):
    draw = random.Random(4)
    say = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    texts = [None, "", "  ", "One", "one ", "a b", "A\tB", "a b c"]
    for _ in range(25):
        base = say(draw.randint(5, 200))
        for _ in range(draw.randint(1, 25)):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
            if draw.random() < 0.3:
                base = copy
    passage = say(60)
    texts += [" ".join(say(20) + passage + say(20)) for _ in range(60)]
    docs = list(enumerate(texts))
    draw.shuffle(docs)
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, component long")
    check(group_near_duplicates(rows, width=4), docs, 4)


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    check(group_near_duplicates(docs), [tuple(r) for r in docs.collect()], 5)


def test_paths_and_empty_tables(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(7, 7), (90, 80), (80, 90), (70, 70)], "a long, b long")
    got = {r.id: r.component for r in connect(edges).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {90: 80}
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
