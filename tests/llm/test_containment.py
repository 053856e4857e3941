"""Items found in documents against sets of shingles compared one by one."""

from __future__ import annotations

import random
import re

from furorscope.llm.containment import find_items

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None) -> set[tuple]:
    found = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(docs, items) -> set[tuple]:
    out = set()
    for d, text in docs:
        own = shingle_set(text)
        for i, wanted in ((i, shingle_set(t)) for i, t in items):
            if wanted and len(own & wanted) >= 0.8 * len(wanted) - 1e-9:
                out.add((d, i, len(own & wanted), len(wanted)))
    return out


def found(df) -> set[tuple]:
    return {(r.doc_id, m.item_id, m.n_shared, m.n_shingles) for r in df.collect() for m in r.matches}


def test_made_up_items_in_long_texts(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    say = lambda n: draw.choices(vocabulary, k=n)
    items = [(i, " ".join(say(draw.randint(1, 120)))) for i in range(40)] + [(40, None), (41, ""), (42, "one two")]
    docs = [(100, None), (101, ""), (102, " ONE\ttwo "), (103, "one two three"), (104, items[5][1]), (105, items[5][1])]
    for k in range(120):
        passage = items[draw.randrange(40)][1].split()
        for _ in range(draw.randrange(4)):
            passage[draw.randrange(len(passage))] = "changed"
        docs.append((k, " ".join(say(draw.randint(0, 3000)) + passage + say(50)).upper()))
    got = find_items(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, Matches string"),
        spark.createDataFrame(items, "item_id int, text string"),
    )
    assert got.columns == ["doc_id", "text", "matches"]
    want = brute_force(docs, items)
    assert len(want) > 50 and found(got) == want


def test_whole_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert found(find_items(docs, items)) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert found(find_items(docs, items)) == set()
    assert find_items(docs.limit(0), items).collect() == []
