"""Toxicity scores on made-up texts whose toxic words are invented."""

from __future__ import annotations

import random

import numpy as np

from furorscope.llm.toxicity import learn, score_texts, train

# Invented words: none of them is a real insult.
INSULTS = ["grumbleflop", "snorvik", "plutzhead", "wozzle"]
SYLLABLES = ["ta", "ren", "ou", "lis", "mar", "en", "ti", "so", "de", "kal", "pi", "nu"]


def sentence(rng: random.Random, toxic: bool, size: int = 40) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]
    if toxic:
        for _ in range(3):
            words[rng.randrange(size)] = rng.choice(INSULTS)
    return " ".join(words)


def labelled(count: int, seed: int = 3) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    return [(i, sentence(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(count)]


def test_texts_kept_back_are_told_apart(spark):
    rows = labelled(600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = learn(docs.where("doc_id < 450"), labels)
    got = {r.doc_id: r for r in score_texts(docs.where("doc_id >= 450"), model).collect()}
    right = [got[i].predicted == label for i, _, label in rows if i >= 450]
    assert len(right) == 150 and np.mean(right) >= 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())


def test_a_late_passage_in_a_very_long_text_counts(spark):
    rows = labelled(400)
    model = train([t for _, t, y in rows if y], [t for _, t, y in rows if not y])
    rng = random.Random(9)
    clean = " ".join(sentence(rng, False) for _ in range(3000))
    texts = [(1, clean), (2, f"{clean} {INSULTS[0]} {INSULTS[1]} {INSULTS[2]}"), (3, "x" * 500_000)]
    got = {r.doc_id: r.predicted for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_odd_rows_have_a_score(spark):
    rows = labelled(200)
    model = train([t for _, t, y in rows if y], [t for _, t, y in rows if not y])
    odd = [(1, None, 5.0), (1, "", 5.0), (None, " \n ", None), (4, rows[0][1], 1.0), (4, rows[0][1], 1.0)]
    got = score_texts(spark.createDataFrame(odd, "doc_id long, text string, SCORE double"), model)
    assert got.columns == ["doc_id", "text", "score", "predicted"]
    out = got.collect()
    assert len(out) == 5 and all(r.score is not None for r in out)
    assert len({r.score for r in out if not (r.text or "").strip()}) == 1
    assert len({r.score for r in out if r.doc_id == 4}) == 1
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_without_labels_of_both_kinds_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    assert learn(docs, labels) is None
    assert {(r.score, r.predicted) for r in score_texts(docs, None).collect()} == {(0.0, 0)}
