"""Compact windows against all windows, and planted passages."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from furorscope.llm.passages import common_run, compact_windows, fewest, find_passages, hopeful_spans, windows


def test_compact_windows_hold_every_passage_by_its_least_value():
    draw = np.random.default_rng(1)
    for size, least in ((10, 10), (60, 5), (200, 30)):
        values = draw.permutation(size).astype(np.uint64)
        found = {(a, b): p for p, a, b in zip(*(x.tolist() for x in compact_windows(values, least)), strict=True)}
        for i in range(size):
            for j in range(i + least - 1, size):
                at = i + int(np.argmin(values[i : j + 1]))
                assert sum(p == at and a <= i and j <= b for (a, b), p in found.items()) == 1


def test_passages_at_the_threshold_have_a_common_run():
    draw, least = random.Random(9), common_run(46, 5, 0.8)
    shingles = lambda x: {tuple(x[i : i + 5]) for i in range(len(x) - 4)}
    near, shortest = 0, 1000
    for _ in range(20_000):
        own = list(range(draw.randint(50, 160)))
        changed = sorted(draw.sample(own, draw.randint(1, 4)))
        a, b = shingles(own), shingles([-x - 1 if x in changed else x for x in own])
        if len(a & b) >= 0.8 * len(a | b):
            near += 1
            shortest = min(shortest, max(y - x - 1 for x, y in zip([-1, *changed], [*changed, len(own)], strict=True)))
    assert near > 1000 and least <= shortest <= least + 1


def test_a_text_that_repeats_a_word_has_few_windows(spark):
    rows = [(1, "again " * 3000), (2, "again and " * 1500)]
    assert windows(spark.createDataFrame(rows, "id long, text string"), 24, 50).count() < 600


def test_planted_passages(spark):
    draw = random.Random(8)
    say = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passages = [say(60 + 10 * k) for k in range(12)]
    docs, has = [(0, None), (1, ""), (2, "a b c")], {}
    for i in range(3, 200):
        k = draw.randrange(24)
        if k < 12:
            own = list(passages[k])
            if i % 3 == 0:
                own[len(own) // 2] = "changed"
            text = say(draw.randint(0, 400))
            docs.append((i, " ".join(text + own + say(draw.randint(0, 100)))))
            has[i] = (k, len(text), len(own))
        else:
            docs.append((i, " ".join(say(draw.randint(1, 500)))))
    got = find_passages(spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, key int")).collect()
    firsts = {min(i for i, x in has.items() if x[0] == k) for k in {x[0] for x in has.values()}}
    assert {r.doc_id for r in got} <= set(has) and set(has) - firsts <= {r.doc_id for r in got}
    for r in got:
        k, at, size = has[r.doc_id]
        assert has[r.source_id][0] == k and r.source_id < r.doc_id and r.similarity >= 0.8
        assert at - 15 <= r.first_word and r.first_word + r.n_words <= at + size + 15 and r.n_words >= 50


def test_passages_near_the_threshold_are_found(spark):
    draw = random.Random(5)
    say = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    docs = []
    for i in range(0, 3000, 2):
        own = say(100)
        other = [*own[:33], "changed", *own[34:66], "changed", *own[67:]]
        docs += [(i, " ".join(say(20) + own + say(20))), (i + 1, " ".join(say(40) + other + say(10)))]
    got = find_passages(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {r.doc_id for r in got} == set(range(1, 3000, 2))


def test_copies_are_found_behind_quotes_and_other_variants(spark):
    draw = random.Random(6)
    say = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    docs, wanted = [], set()
    for case in range(30):
        own = say(60)
        for k in range(10):
            at = draw.randrange(16)
            docs.append((case * 100 + k, " ".join(say(30) + own[at : at + 45] + say(30))))
        docs += [(case * 100 + k, " ".join(say(30) + own + say(30))) for k in (10, 11)]
        wanted.add(case * 100 + 11)
    got = find_passages(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert wanted <= {r.doc_id for r in got if r.source_id == r.doc_id - 1}


def test_touching_passages_from_places_far_apart(spark):
    draw = random.Random(3)
    say = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    docs = []
    for i in range(0, 40, 2):
        a, b = say(150), say(150)
        docs += [(i, " ".join(say(20) + a + say(600) + b + say(20))), (i + 1, " ".join(say(30) + (b + a if i % 4 else a + b) + say(30)))]
    got = find_passages(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    for i in range(1, 40, 2):
        words = {w for r in got if r.doc_id == i for w in range(r.first_word, r.first_word + r.n_words)}
        assert len(words & set(range(30, 330))) >= 290


def test_equal_texts_are_one_passage_each(spark):
    text, short = " ".join(f"w{i}" for i in range(80)), "a b c"
    rows = [(5, text), (6, "so\u00a0 " + text), (7, text), (8, text), (9, short), (10, short), (11, None), (12, None)]
    got = {r.doc_id: tuple(r)[1:] for r in find_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    first, size, source, _, similarity = got.pop(6)
    assert (first, size, source) == (1, 80, 5) and similarity > 0.95
    assert got == {7: (0, 80, 5, 0, 1.0), 8: (0, 80, 5, 0, 1.0)}


def test_empty_table(spark):
    assert find_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_fewest_passages_cover_the_same_words():
    draw, covered = random.Random(1), lambda found: {w for first, size, _ in found for w in range(first, first + size)}
    for _ in range(500):
        found = [(draw.randrange(60), draw.randint(5, 30), k) for k in range(draw.randint(0, 7))]
        least = min(len(c) for n in range(len(found) + 1) for c in combinations(found, n) if covered(c) == covered(found))
        kept = list(fewest(found))
        assert covered(kept) == covered(found) and len(kept) == least


def test_parts_with_many_words_of_their_own_hold_no_passage():
    words = np.random.default_rng(2).integers(1, 2**62, 300).astype(np.uint64)
    alone = np.zeros(296, bool)
    for changed in range(10, 200, 20):
        alone[changed - 4 : changed + 1] = True
    (first, last), = hopeful_spans(words, alone, 5, 46, 0.8)
    # The 105 tokens after the last change make up for the five changes before them.
    assert (first, last) == (91, 295)
