"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from furorscope.llm.periodic import find_periodic_runs, find_runs, summarize_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(line: list) -> list[tuple[int, int, int]]:
    """Every start and period tried: a stretch counts unless a smaller period has it, too."""
    n, spans = len(line), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and line[end] == line[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period):
                spans.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, size, p) for (s, size), p in spans.items()), key=lambda r: (r[0], r[2]))


def lines() -> list[list[int]]:
    """Made-up sequences: random ones of few words, nested repeats, cut and joined repeats."""
    rng = random.Random(5)
    out = [[1] * n for n in (11, 12, 13, 200)]
    for _ in range(1500):
        out.append([rng.randrange(rng.choice([2, 2, 3, 9])) for _ in range(rng.randrange(70))])
    for _ in range(1500):
        line: list[int] = []
        for _ in range(rng.randint(1, 4)):
            part = [rng.randrange(3) for _ in range(rng.randint(1, 25))]
            if rng.random() < 0.5:
                part = part[: rng.randint(1, 4)] * rng.randint(1, 9) + part
            line += (part * rng.randint(1, 5))[: rng.randint(5, 150)]
        out.append(line)
    return out


def test_runs_match_a_search_of_every_period():
    for line in lines():
        got = [tuple(r) for r in find_runs(np.array(line, np.uint64))]
        assert got == all_runs(line), line


def test_very_long_repeats_take_few_steps():
    line = np.tile(np.arange(7, dtype=np.uint64), 60_000)
    assert [tuple(r) for r in find_runs(line)] == [(0, 420_000, 7)]
    assert [tuple(r) for r in find_runs(np.zeros(300_000, np.uint64))] == [(0, 300_000, 1)]


# Texts made up for the test.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "no word comes twice in this text of a few words",
    "to be or not " * 4 + "that is it",
    "\u000b naïve  \n naïve\t" * 9 + " end ",
    "a b c " * 5 + "x " + "a b c " * 5 + "x " + "a b c " * 5,
]


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, TEXTS[5]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, RUNS int")
    found = {r.doc_id: r for r in find_periodic_runs(frame).collect()}
    short = {r.doc_id: r for r in summarize_runs(frame).collect()}
    assert len(found) == len(short) == len(rows)
    for i, text, _ in rows:
        line = WORD.findall(text or "")
        runs = all_runs(line)
        gone = {k for s, size, p in runs for k in range(s + p, s + size)}
        left = " ".join(w for k, w in enumerate(line) if k not in gone)
        assert [(r.start, r.length, r.period) for r in found[i].runs] == runs
        assert found[i].collapsed_text == left
        top = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        milli = 1000 * top[1] // top[2] if runs else None
        s = short[i]
        assert (s.n_runs, s.start, s.length, s.period, s.exponent_milli) == (len(runs), *top, milli)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert s.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert s.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert summarize_runs(frame.limit(0)).count() == 0
