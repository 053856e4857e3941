"""Alignment of two tokenizers against a comparison of every pair of tokens of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

from furorscope.llm.alignment import Vocabularies, align_texts, count_pairs, measure_texts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Texts made up for the test.
TEXTS = [
    None,
    "",
    " ",
    "A plain sentence, isn't it?",
    "A plain sentence, isn't it?",
    "  two  spaces\n  and\ttabs \n\n end  ",
    "naïve Привет 世界 😡😡 é ﬁne ½  x   y",
    "<|endoftext|> <s> </s> <unk> <0x41> ▁x",
    "don't DON'T we'll 12345 678 a1b2 --- ... !!! http://x.example/a?b=c",
    "word " * 500,
    "x" * 30_000,
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(11)
    marks = ["a", "the", "ing", "é", "ß", " ", " ", " ", "  ", "\n", "\t", "'s", "9", "42", ".", ",", " ", "中", "🙂", " ", "\x00", "Th"]
    return ["".join(rng.choices(marks, k=rng.randint(1, 40))) for _ in range(count)]


def tokens(text: str, v: Vocabularies) -> tuple[list, list] | None:
    """Ids with their first and last byte, of the whole text at once."""
    out = []
    for ids, table in (
        (v.a.encode(" " + text, add_special_tokens=False).ids, v.a_bytes),
        (v.b.encode(text), v.b_bytes),
    ):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return None
        at, own = 0, []
        for i in ids:
            own.append((i, at, at + len(table[i])))
            at += len(table[i])
        out.append(own)
    return out[0], out[1]


def test_measures_match_every_pair_of_tokens(spark):
    v = Vocabularies(*FILES)
    texts = [*TEXTS, *random_texts(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_A string")
    blocks = align_texts(docs, *FILES)
    pairs = count_pairs(blocks)
    got = {r.doc_id: r for r in measure_texts(docs, blocks, pairs).collect()}
    assert len(got) == len(rows)

    found = {i: tokens(t, v) if t else None for i, t, _ in rows}
    links = {
        i: [(a[0], b[0]) for a in x[0] for b in x[1] if a[1] < b[2] and b[1] < a[2]] if len(texts[i]) < 9000 else None
        for i, x in found.items()
        if x
    }
    long = {i for i, own in links.items() if own is None}
    for i in long:
        ends = sorted({e for side in found[i] for _, _, e in side})
        links[i] = [tuple(next(t for t, s, e in side if s < end <= e) for side in found[i]) for end in ends]
    counts = Counter(p for own in links.values() for p in own)
    assert {(r.a, r.b): r.n for r in pairs.collect()} == counts
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))

    for i, own in found.items():
        r = got[i]
        if own is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b = own
        shared = {e for _, _, e in a} & {e for _, _, e in b}
        sides = [re.sub(r",$", "", "".join(f"{t}" + (";" if e in shared else ",") for t, _, e in side)).strip(";").split(";") for side in own]
        groups = ";".join(f"{x}|{y}" for x, y in zip(*sides, strict=True))
        mine = links[i]
        best = sum(counts[p] == most[p[1]] for p in mine)
        want = (len(a), len(b), len(shared), len(mine), best, sum(counts[p] for p in mine))
        assert tuple(r)[1:] == (*want, hashlib.sha256(groups.encode()).hexdigest()), texts[i][:80]


def test_without_texts_there_are_no_pairs(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    blocks = align_texts(docs, *FILES)
    pairs = count_pairs(blocks)
    assert pairs.count() == 0
    assert [tuple(r)[1:] for r in measure_texts(docs, blocks, pairs).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert measure_texts(docs.limit(0), blocks, pairs).count() == 0
