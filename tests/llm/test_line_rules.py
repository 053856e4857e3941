"""Line rules against counts taken word by word."""

from __future__ import annotations

import re

from furorscope.llm.line_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")

SENTENCE = "The quick brown fox jumps over the lazy dog near the old river bank today."

# Texts made up for the test.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e\na b c d e\nx",
    f"{SENTENCE}\n{SENTENCE[:40]} and then it sleeps.\nHome | About | News | Contact | Help",
    "héé ß wörd #1 $5 | <b> ünï\n\n\nhéé ß wörd #1 $5 | <b> ünï\r\nend of it all now",
    "p q r s t u p q r s t u " * 3,
    "Clean lines stay as they are, word for word.\nAll rights reserved.\nNothing else is taken from this short text.",
    "x y z\u000bq " * 7,
]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed


def test_counts_match_a_word_by_word_count(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    got = clean_lines(spark.createDataFrame(rows, "doc_id long, text string, KEPT string")).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        want = counts(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert not (r.kept and r.base_failed)


def test_bad_lines_go_and_good_lines_stay(spark):
    rows = spark.createDataFrame([(1, TEXTS[5]), (2, TEXTS[8]), (3, SENTENCE)], "doc_id long, text string")
    got = {r.doc_id: r for r in clean_lines(rows).collect()}
    assert got[1].clean_text == "\n".join(TEXTS[5].split("\n")[:2])
    assert got[2].clean_text == "\n".join(TEXTS[8].split("\n")[::2])
    assert got[3].clean_text == SENTENCE and got[3].kept and got[3].n_lines_removed == 0


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in clean_lines(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(texts[r.doc_id])


def test_empty_table(spark):
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
