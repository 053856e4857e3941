"""Cleaning, splitting, tokenising and keyword matching on odd text."""

from __future__ import annotations

from pyspark.sql import functions as F

from made_posts import post, posts_frame
from furorscope.functions import lists, text
from furorscope.operators import selection, tagging


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_clean_text(spark):
    assert _one(spark, text.clean_text, "Don't HATE-filled #Outage!") == "dont hatefilled outage"
    assert _one(spark, text.clean_text, "a$b+c|d~e") == "abcde"
    assert _one(spark, text.clean_text, "«Привет» — ÉTÉ…") == "привет  été"
    assert _one(spark, text.clean_text, None) is None


def test_pieces_split_on_every_blank(spark):
    raw = "  one two\tthree\nfour\x0bfive six  "
    assert _one(spark, text.pieces, raw) == ["one", "two", "three", "four", "five", "six"]
    assert _one(spark, text.pieces, "   ") == []


def test_word_tokens(spark):
    assert _one(spark, text.word_tokens, "good\U0001f621awful") == ["good", "awful"]
    assert _one(spark, text.word_tokens, "\U0001f621\U0001f621") == []
    assert _one(spark, text.word_tokens, "caféx2") == ["caféx2"]


def test_keyword_match(spark):
    tweets = ["Velmora rocks", "#velmora", "velmora's day", "@velmora hi", "velmoras", "xvelmora", "VELMORA2", None]
    df = spark.createDataFrame([(t,) for t in tweets], "tweet string")
    got = [r.m for r in df.select(text.mentions_term(F.col("tweet"), "velmora").alias("m")).collect()]
    assert got == [True, True, True, True, False, False, False, None]
    two = spark.createDataFrame([("brisca pay now",), ("brisca  pay",), ("Brisca Pay!",)], "tweet string")
    assert [r.m for r in two.select(text.mentions_term(F.col("tweet"), "brisca pay").alias("m")).collect()] == [
        True,
        False,
        True,
    ]
    own = spark.createDataFrame([("Brisca Pay!", "brisca pay"), ("quorix", "velmora"), ("a.b", "a.b"), ("axb", "a.b")],
                                "tweet string, search string")
    assert [r.m for r in own.select(text.mentions_term(F.col("tweet"), F.col("search")).alias("m")).collect()] == [
        True, False, True, False]


def test_select_posts(spark):
    rows = [
        post(1, "velmora", language="en", retweet=False),
        post(2, "velmora", language="es"),
        post(3, "velmora", retweet=True),
        post(4, "velmora", retweet=None),
        post(5, "nothing here"),
        post(5, "nothing here"),
        post(6, "Velmora's", language=None),
    ]
    got = selection.select_posts(posts_frame(spark, rows)).collect()
    assert sorted(r.id for r in got) == [1, 4]
    assert {r.search for r in got} == {"velmora"}


def test_flatten_lists(spark):
    df = spark.createDataFrame(
        [(["a", None, " B "], None), ([], [{"screen_name": "x", "name": None, "id": "7"}])],
        "h array<string>, r array<struct<screen_name:string,name:string,id:string>>",
    )
    out = df.select(lists.join_strings(F.col("h")).alias("h"), lists.join_records(F.col("r")).alias("r")).collect()
    assert out[0].h == "a, NA,  B " and out[0].r == ""
    assert out[1].h == "" and out[1].r == '{"screen_name":"x","name":null,"id":"7"}'


def test_positions_and_author_rules(spark):
    stop = spark.createDataFrame([("the", "alpha")], "word string, source string")
    rows = [post(1, "The cat saw ann and ANN", "ann", "Ann Lee"), post(2, "ann", None, None)]
    posts = posts_frame(spark, rows)
    toks = tagging.tokenize(posts, stop).where("id = 1").orderBy("piece_pos").collect()
    assert [(r.piece_pos, r.token) for r in toks] == [(1, "cat"), (2, "saw"), (3, "ann"), (4, "and"), (5, "ann")]
    both = tagging.author_tokens(posts, stop).collect()
    assert sorted((r.id, r.token) for r in both) == [(1, "and"), (1, "ann"), (1, "ann"), (1, "cat"), (1, "saw")]
    either = tagging.author_tokens(posts, stop, tagging.AUTHOR_MATCH_EITHER).collect()
    assert sorted((r.id, r.token) for r in either) == [(1, "and"), (1, "cat"), (1, "saw"), (2, "ann")]


def test_letters_are_lowered_one_by_one(spark):
    df = spark.createDataFrame([("ΟΔΟΣ! İZMİR",)], "text string")
    assert df.select(text.clean_text(F.col("text"))).first()[0] == "οδοσ izmir"
