"""The hand-worked case: every view and report on a dozen made-up posts.

Expected values were worked out by hand from the tagging rules; they pin the
author filter, the stop-word order, the score's distinct rows and the purge.
"""

from __future__ import annotations

import pytest

from made_posts import bag, post, posts_frame
from furorscope.operators import  threats
from furorscope.operators.tagging import AUTHOR_MATCH_EITHER, enrich
from furorscope.plans import tables

# Made-up word lists and posts for the test.
STOP = ["i", "the", "the", "is", "a", "but", "good", "don't"]
LEXICON = {
    "hate": ["anger", "disgust", "fear", "negative"],
    "awful": ["disgust", "negative"],
    "outage": ["fear"],
    "love": ["joy", "positive"],
    "good": ["positive"],
    "battle": ["anger", "positive"],
}


def _posts(spark):
    rows = [
        post(1, "I HATE the #outage, hate it!", "ann", "Ann", 3),
        post(2, "Love Acme but awful", "bob", "Bob", 0),
        post(3, "hate outage", "hate", "hate", 0),
        post(4, "hate", "hate", "Hal", 0),
        post(5, "good battle", "cy", "Cy", 1),
        post(6, "the is a", "di", "Di", 0),
        post(7, "  don't hate-filled https://t.co/x  ", "ed", "Ed", 0),
        post(8, "good\U0001f621awful", "flo", "Flo", 0),
        post(9, "awful", "gus", None, 5),
        post(10, "awful", "awful", None, 0),
        post(11, None, "ida", "Ida", 0),
        post(4, "hate", "hate", "Hal", 0, fetch_id=1),
        post(9, "awful", "gus", None, 6, fetch_id=1),
    ]
    return posts_frame(spark, rows)


@pytest.fixture(scope="module")
def words(spark):
    lex = spark.createDataFrame([(w, e) for w, es in LEXICON.items() for e in es], "word string, sentiment string")
    stop = spark.createDataFrame([(w, "alpha") for w in STOP], "word string, source string")
    return lex, stop


@pytest.fixture(scope="module")
def fact(spark, words):
    lex, stop = words
    return enrich(_posts(spark), lex, stop).cache()


def test_fact_rows(spark, words, fact):
    lex, stop = words
    assert fact.count() == 31
    assert enrich(_posts(spark), lex, stop, AUTHOR_MATCH_EITHER).count() == 23
    per_post = dict(fact.groupBy("id").count().collect())
    assert per_post == {1: 9, 2: 4, 3: 1, 4: 8, 5: 2, 8: 3, 9: 4}


def test_stop_word_glued_to_emoji_is_scored(fact):
    words = [r.tweet_analysis for r in fact.where("id = 8").collect()]
    assert sorted(words) == ["awful", "awful", "good"]


def test_all_tweets(fact):
    assert tables.all_tweets(fact).count() == 23


def test_active_threats1(fact):
    rows = threats.active_threats1(fact).collect()
    assert [(r.id, r.negativity_factor) for r in rows] == [(1, 4), (4, 3), (9, 2), (2, 1), (3, 1), (5, 1), (8, 1)]
    assert next(r for r in rows if r.id == 9).nlikes == 6


def test_active_threats2(fact):
    rows = threats.active_threats2(fact).collect()
    assert [(r.id, r.negativity_factor) for r in rows] == [(1, 4), (4, 3), (9, 2), (3, 1)]
    assert threats.active_threats2(fact, mode=threats.MODE_AS_WRITTEN).count() == 0


def test_repartitioning_changes_nothing(fact):
    assert bag(threats.active_threats1(fact.repartition(7)).collect()) == bag(threats.active_threats1(fact).collect())
