"""The physical plans keep their scale properties.

Tagging must not shuffle post data except to spread a small scan, word lists
must be broadcast, keep-first filters must become group limits that cut rows
before the shuffle, and top-n must stay a bounded per-task heap.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from furorscope.operators import selection
from furorscope.plans import runs
from furorscope.plans.landing import Landing


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_tagging_broadcasts_word_lists(spark, base):
    text = plan(runs.word_counts(spark, base))
    joins = re.findall(r"^\(\d+\) (\w+Join)", text, flags=re.M)
    assert joins == ["BroadcastHashJoin", "BroadcastHashJoin"]
    assert "EqualTo(language,en)" in text
    # Only the five columns the report needs are read from the posts table.
    assert "ReadSchema: struct<tweet:string,language:string,username:string,name:string,retweet:boolean>" in text


def test_latest_posts_is_bounded_top_n(spark, base):
    selected = selection.select_posts(Landing(spark, base).posts())
    assert "TakeOrderedAndProject" in plan(selection.latest_posts(selected))


def test_counts_combine_before_the_shuffle(spark, base):
    text = plan(runs.emotion_report(spark, base))
    assert "partial_count" in text


def test_all_tweets_shuffles_wide_rows_once(spark, base):
    text = plan(runs.all_tweets(spark, base))
    # The word lists are shuffled by one or two columns; tagged rows would be by all of theirs.
    assert text.count("Arguments: rangepartitioning(") == 1
    assert all(x.count("#") <= 2 for x in re.findall(r"hashpartitioning\(.*", text))


def test_tagging_copies_a_post_as_one_value(spark, base):
    # What each piece and token takes along: its post, and what the author filter needs.
    carried = re.findall(r"^Arguments: posexplode\(.*\), \[([^\]]*)\], false", plan(runs.enrich_posts(spark, base)), flags=re.M)
    assert len(carried) == 2 and all(x.count("#") <= 4 for x in carried)


def test_causes_of_surges_tag_the_posts_once(spark, base):
    # The hostile posts are stored; the plan reads posts for their words and for the time of the first one.
    text = plan(runs.surge_causes(spark, base))
    assert len(re.findall(r"^Location: .*/posts\.parquet", text, flags=re.M)) == 2
