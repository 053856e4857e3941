"""Parsing raw fetcher lines, including broken ones (all made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furorscope.schema import RAW_FETCHES
from furorscope.sources.raw_fetches import parse_payloads, quarantined_lines, valid_lines

T = dt.datetime(2026, 3, 2, 0, 1, tzinfo=dt.timezone.utc)

LINES = [
    '{"id": 1628000000000000001, "date": "2026-03-02 00:00:10", "tweet": "hi \\u00e9t\\u00e9", "hashtags": ["a", null], "nlikes": 3, "retweet": false}',
    '{"id": "42", "date": "2026-03-02 00:00:11", "extra": 1, "reply_to": [{"screen_name": "x", "name": "X", "id": "9"}]}',
    '{"id": 43, "date": "2026-03-02 00:00:12", "nlikes": "many", "retweet_date": ""}',
    None,
    "",
    '{"id": 44, "date": "2026-03-02 00:0',
    "[1, 2]",
    '{"id": "4x", "date": "2026-03-02 00:00:13"}',
    '{"id": 45, "date": "02/03/2026 00:00:13"}',
    '{"id": 46}',
    '{"id": 99999999999999999999, "date": "2026-03-02 00:00:13"}',
    '{"id": 47, "date": "2026-03-02 00:00:14", "tweet": "naïve"}',
]


def test_valid_and_quarantined_lines(spark):
    raw = spark.createDataFrame([(7, T, "velmora", i, p) for i, p in enumerate(LINES)], RAW_FETCHES)
    parsed = parse_payloads(raw)
    good = {r.line_no: r for r in valid_lines(parsed).collect()}
    bad = {r.line_no: r.reason for r in quarantined_lines(parsed).collect()}
    assert sorted(good) == [0, 1, 2, 11]
    assert sorted(bad) == [3, 4, 5, 6, 7, 8, 9, 10]
    assert len(good) + len(bad) == len(LINES)
    first = good[0]
    assert first.id == 1628000000000000001
    assert first.date == dt.datetime(2026, 3, 2, 0, 0, 10)
    assert first.tweet == "hi été" and first.hashtags == ["a", None] and first.nlikes == 3
    assert first.fetch_id == 7 and first.fetched_at == dt.datetime(2026, 3, 2, 0, 1)
    assert good[1].id == 42 and good[1].reply_to[0].screen_name == "x" and good[1].hashtags is None
    assert good[2].nlikes is None and good[2].retweet_date is None
    assert good[11].tweet == "naïve"
    assert bad[3] == bad[4] == "empty line"
    assert bad[5] == "unreadable JSON"
    assert bad[6] == "not a JSON object"


def test_lines_are_parsed_once(spark):
    lines = spark.range(3).select(F.lit(1).alias("fetch_id"), F.current_timestamp().alias("fetched_at"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("payload"))
    for half in (valid_lines, quarantined_lines):
        plan = half(parse_payloads(lines))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1
