"""The live monitor against plain Python, over several triggers and a restart."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from made_posts import bag
from pyspark.sql import functions as F

from furorscope.plans import jobs, runs
from furorscope.plans.landing import Landing
from furorscope.schema import RAW_FETCHES
from furorscope.sources.raw_fetches import parse_payloads, quarantined_lines, valid_lines
from furorscope.streaming.incidents import SEVERE, ThreatMonitor, incidents

MINUTE = dt.timedelta(minutes=1)


def incidents_of(rows: list, least: int) -> list[tuple]:
    """``rows``: search, minute, id, user_id, word and emotion."""
    minutes = defaultdict(list)
    for r in rows:
        minutes[r[0], r[1]].append(r)
    hot = {k for k, own in minutes.items() if len({r[2] for r in own}) >= least}
    found = []
    for search, start in hot:
        if (search, start - MINUTE) in hot:
            continue
        end, own = start, []
        while (search, end) in hot:
            own += minutes[search, end]
            end += MINUTE
        tags = defaultdict(set)
        for r in own:
            tags[r[2]].add(r[4:])
        found.append((search, start, end, len(tags), len({r[3] for r in own} - {None}), min(tags, key=lambda i: (-len(tags[i]), i))))
    return found


def test_runs_of_hot_minutes(spark):
    # Made-up severe rows: minutes 0, 1 and 3 are hot for a, minute 2 is one post short; b has one hot minute.
    start, rows = dt.datetime(2026, 3, 2, 23, 58, tzinfo=dt.timezone.utc), []
    for term, minute, posts in (("a", 0, 3), ("a", 1, 4), ("a", 2, 2), ("a", 3, 3), ("b", 1, 3)):
        for i in range(posts):
            rows += [(term, start + minute * MINUTE, 10 * minute + i, None if i == 1 else i, w, "fear") for w in ("x", "y")[: 1 + i % 2] * 2]
    assert len(incidents_of(rows, 3)) == 3
    assert bag(incidents(spark.createDataFrame(rows, SEVERE), 3).collect()) == bag(incidents_of(rows, 3))
    assert incidents(spark.createDataFrame([], SEVERE)).collect() == []


def test_a_stream_with_a_restart_gives_the_incidents_of_all_lines(spark, data_root, scratch):
    land = Landing(spark, f"{data_root}/sf0.01")
    raw, lists = land.raw_fetches(), (land.lexicon(), land.stop_words())
    parts = [raw.where(F.col("fetch_id") % 3 == k) for k in range(3)]
    seen = []
    for part in (*parts, parts[0]):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        monitor = ThreatMonitor(spark, f"{scratch}/monitor", *lists, min_posts=2)
        monitor.start(spark.readStream.schema(RAW_FETCHES).parquet(f"{scratch}/landed"), "monitor_test", {"availableNow": True}).awaitTermination()
        seen.append(bag(monitor.incidents().collect()))
    parsed = parse_payloads(raw)
    fact = jobs.all_terms_fact_rows(valid_lines(parsed, own_search=True), *lists).where("sentiment in ('anger', 'disgust', 'fear')")
    rows = fact.select("search", F.date_trunc("minute", "date"), "id", "user_id", "tweet_analysis", "sentiment").collect()
    want = bag(incidents_of([tuple(r) for r in rows], 2))
    assert want and seen[2] == seen[3] == want and seen[0] != want
    again = quarantined_lines(parse_payloads(parts[0])).count()
    assert monitor.quarantine.read().count() == quarantined_lines(parsed).count() + again
    # A batch that is replayed replaces its own rows.
    before = monitor.fact.read().count()
    monitor.take(parts[0], 0)
    assert monitor.fact.read().count() == before and bag(monitor.incidents().collect()) == want


def test_the_landed_table_as_a_stream(spark, data_root):
    base = f"{data_root}/sf0.001"
    found = runs.live_threat_monitor(spark, base)
    assert found.columns == ["search", "started_at", "ended_at", "threat_posts", "authors", "top_threat_id"]
    found.collect()
