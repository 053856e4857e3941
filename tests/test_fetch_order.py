"""The exact dedupe stream and the ingest of raw lines: against the batch forms, for several batch sizes, run again."""

from __future__ import annotations

import pytest
from made_posts import bag

from furorscope.operators.dedupe import dedupe_by_watermark
from furorscope.plans import jobs
from furorscope.plans.landing import Landing
from furorscope.plans.line_ingest import LineIngest
from furorscope.schema import FACT_COLUMNS
from furorscope.sources.posts import read_posts_stream
from furorscope.sources.raw_fetches import parse_payloads, quarantined_lines, valid_lines
from furorscope.streaming.fetch_order import ExactDedupe, differences, land_in_order


@pytest.mark.parametrize("file_rows, together", [(60, 1), (100, 3)])
def test_the_stream_keeps_what_the_batch_keeps(spark, data_root, scratch, file_rows, together):
    posts = Landing(spark, f"{data_root}/sf0.001").posts()
    land_in_order(posts.repartition(5), f"{scratch}/landed", file_rows)
    dedupe = ExactDedupe(spark, scratch)
    stream = read_posts_stream(spark, f"{scratch}/landed", files_per_trigger=together)
    dedupe.start(stream, f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    want = dedupe_by_watermark(posts)
    assert differences(dedupe.read(), want).count() == 0
    assert bag(dedupe.read().collect()) == bag(want.collect())
    # A batch that is replayed after a stop replaces what it had written.
    batches = sorted(int(r[0]) for r in spark.read.parquet(f"{scratch}/largest").select("_run").collect())
    assert len(batches) > 1
    whole = posts.where(f"fetch_id > {posts.approxQuantile('fetch_id', [1.0], 0.0)[0]:.0f}")
    dedupe.take(whole, batches[-1] + 1)
    assert bag(dedupe.read().collect()) == bag(want.collect())


def test_differences_name_their_side(spark):
    a, b = (spark.createDataFrame(rows, "id bigint, fetch_id bigint") for rows in ([(1, 1), (2, 1)], [(2, 1), (3, 2)]))
    assert sorted(tuple(r) for r in differences(a, b).collect()) == [(1, 1, "stream"), (3, 2, "batch")]


def test_lines_feed_the_table_and_the_quarantine_once(spark, data_root, scratch):
    land = Landing(spark, f"{data_root}/sf0.001")
    raw, lists = land.raw_fetches(), (land.lexicon(), land.stop_words())
    ingest = LineIngest(spark, scratch)
    assert ingest.quarantine().count() == 0
    half = raw.where("fetch_id % 2 = 0")
    ingest.run(half, *lists)
    parsed = parse_payloads(raw)
    fact = bag(jobs.fact_rows(valid_lines(parsed), *lists).select(*FACT_COLUMNS).collect())
    bad = bag(quarantined_lines(parsed).collect())
    for _ in range(2):
        assert bag(ingest.run(raw, *lists).collect()) == fact
        assert bag(ingest.quarantine().select("fetch_id", "line_no", "payload", "reason").collect()) == bad
    assert fact and bad


def test_an_id_has_to_be_digits_only(spark):
    # Made-up lines: a line feed after the digits is no id.
    lines = [(1, None, "x", 0, '{"id": "12\\n", "date": "2026-03-02 00:00:00"}'), (1, None, "x", 1, '{"id": "12", "date": "2026-03-02 00:00:00"}')]
    raw = spark.createDataFrame(lines, "fetch_id bigint, fetched_at timestamp, search string, line_no int, payload string")
    assert [r.line_no for r in valid_lines(parse_payloads(raw)).collect()] == [1]
