"""Streaming jobs: restart, replay, watermark dedupe and live counts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from made_posts import bag, post, posts_frame
from furorscope.operators.dedupe import dedupe_by_watermark
from furorscope.plans.landing import Landing
from furorscope.plans.jobs import fact_rows
from furorscope.schema import FACT_COLUMNS, POSTS
from furorscope.sources.posts import read_posts_stream
from furorscope.streaming import dedupe, ingest, live

DRAIN = {"availableNow": True}


def _land(df, landing: str, scratch: str, seq: int) -> None:
    """Write ``df`` as one Parquet file and move it into the landing folder."""
    tmp = f"{scratch}/tmp{seq}"
    df.coalesce(1).write.parquet(tmp)
    (part,) = glob.glob(f"{tmp}/part-*.parquet")
    os.makedirs(landing, exist_ok=True)
    os.rename(part, f"{landing}/{seq:05d}.parquet")


def test_ingest_restart_and_replay_equal_batch(spark, data_root, scratch):
    land = Landing(spark, f"{data_root}/sf0.001")
    posts = land.posts()
    cut = posts.approxQuantile("fetch_id", [0.5], 0.0)[0]
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/fact", f"{scratch}/ckpt"
    _land(posts.where(f"fetch_id <= {cut}"), landing, scratch, 0)

    def run():
        stream = read_posts_stream(spark, landing, files_per_trigger=1)
        q = ingest.start_ingest(stream, land.lexicon(), land.stop_words(), table, ckpt, name="ingest_test", trigger=DRAIN)
        assert any(a.name == "ingest_test" for a in spark.streams.active) or not q.isActive
        q.awaitTermination()

    run()
    _land(posts.where(f"fetch_id > {cut}"), landing, scratch, 1)
    run()
    expected = bag(fact_rows(posts, land.lexicon(), land.stop_words()).select(*FACT_COLUMNS).collect())
    assert bag(ingest.read_fact(spark, table).collect()) == expected
    # A batch whose commit was lost is replayed on restart; the sink's log keeps it once.
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    run()
    assert bag(ingest.read_fact(spark, table).collect()) == expected


def test_ingest_files_do_not_grow_with_fetches(spark, scratch):
    lexicon = spark.createDataFrame([("awful", "anger")], "word string, sentiment string")
    stop_words = spark.createDataFrame([("the", "short")], "word string, source string")
    rows = [post(i, "the awful velmora", fetch_id=i) for i in range(60)]
    _land(posts_frame(spark, rows), f"{scratch}/landing", scratch, 0)
    stream = read_posts_stream(spark, f"{scratch}/landing", files_per_trigger=1)
    ckpt, table = f"{scratch}/ckpt", f"{scratch}/fact"
    ingest.start_ingest(stream, lexicon, stop_words, table, ckpt, trigger=DRAIN).awaitTermination()
    assert ingest.read_fact(spark, table).select("fetch_id").distinct().count() == 60
    assert len(glob.glob(f"{table}/**/*.parquet", recursive=True)) <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("backlog", [False, True])
def test_dedupe_stream_matches_batch(spark, scratch, backlog):
    t = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)

    def at(minute, second=0):
        return t + dt.timedelta(minutes=minute, seconds=second)

    fetches = [
        [post(1, "the outage", date=at(10), fetch_id=0), post(2, "the outage", date=at(10), fetch_id=0)],
        [
            post(2, "the outage", date=at(10), fetch_id=1),
            post(3, "the outage", date=at(11), fetch_id=1),
            post(4, "the outage", date=at(1), fetch_id=1),
            post(5, "the outage", date=at(8), fetch_id=1),
        ],
        [post(6, "the outage", date=at(8, 59), fetch_id=2), post(6, "the outage", date=at(8, 59), fetch_id=2)],
    ]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, rows in enumerate(fetches):
        _land(posts_frame(spark, rows), landing, scratch, i)
        if backlog and i < len(fetches) - 1:
            continue
        q = dedupe.start_dedupe(read_posts_stream(spark, landing, files_per_trigger=1), out, ckpt, trigger=DRAIN)
        q.awaitTermination()
    streamed = spark.read.schema(POSTS).parquet(out)
    everything = posts_frame(spark, [r for rows in fetches for r in rows])
    batch = dedupe_by_watermark(everything)
    # Post 5 sits exactly on the watermark (00:10 - 2 min) and is kept; 4 is late.
    assert sorted(r.id for r in streamed.collect()) == [1, 2, 3, 5]
    assert bag(streamed.collect()) == bag(batch.collect())


def test_partial_results_read_only_their_columns(spark, data_root, scratch):
    land = Landing(spark, f"{data_root}/sf0.001")
    fact = fact_rows(land.posts(), land.lexicon(), land.stop_words()).select(*FACT_COLUMNS)
    fact.write.parquet(f"{scratch}/fact")
    seen = []

    def partial(batch):
        seen.append(batch.columns)
        return live.hourly_partial(batch)

    stream = ingest.read_fact_stream(spark, f"{scratch}/fact")
    live.start_partials(stream, partial, f"{scratch}/out", f"{scratch}/ckpt", name="partials_test", trigger=DRAIN).awaitTermination()
    assert seen and all(x == live.PARTIAL_COLUMNS for x in seen)
    counted = live.hourly_from_partials(spark.read.parquet(f"{scratch}/out"))
    assert bag(counted.collect()) == bag(live.hourly_from_partials(live.hourly_partial(fact)).collect())
