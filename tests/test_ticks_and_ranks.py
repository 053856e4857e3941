"""Minute ticks, caps per fetch and global ranks against brute-force versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from made_posts import bag, post, posts_frame
from furorscope.operators.ranking import global_rank
from furorscope.operators.selection import capped_polls, latest_posts, select_posts
from furorscope.plans.landing import Landing
from furorscope.schema import FACT_COLUMNS
from furorscope.streaming import ingest, schedule

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def test_backfill_equals_each_tick(spark, data_root):
    land = Landing(spark, f"{data_root}/sf0.001")
    posts, lex, stop = land.posts(), land.lexicon(), land.stop_words()
    filled = schedule.backfill(posts, lex, stop).cache()
    ticks = [r.tick_at for r in filled.select("tick_at").distinct().orderBy("tick_at").limit(12).collect()]
    for tick in ticks:
        one = schedule.look_back_fact(posts, lex, stop, tick.replace(tzinfo=dt.timezone.utc))
        assert bag(one.collect()) == bag(filled.where(F.col("tick_at") == F.lit(tick)).collect())
    # A tick holds each post at most once per word occurrence and emotion.
    assert filled.select("tick_at", "id", "fetch_id").distinct().groupBy("tick_at", "id").count().where("count > 1").count() == 0


def test_tick_window_edges(spark):
    rows = [post(1, "velmora", date=T0 + dt.timedelta(seconds=59)), post(2, "velmora", date=T0 + dt.timedelta(seconds=60))]
    df = posts_frame(spark, rows).select("id", schedule.tick_of(F.col("date")).alias("tick"))
    assert {r.id: r.tick for r in df.collect()} == {1: dt.datetime(2026, 3, 2, 0, 1), 2: dt.datetime(2026, 3, 2, 0, 2)}


def test_capped_polls_and_latest(spark):
    # 101 made-up posts in one minute, two in the next; post 0 landed twice.
    rows = [post(i, "velmora", date=T0 + dt.timedelta(seconds=i % 60, microseconds=i)) for i in range(101)]
    rows += [post(0, "velmora", date=T0, fetch_id=5), post(200, "velmora", date=T0 + dt.timedelta(minutes=1))]
    selected = select_posts(posts_frame(spark, rows))
    polls = capped_polls(selected, cap=100).collect()
    first = [r for r in polls if r.window_start == dt.datetime(2026, 3, 2, 0, 0)]
    assert len(first) == 100 and sorted(r.rank_in_window for r in first) == list(range(1, 101))
    assert 0 not in {r.id for r in first}
    assert {r.fetch_id for r in polls} == {0}
    top = latest_posts(selected, n=3).collect()
    assert [r.id for r in top] == [200] + [r.id for r in sorted(first, key=lambda r: r.rank_in_window)][:2]


@pytest.mark.parametrize("files", [1, 3])
def test_capped_ingest_keeps_newest_per_fetch(spark, data_root, scratch, files):
    land = Landing(spark, f"{data_root}/sf0.001")
    # Made-up fetches: 7 posts in the first, one of them landed twice, and 2 in each of the others.
    rows = [post(i, "velmora", fetch_id=0) for i in (*range(7), 6)] + [post(i, "velmora", fetch_id=1 + i % 5) for i in range(10, 20)]
    word = land.lexicon().where("word rlike '^[a-z]+$'").join(land.stop_words(), "word", "left_anti").first().word
    posts = posts_frame(spark, [r | {"tweet": f"velmora {word}"} for r in rows])
    posts.repartitionByRange(files, "fetch_id").write.parquet(f"{scratch}/landing")
    q = ingest.start_capped_ingest(
        spark.readStream.schema(posts.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing"),
        land.lexicon(), land.stop_words(), f"{scratch}/capped", f"{scratch}/ckpt", cap=5, name=f"capped_test_{files}",
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    stored = ingest.read_capped_fact(spark, f"{scratch}/capped")
    assert set(stored.columns) == set(FACT_COLUMNS) | {"_batch_id"}
    counts = {(r.fetch_id, r.id): r["count"] for r in stored.groupBy("fetch_id", "id").count().collect()}
    assert {i for f, i in counts if f == 0} == {2, 3, 4, 5, 6} and counts[0, 6] == 2 * counts[0, 5]
    assert {i for f, i in counts if f} == set(range(10, 20))


def test_scheduled_ingest_makes_up_for_missed_minutes(spark, data_root, scratch):
    land = Landing(spark, f"{data_root}/sf0.001")
    posts, lex, stop = land.posts(), land.lexicon(), land.stop_words()
    filled = schedule.backfill(posts, lex, stop).cache()
    ticks = [r.tick_at for r in filled.select("tick_at").distinct().orderBy("tick_at").limit(6).collect()]
    start, late, end = ticks[0] - dt.timedelta(seconds=30), ticks[1] + dt.timedelta(seconds=30), ticks[5] + dt.timedelta(seconds=5)

    def run(first: dt.datetime, last: dt.datetime) -> None:
        """Let the clock go on, in one micro-batch however long it stood."""
        n = int((last - first).total_seconds())
        seconds = spark.range(n).select((F.lit(first).cast("timestamp") + F.make_dt_interval(secs=F.col("id"))).alias("timestamp"))
        seconds.coalesce(1).write.mode("append").parquet(f"{scratch}/clock")
        clock = spark.readStream.schema("timestamp timestamp").parquet(f"{scratch}/clock")
        schedule.start_scheduled_ingest(
            spark, land.posts, lex, stop, f"{scratch}/ticks", f"{scratch}/ckpt", clock=clock, trigger={"availableNow": True}
        ).awaitTermination()

    run(start, late)
    run(late, end)
    stored = spark.read.schema(filled.schema).parquet(f"{scratch}/ticks")
    assert bag(stored.collect()) == bag(filled.where(F.col("tick_at").isin(ticks)).collect())


def test_global_rank_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("score"), F.col("id").alias("key"))
    order = [F.col("score").desc(), F.col("key")]
    ranked = global_rank(df, order, "rank")
    brute = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert bag(ranked.select("key", "rank").collect()) == bag(brute.select("key", "rank").collect())
