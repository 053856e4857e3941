"""The lasting table: daily upkeep and minute ingest, stopped, run again and compared with one batch."""

from __future__ import annotations

import datetime as dt

import pytest
from made_posts import bag, post, posts_frame
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from furorscope.plans import jobs, tables, upkeep
from furorscope.plans.landing import Landing
from furorscope.plans.minutes import MinuteIngest
from furorscope.schema import FACT_COLUMNS

DAY = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def words(spark):
    # Made-up word lists.
    lexicon = spark.createDataFrame([("awful", "disgust"), ("awful", "negative"), ("outage", "fear")], "word string, sentiment string")
    return lexicon, spark.createDataFrame([("the", "alpha")], "word string, source string")


def at(days: int = 0, minutes: float = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=days, minutes=minutes)


def landed(spark):
    rows = [
        post(1, "velmora awful awful", date=at(), fetch_id=1),
        post(2, "velmora outage", date=at(), fetch_id=1),
        post(1, "velmora awful awful", date=at(), fetch_id=2, fetched_at=at(1)),
        post(3, "nothing of note", date=at(1), fetch_id=3, fetched_at=at(2)),
        post(1, "velmora awful awful", date=at(), fetch_id=4, fetched_at=at(3)),
        post(4, "velmora the outage", date=at(3), fetch_id=5),
    ]
    return posts_frame(spark, rows)


def test_a_run_cut_off_before_its_log_starts_over(spark, words, scratch):
    posts = landed(spark)
    upkeep.keep_up(spark, posts, *words, scratch, until=DAY.date())
    half_done = jobs.fact_rows(posts.where("fetch_id = 2"), *words)
    tables.store_table(spark, scratch).write_fetches(half_done)
    log = upkeep.keep_up(spark, posts, *words, scratch)
    assert [r.rows_left for r in log.orderBy("run_day").collect()] == [3, 3, 3, 4]


def test_minutes_missed_in_a_stop_are_made_up(spark, data_root, scratch):
    land = Landing(spark, f"{data_root}/sf0.001")
    posts, lists = land.posts(), (land.lexicon(), land.stop_words())
    whole = MinuteIngest(spark, f"{scratch}/whole").catch_up(posts, *lists)
    parts = MinuteIngest(spark, f"{scratch}/parts")
    for stop in (dt.datetime(2026, 3, 5, 7, 30, 30, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 5, 7, 31, tzinfo=dt.timezone.utc), None):
        parts.catch_up(posts, *lists, until=stop)
    parts.catch_up(posts, *lists)
    log = bag(whole.log().collect())
    assert bag(parts.log().collect()) == log
    fact = bag(jobs.fact_rows(posts, *lists).select(*FACT_COLUMNS).collect())
    assert bag(whole.read().collect()) == bag(parts.read().collect()) == fact
    assert sum(r[2] for r in log) == len(fact)
    minutes = sorted(r[0] for r in log)
    assert all(b - a == dt.timedelta(minutes=1) for a, b in zip(minutes, minutes[1:]))
    low, high = posts.agg(F.date_trunc("minute", F.min("date")), F.date_trunc("minute", F.max("date"))).first()
    assert bag([(low, high)]) == [(minutes[0], minutes[-1])]


def test_no_posts_no_minutes(spark, words, scratch):
    ingest = MinuteIngest(spark, scratch).catch_up(landed(spark).limit(0), *words)
    assert ingest.log().count() == ingest.read().count() == 0
    assert upkeep.keep_up(spark, landed(spark).limit(0), *words, f"{scratch}/days").count() == 0


def test_upkeep_reads_the_posts_few_times(spark, words, scratch):
    posts, read = landed(spark), spark.sparkContext.accumulator(0)

    def note(row):
        read.add(1)
        return row

    noted = spark.createDataFrame(posts.rdd.map(note), posts.schema)
    days = upkeep.keep_up(spark, noted, *words, scratch).count()
    # Once for the days of all fetches, and for each day its posts.
    assert days > 1 and read.value <= posts.count() * (1 + 2 * days)


def test_a_day_reads_its_own_fetches(spark, words, scratch, monkeypatch):
    seen, write = [], tables.FactTable.write_fetches

    def watched(table, fact, fetches, **kwargs):
        files = fetches.select("fetch_id", F.input_file_name().alias("file")).collect()
        seen.append(({r.fetch_id for r in files}, {r.file for r in files}))
        write(table, fact, fetches, **kwargs)

    monkeypatch.setattr(tables.FactTable, "write_fetches", watched)
    upkeep.keep_up(spark, landed(spark), *words, scratch)
    assert [fetches for fetches, _ in seen] == [{1}, {2}, {3}, {4, 5}]
    # No file holds the fetches of two days.
    files = [file for _, own in seen for file in own]
    assert len(files) == len(set(files))


def test_gathered_rows_of_a_day_lie_together(spark, words):
    fact = jobs.fact_rows(landed(spark).repartition(7), *words, gathered=True)
    places = {(r.on, r.place) for r in fact.select(F.to_date("date").alias("on"), F.spark_partition_id().alias("place")).collect()}
    assert len(places) == len({on for on, _ in places}) > 1


def test_wide_rows_are_not_sorted_to_be_stored(spark, words, scratch, monkeypatch):
    # More days in one task than it may have open, one of them unknown.
    monkeypatch.setattr(tables, "MAX_OPEN_DAYS", 2, raising=False)
    plans, insert = [], DataFrameWriter.insertInto

    def watched(writer, name, overwrite=None):
        writer._df.createOrReplaceTempView("written")
        plans.append(spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM written").first()[0])
        insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", watched)
    posts = posts_frame(spark, [post(i, "velmora awful", date=at(i % 5)) for i in range(20)] + [post(30, "velmora outage") | {"date": None}])
    fact = jobs.fact_rows(posts, *words).coalesce(1)
    table = tables.store_table(spark, scratch)
    table.write_fetches(fact, gathered=True)
    assert bag(table.read().collect()) == bag(fact.select(*FACT_COLUMNS).collect())
    assert plans and all("WriteFiles" in x and "Sort" not in x for x in plans)
