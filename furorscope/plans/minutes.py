"""Ingest of every minute of post time, none lost and none counted twice.

A run takes all whole minutes since the last one in the log, usually one, after
a stop all that were missed.  Its rows go to a partition named after its first
minute, and the log is written last.  So a run that was cut off starts again
from the same minute and replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from furorscope.operators.selection import select_posts
from furorscope.operators.tagging import enrich
from furorscope.operators.time import utc_floor
from furorscope.plans.runlog import RunLog
from furorscope.schema import DEFAULT_TERM, FACT, FACT_COLUMNS

MINUTE = 60

MINUTE_LOG = StructType(
    [StructField("minute_start", TimestampType()), StructField("posts", LongType()), StructField("rows_added", LongType())]
)


class MinuteIngest:
    """A table of tagged rows and the log of its minutes, both under ``home``."""

    def __init__(self, spark: SparkSession, home: str, term: str = DEFAULT_TERM):
        self.spark = spark
        self.term = term
        self.rows = RunLog(spark, f"{home}/rows", FACT)
        self.minutes = RunLog(spark, f"{home}/minutes", MINUTE_LOG)

    def read(self) -> DataFrame:
        """The tagged rows of all finished minutes."""
        return self.rows.read().select(*FACT_COLUMNS)

    def log(self) -> DataFrame:
        """A row for each finished minute: distinct posts kept and fact rows added, 0 where there were none."""
        return self.minutes.read()

    def catch_up(
        self, posts: DataFrame, lexicon: DataFrame, stop_words: DataFrame, until: dt.datetime | None = None
    ) -> MinuteIngest:
        """Ingest every whole minute after the last finished one and before ``until``, by default up to the last post's."""
        second = F.floor(F.unix_micros("date") / 1_000_000)
        low, high = posts.agg(F.floor(F.min(second) / MINUTE), F.floor(F.max(second) / MINUTE)).first()
        done = self.log().agg(F.floor(F.unix_seconds(F.max("minute_start")) / MINUTE)).first()[0]
        if low is None:
            return self
        first = low if done is None else done + 1
        last = high if until is None else min(high, int(until.timestamp()) // MINUTE - 1)
        if first > last:
            return self
        start, end = (F.timestamp_seconds(F.lit(m * MINUTE)) for m in (first, last + 1))
        kept = select_posts(posts.where((F.col("date") >= start) & (F.col("date") < end)), self.term)
        run = str(first)
        self.rows.write(enrich(kept, lexicon, stop_words).select(*FACT_COLUMNS), run, spread=True)

        minute = utc_floor(F.col("date"), MINUTE).alias("minute_start")
        added = self.rows.read(run).groupBy(minute).agg(F.count(F.lit(1)).alias("rows_added"))
        seen = kept.groupBy(minute).agg(F.count_distinct("id").alias("posts"))
        every = self.spark.range(first, last + 1).select(F.timestamp_seconds(F.col("id") * MINUTE).alias("minute_start"))
        counted = every.join(seen, "minute_start", "left").join(added, "minute_start", "left").na.fill(0)
        self.minutes.write(counted.select(*MINUTE_LOG.fieldNames()), run)
        return self

    def start(
        self,
        read_posts: Callable[[], DataFrame],
        lexicon: DataFrame,
        stop_words: DataFrame,
        checkpoint: str,
        name: str = "minute_ingest",
        clock: DataFrame | None = None,
    ) -> StreamingQuery:
        """Catch up every minute, on the clock of a stream with a ``timestamp`` column, by default Spark's own."""
        if clock is None:
            clock = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()

        def tick(batch: DataFrame, _batch_id: int) -> None:
            now = batch.agg(F.max("timestamp")).first()[0]
            if now is not None:
                self.catch_up(read_posts(), lexicon, stop_words, now)

        trigger = {"processingTime": f"{MINUTE} seconds"}
        return clock.writeStream.foreachBatch(tick).option("checkpointLocation", checkpoint).queryName(name).trigger(**trigger).start()
