"""Ingest on the wall clock: every minute, tag the posts of the minute before.

Each tick at minute ``t`` looks back over ``[t - 60 s, t)`` of post time, as
one fetch does, and stores what it tagged under ``tick_at = t``.  A tick
that runs again replaces its own partition.  The same ticks can be
computed for a whole landed period at once (``backfill``), which is what a
scheduler that never missed a minute would have stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furorscope.operators.broadcast import bounded_broadcast
from furorscope.operators.selection import first_landing, recent_posts, select_posts
from furorscope.operators.tagging import enrich
from furorscope.operators.time import utc_floor
from furorscope.schema import DEFAULT_TERM, FACT_COLUMNS

LOOK_BACK_SECONDS = 60


def tick_of(date: Column, seconds: int = LOOK_BACK_SECONDS) -> Column:
    """The tick whose look-back window holds ``date``: the next whole period."""
    return utc_floor(date, seconds) + F.make_dt_interval(secs=F.lit(seconds))


def look_back_fact(
    posts: DataFrame, lexicon: DataFrame, stop_words: DataFrame, as_of: dt.datetime, term: str = DEFAULT_TERM
) -> DataFrame:
    """What the tick at ``as_of`` tags: each post of the minute before, once."""
    window = recent_posts(select_posts(posts, term), as_of, LOOK_BACK_SECONDS)
    fact = enrich(first_landing(window), lexicon, stop_words).select(*FACT_COLUMNS)
    return fact.withColumn("tick_at", F.lit(as_of).cast("timestamp"))


def backfill(
    posts: DataFrame, lexicon: DataFrame, stop_words: DataFrame, term: str = DEFAULT_TERM, ticks: DataFrame | None = None
) -> DataFrame:
    """Every tick over the landed period at once, or those in ``ticks`` (``tick_at``): fact columns plus tick_at."""
    selected = select_posts(posts, term).withColumn("tick_at", tick_of(F.col("date")))
    if ticks is not None:
        selected = selected.join(bounded_broadcast(ticks), "tick_at", "left_semi")
    # A tick sees each post once: its first landing among the rows whose
    # posting time falls in that tick's window.
    w = Window.partitionBy("tick_at", "id").orderBy("fetch_id")
    firsts = selected.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "tick_at")
    fact = enrich(firsts, lexicon, stop_words)
    return fact.withColumn("tick_at", tick_of(F.col("date"))).select(*FACT_COLUMNS, "tick_at")


def whole_minutes(seconds: DataFrame) -> DataFrame:
    """``tick_at`` for each minute that begins among ``seconds``, one row (``timestamp``) for each second."""
    minute = utc_floor(F.col("timestamp"), LOOK_BACK_SECONDS)
    begins = minute > F.col("timestamp") - F.make_dt_interval(secs=F.lit(1))
    return seconds.where(begins).select(minute.alias("tick_at")).distinct()


def start_scheduled_ingest(
    spark: SparkSession,
    read_posts,
    lexicon: DataFrame,
    stop_words: DataFrame,
    table_path: str,
    checkpoint: str,
    term: str = DEFAULT_TERM,
    name: str = "scheduled_ingest",
    clock: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a tick for every minute, driven by Spark's streaming trigger.

    ``clock`` is a stream with a row (``timestamp``) for each second, by
    default Spark's rate source.  After a slow tick or a stop, it goes on where
    it ended, so the next micro-batch holds all minutes that were missed.
    Each tick reads ``read_posts()`` (the landing table as it stands) and goes
    to its ``tick_at`` partition, which it replaces if it runs again.
    """
    if clock is None:
        clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def tick(batch: DataFrame, _batch_id: int) -> None:
        (
            backfill(read_posts(), lexicon, stop_words, term, whole_minutes(batch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("tick_at")
            .parquet(table_path)
        )

    return (
        clock.writeStream.foreachBatch(tick)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or {"processingTime": f"{LOOK_BACK_SECONDS} seconds"}))
        .start()
    )
