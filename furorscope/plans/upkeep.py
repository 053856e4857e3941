"""One lasting fact table, kept up in daily runs with a log of what each run did.

A run adds the day's fetches, purges the stored table and logs the rows added,
deleted and left.  The log is written last: a day that is in it is finished and
is never run again, and a run that was cut off starts over, replacing the
fetches it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from furorscope.operators.broadcast import bounded_broadcast
from furorscope.operators.time import utc_day
from furorscope.plans import jobs, tables
from furorscope.plans.runlog import RunLog
from furorscope.schema import DEFAULT_TERM
from furorscope.session import work_path

UPKEEP_LOG = StructType(
    [
        StructField("run_day", DateType()),
        StructField("rows_added", LongType()),
        StructField("rows_deleted", LongType()),
        StructField("rows_left", LongType()),
    ]
)


def fetch_days(posts: DataFrame) -> DataFrame:
    """``fetch_id`` and ``run_day``, the UTC date on which the fetch first ran."""
    first = posts.groupBy("fetch_id").agg(F.min("fetched_at").alias("_at"))
    return first.select("fetch_id", utc_day(F.col("_at")).alias("run_day"))


def keep_up(
    spark: SparkSession,
    posts: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    home: str,
    term: str = DEFAULT_TERM,
    until: dt.date | None = None,
) -> DataFrame:
    """Run every day of fetches, up to ``until``, that isn't in the log yet; return the log."""
    table = tables.store_table(spark, home)
    log = RunLog(spark, f"{home}/upkeep-log", UPKEEP_LOG)
    # Stored by day, so that each day's run reads a row for each of its own fetches instead of all posts.
    path = work_path(spark, "fetch-days")
    fetch_days(posts).hint("rebalance", "run_day").write.partitionBy("run_day").parquet(path)
    days = spark.read.schema("fetch_id bigint, run_day date").parquet(path)
    waiting = days.groupBy("run_day").agg(F.min("fetch_id").alias("first"), F.max("fetch_id").alias("last"))
    if until is not None:
        waiting = waiting.where(F.col("run_day") <= F.lit(until))
    # A row for each day.
    for day in waiting.join(log.read(), "run_day", "left_anti").orderBy("run_day").collect():
        fetches = days.where(F.col("run_day") == day.run_day).select("fetch_id")
        # The range of ids reaches the scan as a filter; the join picks the day's own.
        near = posts.where(F.col("fetch_id").between(day.first, day.last))
        landed = near.join(bounded_broadcast(fetches), "fetch_id", "left_semi").select(posts.columns)
        fact = jobs.fact_rows(landed, lexicon, stop_words, term, gathered=True)
        table.write_fetches(fact, fetches, gathered=True, between=(day.first, day.last))
        added = table.read().where(F.col("fetch_id").between(day.first, day.last)).join(fetches, "fetch_id", "left_semi").count()
        deleted = tables.purge(table)
        left = table.read().count()
        log.write([(day.run_day, added, deleted, left)], day.run_day.isoformat())
    return log.read()
