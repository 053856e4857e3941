"""Dropping re-fetched and late posts from a stream of landing posts.

With a watermark of ``delay`` on post time, Spark keeps one state entry per
post id only until the watermark passes the post's time, so state stays
bounded while re-fetches inside that span are dropped and posts arriving
later than the watermark are dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from furorscope.schema import POSTS

DEDUPE_DELAY_SECONDS = 120


def watermark_delay(seconds: int) -> str:
    """The delay to give Spark so that a row is late only when *strictly* older.

    Spark drops a row whose time is at or below the watermark, which it keeps
    in milliseconds.  One millisecond more of delay turns that into "below
    max time minus ``seconds``" for post times in whole milliseconds.
    """
    return f"{seconds * 1000 + 1} milliseconds"


def dedupe_posts(posts_stream: DataFrame, delay_seconds: int = DEDUPE_DELAY_SECONDS) -> DataFrame:
    """Each post id once, late posts dropped; all post columns unchanged."""
    return posts_stream.withWatermark("date", watermark_delay(delay_seconds)).dropDuplicatesWithinWatermark(["id"])


def start_dedupe(
    posts_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    delay_seconds: int = DEDUPE_DELAY_SECONDS,
    name: str = "dedupe_posts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the kept posts to Parquet at ``out_path`` (exactly once).

    With support for several stateful operators, Spark judges late rows by the
    watermark of the batch before last.  This query has one such operator, so
    that support is off while it starts, and a backlog is judged like live posts.
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    conf, key = posts_stream.sparkSession.conf, "spark.sql.streaming.statefulOperator.allowMultiple"
    previous = conf.get(key)
    conf.set(key, "false")
    try:
        return _start(posts_stream, out_path, checkpoint, delay_seconds, name, trigger)
    finally:
        conf.set(key, previous)


def _start(
    posts_stream: DataFrame, out_path: str, checkpoint: str, delay_seconds: int, name: str, trigger: dict
) -> StreamingQuery:
    return (
        dedupe_posts(posts_stream, delay_seconds)
        .select(*POSTS.fieldNames())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start(out_path)
    )
