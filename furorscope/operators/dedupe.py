"""The stream dedupe's result computed over a whole landed table at once.

A stream that takes one fetch per micro-batch, with a watermark of
``delay`` seconds on post time, drops a row when its time is below the
largest post time of all earlier fetches minus ``delay`` (late), or when a
row of the same post was kept before.  The kept rows are therefore the
first non-late landing of each post; this computes them without replaying
fetches one by one.

The running maximum over fetches is computed in two levels so no task sees
every fetch: fetches are cut into contiguous id blocks, each block's
maximum goes into a prefix over at most ``blocks`` rows, and a window within
each block finishes the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furorscope.operators.broadcast import bounded_broadcast


def fetch_watermarks(
    posts: DataFrame, delay_seconds: int = 120, before: dt.datetime | None = None, blocks: int = 1024
) -> DataFrame:
    """Per fetch_id: the watermark in force when that fetch is processed (null for the first).

    ``before`` is the largest post time of fetches ahead of those in ``posts``.
    """
    per_fetch = posts.groupBy("fetch_id").agg(F.max("date").alias("_max"))
    lo, hi = per_fetch.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    if lo is None:
        return per_fetch.select("fetch_id", F.lit(None).cast("timestamp").alias("watermark"))
    width = max(1, -(-(hi - lo + 1) // blocks))
    blocked = per_fetch.withColumn("_block", F.floor((F.col("fetch_id") - F.lit(lo)) / F.lit(width)))
    # At most `blocks` rows reach this window.
    block_max = blocked.groupBy("_block").agg(F.max("_max").alias("_bmax"))
    before_block = block_max.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    within = Window.partitionBy("_block").orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocked.withColumn("_earlier", F.max("_max").over(within)).join(F.broadcast(before_block), "_block")
    top = F.greatest(F.col("_earlier"), F.col("_prior"), F.lit(before).cast("timestamp"))
    return earlier.select("fetch_id", (top - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("watermark"))


def dedupe_by_watermark(posts: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Each post's first landing not dropped as late; all columns unchanged."""
    marks = bounded_broadcast(fetch_watermarks(posts, delay_seconds))
    on_time = posts.join(marks, "fetch_id").where(
        F.col("watermark").isNull() | (F.col("date") >= F.col("watermark"))
    )
    w = Window.partitionBy("id").orderBy("fetch_id")
    return (
        on_time.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*posts.columns)
    )
