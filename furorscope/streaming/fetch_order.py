"""Exact dedupe of landed posts as a stream, fetch by fetch.

A row is dropped when its post was kept before, or when it is older than the
largest date of all earlier fetches less two minutes.  Spark's own watermark
moves once per micro-batch, so its result depends on how fetches are batched.
Here each micro-batch, whatever number of fetches it holds, works out the
watermark of every fetch from what earlier batches left: the largest date so far
and the posts kept that are not older than the watermark.  Older posts need no
memory, as a post's date is the same in every fetch: they are late by themselves.

Each batch writes its posts and its largest date under its own number and reads
those of lower numbers only.  So a batch that is replayed after a stop replaces
what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from furorscope.operators.dedupe import fetch_watermarks
from furorscope.plans.runlog import RunLog
from furorscope.schema import POSTS

DELAY_SECONDS = 120
LARGEST = StructType([StructField("largest", TimestampType())])

#: Rows of a landing file, and the least number of files.
FILE_ROWS, LEAST_FILES = 1_000_000, 4


def land_in_order(posts: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``posts`` to ``path`` as files that follow each other in fetch order, each with whole fetches.

    A stream reads files by age, so they are written one after the other.
    """
    files = max(LEAST_FILES, -(-posts.count() // file_rows))
    cuts = sorted(set(posts.approxQuantile("fetch_id", [k / files for k in range(1, files)], 0.01)))
    # As a double, a fetch id can be off by a little, but every cut is one number for both sides.
    low = None
    for high in [*(int(c) for c in cuts), None]:
        part = posts if low is None else posts.where(F.col("fetch_id") > low)
        part = part if high is None else part.where(F.col("fetch_id") <= high)
        part.coalesce(1).write.mode("append").parquet(path)
        low = high


class ExactDedupe:
    """The posts that the stream kept so far, and what its next batch has to know, under ``home``."""

    def __init__(self, spark: SparkSession, home: str, delay_seconds: int = DELAY_SECONDS):
        self.kept = RunLog(spark, f"{home}/kept", POSTS)
        self.largest = RunLog(spark, f"{home}/largest", LARGEST)
        self.delay_seconds = delay_seconds

    def read(self) -> DataFrame:
        return self.kept.read()

    def take(self, batch: DataFrame, number: int) -> None:
        """Judge a micro-batch of whole fetches, all later than those of the batches before."""
        before = self.largest.before(number).agg(F.max("largest")).first()[0]
        marks = fetch_watermarks(batch, self.delay_seconds, before)
        on_time = batch.join(marks, "fetch_id").where(F.col("watermark").isNull() | (F.col("date") >= F.col("watermark")))
        first = F.row_number().over(Window.partitionBy("id").orderBy("fetch_id"))
        fresh = on_time.withColumn("_rn", first).where("_rn = 1").select(*POSTS.fieldNames())
        if before is not None:
            oldest = F.lit(before) - F.make_dt_interval(secs=F.lit(self.delay_seconds))
            known = self.kept.before(number).where(F.col("date") >= oldest).select("id")
            fresh = fresh.join(known, "id", "left_anti").select(*POSTS.fieldNames())
        self.kept.write(fresh, str(number), spread=True)
        largest = F.greatest(F.max("date"), F.lit(before).cast("timestamp"))
        self.largest.write(batch.agg(largest.alias("largest")), str(number))

    def start(self, posts_stream: DataFrame, checkpoint: str, name: str = "exact_dedupe", trigger: dict | None = None) -> StreamingQuery:
        """Start the named query; by default a micro-batch every 60 seconds."""
        writer = posts_stream.writeStream.foreachBatch(self.take).option("checkpointLocation", checkpoint)
        return writer.queryName(name).trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def differences(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows that only one of two results has, with ``only_in``: ``stream`` or ``batch``. Post by post and fetch."""
    keys = ["id", "fetch_id"]
    left, right = streamed.select(*keys), batch.select(*keys)
    return (
        left.exceptAll(right).withColumn("only_in", F.lit("stream"))
        .unionAll(right.exceptAll(left).withColumn("only_in", F.lit("batch")))
    )
