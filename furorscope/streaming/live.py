"""Live reports over the fact table while the ingest stream grows it.

Counts per word or emotion are kept by Spark's state store and re-emitted
whole (complete mode) after every trigger; the state holds one row per
group, bounded by the lexicon.  Reports that need distinct posts are built
from per-batch partial results written to their own partition, so a
replayed batch replaces its partial instead of counting twice, and no
unbounded distinct state is kept.  The threat ranking is recomputed from the
stored table after each trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furorscope.operators.analytics import HOUR, MINUTE
from furorscope.operators.threats import active_threats1
from furorscope.operators.time import utc_floor
from furorscope.schema import SEVERE_EMOTIONS

VERSION = "_version"
PARTIAL_BATCH = "_batch_id"
#: Partitions that the state of counts is kept in. Each costs a task and files in every trigger.
STATE_PARTITIONS = 8
#: The columns of fact rows that partial results are made of.
PARTIAL_COLUMNS = ["date", "id", "tweet_analysis", "sentiment"]


class _VersionWriter:
    """Writes whole results as numbered versions under one folder.

    Each version is its own partition, replaced if its batch is replayed.
    Versions that this writer itself wrote and that are two or more behind
    the newest are deleted, so readers of the latest or previous version are
    safe and nothing written by another run is touched.
    """

    def __init__(self, out_path: str):
        self.out_path = out_path
        self.written: list[int] = []

    def __call__(self, result: DataFrame, version: int) -> None:
        spark = result.sparkSession
        (
            result.withColumn(VERSION, F.lit(version).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(self.out_path)
        )
        self.written.append(version)
        stale = [v for v in self.written if v < version - 1]
        if stale:
            jvm = spark.sparkContext._jvm
            root = jvm.org.apache.hadoop.fs.Path(self.out_path)
            fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            for v in stale:
                fs.delete(jvm.org.apache.hadoop.fs.Path(root, f"{VERSION}={v}"), True)
            self.written = [v for v in self.written if v >= version - 1]


def read_latest(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete version of a result written after each trigger."""
    versions = spark.read.parquet(out_path)
    latest = versions.agg(F.max(VERSION)).first()[0]
    return versions.where(F.col(VERSION) == latest).drop(VERSION)


def start_live_counts(
    fact_stream: DataFrame,
    keys: Sequence[str],
    out_path: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Row counts per ``keys``, the whole result rewritten after every trigger.

    The state has one row per group, so it is kept in few partitions.
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    counts = fact_stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_VersionWriter(out_path))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
    )
    # A query keeps the settings that it starts with.
    conf, key = fact_stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    previous = conf.get(key)
    conf.set(key, str(min(int(previous), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        conf.set(key, previous)


def start_partials(
    fact_stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to its own partition.

    Spark reads every column of a stream whose batches go to a function, so
    the batches hold ``PARTIAL_COLUMNS`` only.
    """
    trigger = trigger or {"processingTime": "60 seconds"}

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            partial(batch)
            .withColumn(PARTIAL_BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTIAL_BATCH)
            .parquet(out_path)
        )

    return (
        fact_stream.select(*PARTIAL_COLUMNS).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def hourly_partial(batch: DataFrame) -> DataFrame:
    """Per batch: rows per (hour, emotion, post)."""
    return batch.groupBy(utc_floor(F.col("date"), HOUR).alias("hour_start"), "sentiment", "id").agg(
        F.count(F.lit(1)).alias("n")
    )


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Rows and distinct posts per (hour, emotion) from all partials so far."""
    return partials.groupBy("hour_start", "sentiment").agg(
        F.sum("n").cast("bigint").alias("n"), F.count_distinct("id").alias("posts")
    )


def severe_partial(batch: DataFrame) -> DataFrame:
    """Per batch: distinct severe (minute, post, word, emotion)."""
    severe = batch.where(F.col("sentiment").isin(list(SEVERE_EMOTIONS)))
    return severe.select(
        utc_floor(F.col("date"), MINUTE).alias("minute_start"), "id", "tweet_analysis", "sentiment"
    ).distinct()


def alerts_from_partials(partials: DataFrame, min_posts: int = 5) -> DataFrame:
    """Minutes with at least ``min_posts`` distinct severe posts, from all partials."""
    per_minute = partials.groupBy("minute_start").agg(
        F.count_distinct("id").alias("threat_posts"),
        F.count_distinct("id", "tweet_analysis", "sentiment").alias("severe_pairs"),
    )
    return per_minute.where(F.col("threat_posts") >= min_posts)


def start_threat_refresh(
    fact_stream: DataFrame,
    read_table: Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    name: str = "threat_refresh",
    trigger: dict | None = None,
) -> StreamingQuery:
    """After each batch of new fact rows, re-rank threats from the stored table.

    The stream only signals that the table changed; the ranking is computed
    from ``read_table()`` as it then stands, so no per-post state is kept in
    the stream.
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    write = _VersionWriter(out_path)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        write(active_threats1(read_table()), batch_id)

    return (
        fact_stream.select("id").writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )
