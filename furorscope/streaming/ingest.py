"""Continuous ingest: landing posts are tagged and appended to the fact table.

The tagging plan is stateless (two generators and two stream-static
broadcast joins), so each micro-batch is tagged on its own and the table
equals the batch job's whatever the batch boundaries.  A micro-batch adds a
file for each of its tasks, however many fetches it holds.  The Parquet file
sink records every committed batch in its log, so a batch replayed after a
failure adds no rows and a restart from the checkpoint loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from furorscope.operators.selection import select_posts
from furorscope.operators.tagging import enrich
from furorscope.schema import DEFAULT_TERM, FACT, FACT_COLUMNS

FETCH_INTERVAL = "60 seconds"


def tagged_stream(
    posts_stream: DataFrame, lexicon: DataFrame, stop_words: DataFrame, term: str = DEFAULT_TERM
) -> DataFrame:
    """Fact rows of a stream of landing posts."""
    return enrich(select_posts(posts_stream, term), lexicon, stop_words).select(*FACT_COLUMNS)


def start_ingest(
    posts_stream: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    table_path: str,
    checkpoint: str,
    term: str = DEFAULT_TERM,
    name: str = "ingest_posts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the named ingest query; it appends each micro-batch to ``table_path``.

    ``trigger`` defaults to one micro-batch every 60 seconds, the fetch
    interval; pass ``{"availableNow": True}`` to drain what has landed and stop.
    The query is listed in ``spark.streams.active`` under ``name`` and stops
    with ``stop()``.
    """
    trigger = trigger or {"processingTime": FETCH_INTERVAL}
    return (
        tagged_stream(posts_stream, lexicon, stop_words, term)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start(table_path)
    )


def read_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact table the ingest stream wrote (committed batches only)."""
    return spark.read.schema(FACT).parquet(table_path).select(*FACT_COLUMNS)


def read_fact_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact table as a stream of the rows each ingest batch appends."""
    return spark.readStream.schema(FACT).parquet(table_path).select(*FACT_COLUMNS)


def newest_posts(selected: DataFrame, cap: int) -> DataFrame:
    """Rows of the ``cap`` newest posts of each fetch; repeated rows of a post count once and stay together."""
    order = Window.partitionBy("fetch_id").orderBy(F.col("date").desc(), F.col("id").desc())
    return selected.withColumn("_place", F.dense_rank().over(order)).where(F.col("_place") <= cap).drop("_place")


def start_capped_ingest(
    posts_stream: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    table_path: str,
    checkpoint: str,
    term: str = DEFAULT_TERM,
    cap: int = 100,
    name: str = "capped_ingest_posts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest that keeps only the ``cap`` newest selected posts of each fetch.

    This mimics a fetcher that returns at most ``cap`` posts per call.  A
    fetch has to land in one piece, so that one micro-batch holds all of it;
    how many fetches share a micro-batch makes no difference.  Each batch is written
    to its own ``_batch_id`` partition with a dynamic overwrite, so a
    replayed batch replaces its earlier output instead of adding to it.
    """
    trigger = trigger or {"processingTime": FETCH_INTERVAL}

    def write(batch: DataFrame, batch_id: int) -> None:
        capped = newest_posts(select_posts(batch, term), cap)
        fact = enrich(capped, lexicon, stop_words).select(*FACT_COLUMNS)
        (
            fact.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch_id")
            .parquet(table_path)
        )

    return (
        posts_stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def read_capped_fact(spark: SparkSession, table_path: str) -> DataFrame:
    schema = StructType([*FACT.fields, StructField("_batch_id", LongType())])
    return spark.read.schema(schema).parquet(table_path)
