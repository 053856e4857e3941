"""Attacks as they happen: one stream from raw fetcher lines to incidents.

Each micro-batch is parsed once.  Unreadable lines go to a quarantine, tagged
rows to a fact table, and the severe ones, without repeats, to a small table that
the incidents are worked out from.  A batch writes under its own number, so one
that is replayed after a stop replaces what it had written, and the order in which
lines arrive changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from furorscope.operators.threats import with_emotions
from furorscope.operators.time import utc_floor
from furorscope.plans.jobs import all_terms_fact_rows
from furorscope.plans.line_ingest import QUARANTINE
from furorscope.plans.runlog import RunLog
from furorscope.schema import FACT, SEVERE_EMOTIONS
from furorscope.session import work_path
from furorscope.sources.raw_fetches import parse_payloads, quarantined_lines, valid_lines

MINUTE = 60

SEVERE = StructType(
    [
        StructField("search", StringType()),
        StructField("minute", TimestampType()),
        StructField("id", LongType()),
        StructField("user_id", LongType()),
        StructField("tweet_analysis", StringType()),
        StructField("sentiment", StringType()),
    ]
)
INCIDENTS = StructType(
    [
        StructField("search", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("threat_posts", LongType()),
        StructField("authors", LongType()),
        StructField("top_threat_id", LongType()),
    ]
)


def incidents(severe: DataFrame, min_posts: int = 5) -> DataFrame:
    """Unbroken runs of minutes in which ``min_posts`` different posts of a search term carry severe words.

    ``top_threat_id`` is the post with most different severe tags in the run, the
    smallest id of several.
    """
    severe = severe.distinct()
    posts = severe.select("search", "minute", "id").distinct().groupBy("search", "minute").agg(F.count(F.lit(1)).alias("_n"))
    # Minutes in a row keep their distance to their place among all hot minutes of the term.
    place = F.row_number().over(Window.partitionBy("search").orderBy("minute"))
    run = F.floor(F.unix_seconds("minute") / MINUTE) - place
    hot = posts.where(F.col("_n") >= min_posts).withColumn("_run", run)
    rows = severe.join(hot.select("search", "minute", "_run"), ["search", "minute"])
    each = rows.groupBy("search", "_run", "id").agg(F.count_distinct("tweet_analysis", "sentiment").alias("_tags"))
    worst = each.groupBy("search", "_run").agg(
        F.count(F.lit(1)).alias("threat_posts"), F.max_by("id", F.struct("_tags", -F.col("id"))).alias("top_threat_id")
    )
    span = rows.groupBy("search", "_run").agg(
        F.min("minute").alias("started_at"),
        (F.max("minute") + F.make_dt_interval(secs=F.lit(MINUTE))).alias("ended_at"),
        F.count_distinct("user_id").alias("authors"),
    )
    return span.join(worst, ["search", "_run"]).select(*INCIDENTS.fieldNames())


class ThreatMonitor:
    """The live monitor and its tables under ``home``."""

    def __init__(self, spark: SparkSession, home: str, lexicon: DataFrame, stop_words: DataFrame, min_posts: int = 5):
        self.home = home
        self.lexicon, self.stop_words, self.min_posts = lexicon, stop_words, min_posts
        self.quarantine = RunLog(spark, f"{home}/quarantine", QUARANTINE)
        self.fact = RunLog(spark, f"{home}/fact", FACT)
        self.severe = RunLog(spark, f"{home}/severe", SEVERE)
        self.found = RunLog(spark, f"{home}/incidents", INCIDENTS)

    def incidents(self) -> DataFrame:
        """The incidents as of the last micro-batch."""
        return self.found.read()

    def take(self, batch: DataFrame, number: int) -> None:
        """Ingest a micro-batch of raw lines and bring the incidents up to date."""
        spark, path = batch.sparkSession, work_path(batch.sparkSession, "parsed-lines")
        parsed = parse_payloads(batch)
        parsed.write.parquet(path)
        parsed = spark.read.schema(parsed.schema).parquet(path)
        self.quarantine.write(quarantined_lines(parsed).select(*QUARANTINE.fieldNames()), str(number), spread=True)
        posts = valid_lines(parsed, own_search=True)
        self.fact.write(all_terms_fact_rows(posts, self.lexicon, self.stop_words).select(*FACT.fieldNames()), str(number), spread=True)
        minute = utc_floor(F.col("date"), MINUTE).alias("minute")
        severe = with_emotions(self.fact.read(str(number)), SEVERE_EMOTIONS)
        self.severe.write(severe.select("search", minute, "id", "user_id", "tweet_analysis", "sentiment").distinct(), str(number), spread=True)
        # Incidents only grow or join, so there is always a row to replace the last result with.
        self.found.write(incidents(self.severe.read(), self.min_posts), "latest")

    def start(self, lines: DataFrame, name: str = "threat_monitor", trigger: dict | None = None) -> StreamingQuery:
        """Start the named query; by default a micro-batch every 60 seconds."""
        writer = lines.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.home}/checkpoint")
        return writer.queryName(name).trigger(**(trigger or {"processingTime": "60 seconds"})).start()
