"""The whole ingest from raw fetcher lines: parse once, tag the posts, set unreadable lines aside.

The parse is written to the session's shared folder and read by both halves: the
fact table takes the tagged posts, the quarantine the lines that cannot be read,
with the reason.  Running it again for lines already ingested changes neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from furorscope.plans import jobs, tables
from furorscope.plans.runlog import folder_exists
from furorscope.schema import DEFAULT_TERM
from furorscope.session import work_path
from furorscope.sources.raw_fetches import parse_payloads, quarantined_lines, valid_lines

TABLE = "tweets_from_lines"

QUARANTINE = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("payload", StringType()),
        StructField("reason", StringType()),
    ]
)


@dataclass
class LineIngest:
    """The fact table of raw lines and their quarantine, both under ``home``."""

    spark: SparkSession
    home: str

    @property
    def table(self) -> tables.FactTable:
        return tables.store_table(self.spark, self.home, TABLE)

    def quarantine(self) -> DataFrame:
        """Unreadable lines so far: fetch_id, line_no, payload and the reason."""
        path = f"{self.home}/quarantine"
        if not folder_exists(self.spark, path):
            return self.spark.createDataFrame([], QUARANTINE)
        return self.spark.read.schema(QUARANTINE).parquet(path)

    def run(self, raw: DataFrame, lexicon: DataFrame, stop_words: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
        """Ingest ``raw`` lines and return the fact table."""
        parsed = parse_payloads(raw)
        path = work_path(self.spark, "parsed-lines")
        parsed.write.parquet(path)
        parsed = self.spark.read.schema(parsed.schema).parquet(path)

        # A line never changes, so one that is set aside already stays as it is.
        new = quarantined_lines(parsed).join(self.quarantine().select("fetch_id", "line_no"), ["fetch_id", "line_no"], "left_anti")
        new.select(*QUARANTINE.fieldNames()).write.mode("append").parquet(f"{self.home}/quarantine")
        fact = jobs.fact_rows(valid_lines(parsed), lexicon, stop_words, term)
        return jobs.ingest(self.table, fact, parsed.select("fetch_id"))
