"""The fact table: created if absent, written a fetch at a time, purged in place.

The table is Parquet, partitioned by the day of posting, so that reports read only
the days they need and a fetch adds a few files.  New fetches are appended.  A
fetch that the table already holds is replaced, with whatever it brings now, so
re-running ingest leaves the table as the posts say.  A purge looks for duplicates
in four narrow columns and rewrites only the days that hold some.  Spark stages
new files and moves them into place when all are written.
"""

from __future__ import annotations

import datetime as dt
import logging
import zlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furorscope.operators import duplicates, threats
from furorscope.operators.broadcast import bounded_broadcast
from furorscope.operators.time import utc_day
from furorscope.schema import FACT, FACT_COLUMNS, TAGGED_COLUMNS, ddl
from furorscope.session import work_path

MAIN_TABLE = "tweets"
VIEW_NAMES = ("all_tweets", "active_threats1", "active_threats2", "dupe_checker")
#: Rows to delete that are sent to every task, a file name and a row number each.
MAX_BROADCAST_DELETES = 500_000
#: Days that a task writes side by side; it sorts the rows that are left when it meets more.
MAX_OPEN_DAYS = 20

DAY = "post_day"

log = logging.getLogger(__name__)


def post_day() -> Column:
    """The partition of a row; rows without a date share the first day of the calendar."""
    return F.coalesce(utc_day(F.col("date")), F.lit(dt.date(1970, 1, 1)))


def gather_days(posts: DataFrame) -> DataFrame:
    """``posts`` with those of a day in few partitions; adaptive execution splits an unusually large day.

    Tagging makes several wide rows of a post and leaves them where it is, so
    posts are gathered before it at a fraction of the cost.
    """
    return posts.withColumn(DAY, post_day()).hint("rebalance", DAY)


def store_table(spark: SparkSession, home: str, name: str = MAIN_TABLE) -> FactTable:
    """The table ``name`` kept under the folder ``home``, which has a database of its own."""
    database = f"posts_{zlib.crc32(home.encode()):08x}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{home}'")
    return FactTable(spark, f"{database}.{name}").ensure()


class FactTable:
    """A named fact table, stored under ``path`` or where its database keeps its tables."""

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        self.spark = spark
        self.name = name
        self.path = path

    def ensure(self) -> FactTable:
        """Create the table if it does not exist yet (idempotent).

        An existing table of the same name must live at this table's path, if it has one.
        """
        place = f"LOCATION '{self.path}'" if self.path else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl(FACT)}, {DAY} date) USING parquet PARTITIONED BY ({DAY}) {place}"
        )
        if self.path:
            location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").first()
            if location.data_type.rstrip("/").removeprefix("file:") != self.path.rstrip("/").removeprefix("file:"):
                raise ValueError(f"table {self.name} already lives at {location.data_type}, not {self.path}")
        return self

    def write_fetches(
        self, fact: DataFrame, fetches: DataFrame | None = None, gathered: bool = False, between: tuple[int, int] | None = None
    ) -> None:
        """Write ``fact`` in place of what the table holds of its fetches.

        ``fetches`` (``fetch_id``) names all fetches that ``fact`` was made from,
        also those without rows; by default they are those in ``fact``.  A write
        that was cut off can run again.  Rows tagged from posts that
        :func:`gather_days` brought together are ``gathered`` and written where they are.
        If all fetches lie ``between`` two ids, files without such ids aren't searched for them.
        """
        fetches = (fact if fetches is None else fetches).select("fetch_id").distinct()
        stored = self.spark.table(self.name)
        near = stored.where(F.col("fetch_id").between(*between)) if between else stored
        held = near.join(bounded_broadcast(fetches), "fetch_id", "left_semi").select(DAY).distinct()
        days = [r[0] for r in held.collect()]
        if not days:
            self._insert(fact, overwrite=False, gathered=gathered)
            return
        path = work_path(self.spark, "fetches")
        fact.select(*FACT_COLUMNS).write.parquet(path)
        fresh = self.spark.read.schema(FACT).parquet(path)
        others = stored.where(F.col(DAY).isin(days)).join(bounded_broadcast(fetches), "fetch_id", "left_anti")
        self.replace_days(fresh.where(post_day().isin(days)).unionByName(others.select(*FACT_COLUMNS)), days)
        self._insert(fresh.where(~post_day().isin(days)), overwrite=False)

    def replace_days(self, fact: DataFrame, days: list[dt.date]) -> None:
        """Put ``fact`` in place of all rows of ``days``; days without a row are dropped."""
        filled = {r[0] for r in fact.select(post_day()).distinct().collect()}
        self._insert(fact, overwrite=True)
        gone = [f"PARTITION ({DAY} = DATE'{d}')" for d in days if d not in filled]
        if gone:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(gone)}")

    def _insert(self, fact: DataFrame, overwrite: bool, gathered: bool = False) -> None:
        """Add rows, or replace the days that they fall on.

        Rows are rebalanced by day first, unless they are ``gathered``: each lands in
        few files, and adaptive execution splits a day that is unusually large.  A task
        has few days then and keeps their files open, as sorting wide rows by day would
        hold them all in memory or spill them.
        """
        rows = fact.select(*FACT_COLUMNS, post_day().alias(DAY))
        rows = rows if gathered else rows.hint("rebalance", DAY)
        conf = self.spark.conf
        needed = {
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
            "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_DAYS),
        }
        previous = {key: conf.get(key) for key in needed}
        try:
            for key, value in needed.items():
                conf.set(key, value)
            rows.write.insertInto(self.name, overwrite=overwrite)
        finally:
            for key, value in previous.items():
                conf.set(key, value)

    def last_fetch(self) -> int | None:
        """The largest id of the fetches ingested, with or without rows."""
        known = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where("key = 'last_fetch'").first()
        return int(known.value) if known else None

    def note_fetches(self, fetches: DataFrame) -> None:
        """Remember the largest of ``fetches`` as ingested."""
        newest = max((f for f in (fetches.agg(F.max("fetch_id")).first()[0], self.last_fetch()) if f is not None), default=None)
        if newest is not None:
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('last_fetch' = '{newest}')")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*FACT_COLUMNS)

    def view_name(self, view: str) -> str:
        """``view`` for the main table; other tables put their own name before it."""
        own = self.name.rsplit(".", 1)[-1]
        return view if own == MAIN_TABLE else f"{own}_{view}"

    def register_views(self) -> None:
        """Make the table and its four standing views queryable by name in this session."""
        fact = self.read()
        if "." in self.name:
            fact.createOrReplaceTempView(self.name.rsplit(".", 1)[-1])
        all_tweets(fact).createOrReplaceTempView(self.view_name("all_tweets"))
        threats.active_threats1(fact).createOrReplaceTempView(self.view_name("active_threats1"))
        threats.active_threats2(fact).createOrReplaceTempView(self.view_name("active_threats2"))
        duplicates.dupe_checker(fact).createOrReplaceTempView(self.view_name("dupe_checker"))


def all_tweets(fact: DataFrame) -> DataFrame:
    """Distinct tagged rows over the 40 columns, by date (nulls first), id, word, emotion.

    Rows are put in order before equal ones are dropped, which then lie together, so
    that the wide rows are shuffled once for both.
    """
    order = [F.col("date").asc_nulls_first(), F.col("id"), F.col("tweet_analysis"), F.col("sentiment")]
    return fact.select(*TAGGED_COLUMNS).repartitionByRange(*order).distinct().orderBy(*order)


def purge(table: FactTable, stop_first: Iterable[StreamingQuery] = ()) -> int:
    """Delete duplicate rows of ``table`` where they lie and return how many went.

    Ingest streams writing to the table are stopped first.  One row per post,
    word and emotion stays, from its first fetch.  Which rows go is found from
    the key, the fetch and each row's place in its file, so no post text is
    shuffled unless more than ``MAX_BROADCAST_DELETES`` rows go at once.  The
    count is logged and kept as the table's property ``rows_deleted``.  A purge
    that was cut off can run again: it finds what is left to delete.
    """
    for q in stop_first:
        if q.isActive:
            q.stop()
            q.awaitTermination()
    spark = table.spark
    place = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    stored = spark.table(table.name).select(*FACT_COLUMNS, DAY, *place)
    order = ["fetch_id", "_file", "_row"]
    found = duplicates.later_copies(stored.select(*duplicates.PURGE_KEY, DAY, *order), order)
    path = work_path(spark, "deleted-rows")
    found.select(DAY, "_file", "_row").write.parquet(path)
    gone = spark.read.schema(f"{DAY} date, _file string, _row bigint").parquet(path)
    per_day = {r[0]: r[1] for r in gone.groupBy(DAY).count().collect()}
    deleted = sum(per_day.values())
    if deleted:
        touched = stored.where(F.col(DAY).isin(list(per_day)))
        kept = touched.join(bounded_broadcast(gone, MAX_BROADCAST_DELETES), [DAY, "_file", "_row"], "left_anti")
        table.replace_days(kept, list(per_day))
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('rows_deleted' = '{deleted}')")
    log.info("%s duplicate rows deleted from %s", deleted, table.name)
    table.register_views()
    return deleted
