"""Audits of what the fetches landed: lateness, re-fetches, languages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furorscope.operators.selection import first_landing
from furorscope.operators.time import seconds_between


def _late(look_back_seconds: int):
    return F.col("date") < F.col("fetched_at") - F.make_dt_interval(secs=F.lit(look_back_seconds))


def late_posts(posts: DataFrame, look_back_seconds: int = 60) -> DataFrame:
    """Posts whose first landing came more than a look-back after posting."""
    first = first_landing(posts.select("id", "date", "fetch_id", "fetched_at", "search"))
    return first.where(_late(look_back_seconds)).select(
        "id", "date", "fetch_id", "fetched_at", "search",
        seconds_between(F.col("date"), F.col("fetched_at")).alias("delay_seconds"),
    )


def refetch_changes(posts: DataFrame) -> DataFrame:
    """Posts landed by two or more fetches and how their counters moved."""
    # Rows sharing id and fetch_id are copies, so this leaves one row per landing.
    landings = posts.select("id", "fetch_id", "nlikes", "nretweets").distinct()
    per_post = landings.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min("fetch_id").alias("first_fetch_id"),
        F.max("fetch_id").alias("last_fetch_id"),
        F.min_by("nlikes", "fetch_id").alias("nlikes_first"),
        F.max_by("nlikes", "fetch_id").alias("nlikes_last"),
        F.min_by("nretweets", "fetch_id").alias("nretweets_first"),
        F.max_by("nretweets", "fetch_id").alias("nretweets_last"),
    )
    return per_post.where(F.col("n_fetches") >= 2).select(
        "id", "n_fetches", "first_fetch_id", "last_fetch_id",
        "nlikes_first", "nlikes_last", "nretweets_first", "nretweets_last",
    )


def fetch_summary(posts: DataFrame, look_back_seconds: int = 60) -> DataFrame:
    """Per fetch: when, which term, rows, distinct posts, late rows and reposts."""
    return posts.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min("search").alias("search"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("posts"),
        F.count_if(_late(look_back_seconds)).alias("late_rows"),
        F.count_if(F.col("retweet").eqNullSafe(True)).alias("retweets"),
    )


def language_mix(posts: DataFrame) -> DataFrame:
    """Rows, distinct posts and reposts per (search, language)."""
    return posts.groupBy("search", "language").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("posts"),
        F.count_if(F.col("retweet").eqNullSafe(True)).alias("retweets"),
    )
