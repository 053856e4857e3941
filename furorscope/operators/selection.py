"""Selecting posts the way one fetch would: by term, language, reposts and time.

A fetch asks for one term over the last minute, in English, without reposts,
and returns at most 100 posts.  Landed data is dirtier than the request, so
each condition is applied again here as a filter on the post table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furorscope.functions.text import mentions_term
from furorscope.operators.time import utc_floor
from furorscope.schema import DEFAULT_TERM, TRACKED_TERMS


def _originals() -> Column:
    # A null repost flag is kept: only posts known to be reposts go.
    return ~F.col("retweet").eqNullSafe(True)


def select_posts(
    posts: DataFrame, term: str = DEFAULT_TERM, language: str | None = "en", originals: bool = True
) -> DataFrame:
    """Rows that mention ``term`` as a whole word, in ``language``, not reposts.

    ``search`` is set to the term; every other column and every repeated row
    is kept.  The language test reaches the Parquet scan as a pushed filter.
    """
    cond = mentions_term(F.col("tweet"), term)
    if language is not None:
        cond = cond & (F.col("language") == F.lit(language))
    if originals:
        cond = cond & _originals()
    return posts.where(cond).withColumn("search", F.lit(term))


def select_own_term(posts: DataFrame, language: str | None = "en", originals: bool = True) -> DataFrame:
    """Rows that mention their own fetch's ``search`` term; null terms dropped."""
    cond = F.col("search").isNotNull() & mentions_term(F.col("tweet"), F.col("search"))
    if language is not None:
        cond = cond & (F.col("language") == F.lit(language))
    if originals:
        cond = cond & _originals()
    return posts.where(cond)


def keyword_search(posts: DataFrame, terms: tuple[str, ...] = TRACKED_TERMS) -> DataFrame:
    """One row per posts row and tracked term it mentions (term, id, fetch_id, search)."""
    hits = F.array(*[F.when(mentions_term(F.col("tweet"), t), F.lit(t)) for t in terms])
    return (
        posts.select(F.explode(hits).alias("term"), "id", "fetch_id", "search")
        .where(F.col("term").isNotNull())
    )


def recent_posts(posts: DataFrame, as_of: dt.datetime, seconds: int = 60) -> DataFrame:
    """Rows posted in ``[as_of - seconds, as_of)``, every landing kept."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(secs=F.lit(seconds))
    return posts.where((F.col("date") >= start) & (F.col("date") < end))


def first_landing(posts: DataFrame) -> DataFrame:
    """Each id once: a row from its smallest fetch_id (rows there are copies).

    The rank-1 filter lets Spark cut each group to one row on the map side
    before the shuffle, so an id landed many times costs no more than one.
    """
    w = Window.partitionBy("id").orderBy("fetch_id")
    return posts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _newest_first() -> list[Column]:
    return [F.col("date").desc(), F.col("id").desc()]


def latest_posts(selected: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest posts, each id once, ranked 1..n (a capped fetch)."""
    top = first_landing(selected).orderBy(*_newest_first()).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_newest_first())))
    return ranked.select("rank", "id", "date", "username", "tweet", "fetch_id")


def capped_polls(selected: DataFrame, cap: int = 100, width_seconds: int = 60) -> DataFrame:
    """Per window of post time, the ``cap`` newest posts (minute polling).

    Windows are aligned to whole UTC minutes.  The rank filter is applied on
    both sides of the shuffle, so a burst of posts in one window sends at
    most ``cap`` rows per map task.
    """
    posts = first_landing(selected).withColumn("window_start", utc_floor(F.col("date"), width_seconds))
    w = Window.partitionBy("window_start").orderBy(*_newest_first())
    return (
        posts.withColumn("rank_in_window", F.row_number().over(w))
        .where(F.col("rank_in_window") <= cap)
        .select("window_start", "rank_in_window", "id", "date", "username", "fetch_id")
    )
