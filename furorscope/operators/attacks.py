"""How hostility gathers: hours that surge and their causes, cascades of linked posts, and a daily brief."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furorscope.operators.components import components
from furorscope.operators.threats import with_emotions
from furorscope.operators.time import utc_day, utc_floor
from furorscope.schema import SEVERE_EMOTIONS

HOUR = 3600
DAY_HOURS = 24


def threat_surges(threats_by_term: DataFrame, posts: DataFrame, min_posts: int = 5, factor: int = 3) -> DataFrame:
    """Hours in which a search term draws far more threat posts than in the day before.

    An hour is a surge if it has at least ``min_posts`` threat posts and more
    than ``factor`` times the hourly mean of the 24 hours before it.  Hours
    without threat posts count as 0.  The first 24 hours of ``posts`` have no
    whole day before them and are never surges.  The window runs over one row
    for each term and hour, not over posts.  ``total_negativity`` needs the
    posts' ``negativity_factor`` and is left out without it.
    """
    totals = {"total_negativity": F.sum("negativity_factor")} if "negativity_factor" in threats_by_term.columns else {}
    hourly = threats_by_term.groupBy("search", utc_floor(F.col("date"), HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("threat_posts"), *(total.alias(name) for name, total in totals.items())
    )
    # Hours as whole numbers, so that hours without a row are left out of the range, not skipped over.
    hour = F.floor(F.unix_seconds("hour_start") / HOUR)
    day_before = Window.partitionBy("search").orderBy("_hour").rangeBetween(-DAY_HOURS, -1)
    counted = hourly.withColumn("_hour", hour).withColumn(
        "day_before", F.coalesce(F.sum("threat_posts").over(day_before), F.lit(0))
    )
    start = posts.agg(F.min("date").alias("_start"))
    surges = counted.where(
        (F.col("threat_posts") >= min_posts) & (F.col("threat_posts") * DAY_HOURS > F.col("day_before") * factor)
    )
    # One row, the time of the first post.
    known = surges.join(F.broadcast(start), F.col("hour_start") >= F.col("_start") + F.make_dt_interval(hours=F.lit(DAY_HOURS)))
    return known.select("search", "hour_start", "threat_posts", "day_before", *totals)


def surge_causes(surges: DataFrame, threats_by_term: DataFrame, tokens: DataFrame, k: int = 10) -> DataFrame:
    """The words that set the threat posts of each surge apart from those of the day before.

    ``tokens`` (``search``, ``id``, ``token``) are the words of the posts.
    ``excess`` tells how many more posts of the hour hold the word than the day
    before suggests.  A word needs two posts in the hour and an excess above 0;
    the ``k`` with the largest excess stay, ties in the order of the words.
    Words are counted per hour first, so a surge meets 25 small groups, no posts.
    """
    hour = F.floor(F.unix_seconds("date") / HOUR).alias("_hour")
    said = tokens.distinct().join(threats_by_term.select("search", "id", hour), ["search", "id"])
    hourly = said.groupBy("search", "_hour", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("_n"))
    own = F.floor(F.unix_seconds("hour_start") / HOUR)
    hours = surges.withColumn("_own", own).withColumn("_hour", F.explode(F.sequence(own - DAY_HOURS, own)))
    found = hours.join(hourly, ["search", "_hour"]).groupBy("search", "hour_start", "threat_posts", "day_before", "word").agg(
        F.sum(F.when(F.col("_hour") == F.col("_own"), F.col("_n")).otherwise(0)).alias("posts"),
        F.sum(F.when(F.col("_hour") < F.col("_own"), F.col("_n")).otherwise(0)).alias("posts_before"),
    )
    # The excess times the posts of the day before, a whole number, so that ties are exact.
    scale = F.greatest("day_before", F.lit(1))
    exact = F.col("posts") * scale - F.col("posts_before") * F.col("threat_posts")
    found = found.withColumn("_exact", exact).where((F.col("posts") >= 2) & (F.col("_exact") > 0))
    best = Window.partitionBy("search", "hour_start").orderBy(F.col("_exact").desc(), "word")
    excess = F.col("posts") - F.col("posts_before") * F.col("threat_posts") / scale
    ranked = found.withColumn("word_rank", F.row_number().over(best)).where(F.col("word_rank") <= k)
    return ranked.select("search", "hour_start", "word_rank", "word", "posts", "posts_before", excess.cast("double").alias("excess"))


def hostile_cascades(posts: DataFrame, threats: DataFrame) -> DataFrame:
    """Groups of posts linked by threads and reposts, in chains of any length, that hold a threat post.

    A post is linked to the one that starts its thread and to the one it
    reposts.  A linked id that was never landed joins the posts that point at
    it, but isn't counted, nor can it name the cascade.  Repeated rows and
    re-fetches add no posts or authors.
    """
    pairs = F.explode(F.array("conversation_id", "retweet_id"))
    member = components(posts.select(F.col("id").alias("a"), pairs.alias("b")).distinct())

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(member, "id", "left").withColumn("_group", F.coalesce("component", "id"))

    hostile = grouped(threats.select("id", "negativity_factor")).groupBy("_group").agg(
        F.count(F.lit(1)).alias("threat_posts"), F.sum("negativity_factor").alias("total_negativity")
    )
    # Post by post and author first, so that a busy cascade reaches its last step as few rows.
    each = posts.groupBy("id", "user_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    size = grouped(each).groupBy("_group").agg(
        F.min("id").alias("cascade_id"),
        F.count_distinct("id").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )
    return size.join(hostile, "_group").drop("_group")


def daily_brief(fact: DataFrame, threats_by_term: DataFrame) -> DataFrame:
    """A row for each day and search term of the fact table: volume, threats, worst post and leading hostile word.

    ``threat_change`` compares with the calendar day before, which counts 0 if
    it has no row.  Ties go to the smallest post id and to the first word.
    """
    day = utc_day(F.col("date")).alias("day")
    volume = fact.groupBy(day, "search").agg(F.count_distinct("id").alias("posts"), F.count_distinct("user_id").alias("authors"))
    threats = threats_by_term.groupBy(day, "search").agg(
        F.count(F.lit(1)).alias("threat_posts"),
        F.sum("negativity_factor").alias("total_negativity"),
        F.max_by("id", F.struct("negativity_factor", -F.col("id"))).alias("top_threat_id"),
    )
    said = with_emotions(fact, SEVERE_EMOTIONS).groupBy(day, "search", "tweet_analysis").agg(F.count_distinct("id").alias("n"))
    words = said.groupBy("day", "search").agg(F.min_by("tweet_analysis", F.struct(-F.col("n"), "tweet_analysis")).alias("top_word"))
    brief = volume.join(threats, ["day", "search"], "left").join(words, ["day", "search"], "left")
    brief = brief.na.fill(0, ["threat_posts", "total_negativity"])
    before = Window.partitionBy("search").orderBy("_day").rangeBetween(-1, -1)
    change = F.col("threat_posts") - F.coalesce(F.sum("threat_posts").over(before), F.lit(0))
    return brief.withColumn("_day", F.unix_date("day")).withColumn("threat_change", change).select(
        "day", "search", "posts", "authors", "threat_posts", "total_negativity", "threat_change", "top_threat_id", "top_word"
    )
