"""Analyses over the fact table and the threat ranking: time, authors, threads.

Every grouping here is a partial aggregation; distinct counts are planned as
a two-level aggregation, so a hot key (one busy account, one storm minute)
is combined on the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furorscope.operators.ranking import global_rank
from furorscope.operators.time import utc_day, utc_floor
from furorscope.schema import SEVERE_EMOTIONS

HOUR = 3600
MINUTE = 60


def hourly_emotion_counts(fact: DataFrame) -> DataFrame:
    """Rows and distinct posts per UTC hour of posting and emotion."""
    return fact.groupBy(utc_floor(F.col("date"), HOUR).alias("hour_start"), "sentiment").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("posts")
    )


def daily_word_trend(fact: DataFrame) -> DataFrame:
    """Rows and distinct posts per UTC day and tagged word."""
    return fact.groupBy(utc_day(F.col("date")).alias("day"), "tweet_analysis").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("posts")
    )


def threat_posts_per_minute(threats: DataFrame) -> DataFrame:
    """Ranked threat posts per UTC minute of posting."""
    return threats.groupBy(utc_floor(F.col("date"), MINUTE).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("threat_posts"),
        F.max("negativity_factor").alias("max_negativity"),
        F.sum("negativity_factor").alias("total_negativity"),
    )



def threat_trend_by_term(threats_by_term: DataFrame) -> DataFrame:
    """Ranked threat posts per search term and UTC hour of posting.

    ``threats_by_term`` holds one scored row per (search, id); each term's
    timeline can then be compared with the others hour by hour.  A partial
    aggregation, so a hot term or hour is combined before the shuffle.
    """
    return threats_by_term.groupBy("search", utc_floor(F.col("date"), HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("threat_posts"),
        F.max("negativity_factor").alias("max_negativity"),
        F.sum("negativity_factor").alias("total_negativity"),
    )

def _post_owners(fact: DataFrame, threats: DataFrame, owner: str) -> DataFrame:
    """(owner, id, negativity_factor) for every owner value on a threat post's rows."""
    owners = fact.select(owner, "id").distinct()
    return owners.join(threats.select("id", "negativity_factor"), "id")


def author_totals(threats: DataFrame, fact: DataFrame) -> DataFrame:
    """Threat posts, summed and largest negativity of each author."""
    return _post_owners(fact, threats, "user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("threat_posts"),
        F.sum("negativity_factor").alias("total_negativity"),
        F.max("negativity_factor").alias("max_negativity"),
    )


def hostile_authors(threats: DataFrame, fact: DataFrame) -> DataFrame:
    """Authors ranked by the summed negativity of their threat posts."""
    order = [F.col("total_negativity").desc(), F.col("user_id").asc_nulls_first()]
    return global_rank(author_totals(threats, fact), order, "author_rank").select(
        "user_id", "threat_posts", "total_negativity", "max_negativity", "author_rank"
    )


def threat_conversations(threats: DataFrame, fact: DataFrame) -> DataFrame:
    """Threads by number of threat posts, summed negativity and distinct authors."""
    conv_posts = _post_owners(fact, threats, "conversation_id")
    totals = conv_posts.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("threat_posts"), F.sum("negativity_factor").alias("total_negativity")
    )
    users = fact.select("id", "user_id").where(F.col("user_id").isNotNull()).distinct()
    authors = (
        conv_posts.select("conversation_id", "id")
        .join(users, "id")
        .groupBy("conversation_id")
        .agg(F.count_distinct("user_id").alias("authors"))
    )
    joined = totals.join(authors, totals.conversation_id.eqNullSafe(authors.conversation_id), "left")
    return joined.select(
        totals.conversation_id,
        "threat_posts",
        "total_negativity",
        F.coalesce(authors.authors, F.lit(0)).alias("authors"),
    )


def emotion_cooccurrence(fact: DataFrame) -> DataFrame:
    """Posts whose emotions include both of a pair (emotion_a < emotion_b).

    A post holds at most as many emotions as the lexicon has, so its pairs
    are few; they are made from its sorted emotion set.
    """
    sets = fact.select("id", "sentiment").where(F.col("sentiment").isNotNull()).distinct()
    per_post = sets.groupBy("id").agg(F.array_sort(F.collect_list("sentiment")).alias("_e"))
    pairs = per_post.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("_e"),
                    lambda a, i: F.transform(
                        F.slice(F.col("_e"), i + 2, F.size(F.col("_e"))),
                        lambda b: F.struct(a.alias("emotion_a"), b.alias("emotion_b")),
                    ),
                )
            )
        ).alias("_p")
    )
    return pairs.groupBy("_p.emotion_a", "_p.emotion_b").agg(F.count(F.lit(1)).alias("posts"))


_EDGE_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def hashtag_emotions(selected: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct posts per (hashtag, emotion) among the selected posts."""
    tags = (
        selected.select("id", F.explode("hashtags").alias("_h"))
        .select("id", F.regexp_replace(F.lower("_h"), _EDGE_BLANKS, "").alias("hashtag"))
        .where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
        .distinct()
    )
    emotions = fact.select("id", "sentiment").distinct()
    return tags.join(emotions, "id").groupBy("hashtag", "sentiment").agg(F.count(F.lit(1)).alias("posts"))


def lexicon_coverage(selected: DataFrame, fact: DataFrame) -> DataFrame:
    """Per UTC day: selected posts, posts with a tag, and their ratio."""
    day = utc_day(F.col("date")).alias("day")
    sel = selected.groupBy(day).agg(F.count_distinct("id").alias("selected_posts"))
    tag = fact.groupBy(utc_day(F.col("date")).alias("day")).agg(F.count_distinct("id").alias("tagged_posts"))
    joined = sel.join(tag, sel.day.eqNullSafe(tag.day), "left")
    tagged = F.coalesce(tag.tagged_posts, F.lit(0))
    return joined.select(
        sel.day,
        "selected_posts",
        tagged.alias("tagged_posts"),
        (tagged / F.col("selected_posts")).cast("double").alias("coverage"),
    )


def posts_without_emotion(selected: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: selected posts, tagged posts and the difference.

    Tagged ids are a subset of selected ids; both sets are unioned and
    grouped by id once, then counted.
    """
    ids = selected.select("id", F.lit(False).alias("_tagged")).unionByName(
        fact.select("id", F.lit(True).alias("_tagged"))
    )
    per_post = ids.groupBy("id").agg(F.max("_tagged").alias("_tagged"))
    counts = per_post.agg(
        F.count(F.lit(1)).alias("selected_posts"), F.count_if(F.col("_tagged")).alias("tagged_posts")
    )
    return counts.withColumn("untagged_posts", F.col("selected_posts") - F.col("tagged_posts"))


def threat_mentions(threats: DataFrame, posts: DataFrame) -> DataFrame:
    """Accounts replied to by threat posts, with the negativity aimed at them."""
    mentions = (
        posts.select("id", F.explode("reply_to.screen_name").alias("screen_name"))
        .where(F.col("screen_name").isNotNull())
        .distinct()
    )
    return (
        mentions.join(threats.select("id", "negativity_factor"), "id")
        .groupBy("screen_name")
        .agg(F.count(F.lit(1)).alias("threat_posts"), F.sum("negativity_factor").alias("total_negativity"))
    )


def top_threats_per_day(threats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring threat posts of each UTC day."""
    w = Window.partitionBy("day").orderBy(F.col("negativity_factor").desc(), F.col("id"))
    return (
        threats.withColumn("day", utc_day(F.col("date")))
        .withColumn("day_rank", F.row_number().over(w))
        .where(F.col("day_rank") <= k)
        .select("day", "day_rank", "id", "negativity_factor")
    )


def negativity_histogram(threats: DataFrame) -> DataFrame:
    return threats.groupBy("negativity_factor").agg(F.count(F.lit(1)).alias("posts"))


def approx_negativity_quantiles(threats: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the threat score (Greenwald-Khanna sketches)."""
    arr = F.percentile_approx("negativity_factor", list(qs), accuracy)
    return threats.agg(arr.alias("_v")).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).where(F.col("_z.value").isNotNull()).select(F.col("_z.q").alias("q"), F.col("_z.value").cast("double").alias("value"))


def approx_distinct_authors_per_hour(selected: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC hour."""
    return selected.groupBy(utc_floor(F.col("date"), HOUR).alias("hour_start")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_estimate")
    )


def term_emotion_profile(fact: DataFrame) -> DataFrame:
    """Rows per (search, emotion) and their share of the term's rows."""
    counts = fact.groupBy("search", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("search"))
    return counts.withColumn("share", (F.col("n") / total).cast("double"))


def threat_reposts(threats: DataFrame, posts: DataFrame) -> DataFrame:
    """Reposts and distinct reposting accounts per threat post."""
    reposts = posts.where(F.col("retweet").eqNullSafe(True)).select(
        F.col("retweet_id").alias("id"), F.col("id").alias("_repost"), "user_id"
    )
    return (
        reposts.join(threats.select("id", "negativity_factor"), "id")
        .groupBy("id", "negativity_factor")
        .agg(F.count_distinct("_repost").alias("reposts"), F.count_distinct("user_id").alias("reposters"))
    )


def severe_minute_alerts(fact: DataFrame, min_posts: int = 5) -> DataFrame:
    """Minutes of post time in which at least ``min_posts`` posts carry severe tags."""
    severe = fact.where(F.col("sentiment").isin(list(SEVERE_EMOTIONS)))
    per_minute = severe.groupBy(utc_floor(F.col("date"), MINUTE).alias("minute_start")).agg(
        F.count_distinct("id").alias("threat_posts"),
        F.count_distinct("id", "tweet_analysis", "sentiment").alias("severe_pairs"),
    )
    return per_minute.where(F.col("threat_posts") >= min_posts)
