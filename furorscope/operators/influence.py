"""Influence of accounts in the network of reposts.

An account is influential if influential accounts repost it: each passes on most
of its influence, in equal parts, to the accounts that it reposts.  The rest, and
what accounts without reposts would pass on, goes to all accounts alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furorscope.session import work_path

#: The share of its influence that an account passes on.
PASSED_ON = 0.85
#: Largest relative error of an influence.
TOLERANCE = 5e-5


def repost_links(posts: DataFrame) -> DataFrame:
    """``a`` and ``b`` for every account that reposts another one's post, once."""
    owners = posts.select("id", F.col("user_id").alias("b")).where("b is not null").distinct()
    reposts = posts.select(F.col("user_id").alias("a"), F.col("retweet_id").alias("id")).where("a is not null").dropna().distinct()
    return reposts.join(owners, "id").where("a != b").select("a", "b").distinct()


def influence(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """``user_id`` and ``influence`` of all ``accounts`` (``user_id``); they sum to 1.

    Every account sends out one unit, and steps pass on what arrived in the one
    before.  What goes to all accounts alike only scales the sums, so it is left
    out and the sums are divided by their total.  All that later steps can add is
    at most the largest amount of the last one, relative to each sum, which says
    when to stop.  Each step is written to the session's shared folder and holds
    only accounts that something still reaches.
    """
    spark, path = accounts.sparkSession, work_path(accounts.sparkSession, "influence")
    out = links.groupBy("a").agg(F.count(F.lit(1)).alias("_links"))
    links.join(out, "a").select("a", "b", (F.lit(PASSED_ON) / F.col("_links")).alias("share")).write.parquet(f"{path}/links")
    shares = spark.read.schema("a bigint, b bigint, share double").parquet(f"{path}/links")
    step, arrived = 0, shares.groupBy("b").agg(F.sum("share").alias("amount"))
    while True:
        arrived.write.parquet(f"{path}/steps/step={step}")
        last = spark.read.schema("b bigint, amount double").parquet(f"{path}/steps/step={step}")
        if (last.agg(F.max("amount")).first()[0] or 0) <= TOLERANCE:
            break
        passed = shares.join(last.withColumnRenamed("b", "a"), "a")
        step, arrived = step + 1, passed.groupBy("b").agg(F.sum(F.col("share") * F.col("amount")).alias("amount"))
    steps = spark.read.schema("b bigint, amount double, step int").parquet(f"{path}/steps")
    sums = steps.groupBy(F.col("b").alias("user_id")).agg(F.sum("amount").alias("_sum"))
    reached = accounts.join(sums, "user_id", "left").select("user_id", (1 + F.coalesce("_sum", F.lit(0.0))).alias("_sum"))
    # One row, the total.
    total = F.broadcast(reached.agg(F.sum("_sum").alias("_total")))
    return reached.join(total, how="cross").select("user_id", (F.col("_sum") / F.col("_total")).alias("influence"))


def attack_leaders(posts: DataFrame, hostile: DataFrame) -> DataFrame:
    """The ``hostile`` authors (``user_id``, ``threat_posts``, ``total_negativity``) with their influence and number of reposters.

    The network is made of all ``posts``.  Reposts of posts that never landed and
    of own posts don't count, nor do repeated ones.
    """
    links = repost_links(posts)
    accounts = posts.select("user_id").where("user_id is not null").distinct()
    reposters = links.groupBy(F.col("b").alias("user_id")).agg(F.count(F.lit(1)).alias("reposters"))
    found = hostile.join(influence(accounts, links), "user_id", "left").join(reposters, "user_id", "left")
    return found.select("user_id", "influence", F.coalesce("reposters", F.lit(0)).alias("reposters"), "threat_posts", "total_negativity")
