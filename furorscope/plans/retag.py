"""Bring a stored fact table up to date with an edited lexicon.

Only the pairs of word and emotion that the edit adds or removes are looked at,
and only the days that hold rows of them are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furorscope.operators.broadcast import bounded_broadcast
from furorscope.operators.tagging import enrich
from furorscope.plans.tables import DAY, FactTable, post_day
from furorscope.schema import FACT, FACT_COLUMNS
from furorscope.session import work_path
from furorscope.sources.wordlists import load_lexicon

PAIR = ["tweet_analysis", "sentiment"]


def _pairs(lexicon: DataFrame) -> DataFrame:
    return load_lexicon(lexicon).select(F.col("word").alias("tweet_analysis"), "sentiment").distinct()


def retag(table: FactTable, selected: DataFrame, old: DataFrame, new: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Put the tags of the lexicon ``new`` in place of those of ``old``, and return which came and went.

    ``selected`` are the posts that the table was made from.  The result has a row
    for each pair whose rows were added or removed, with their number ``n`` and
    the distinct ``posts`` that hold them.  Rows of changed pairs are replaced by
    what the posts give now, so a run that was cut off can run again, and one that
    finds the table up to date writes nothing and returns no rows.
    """
    spark, path = table.spark, work_path(table.spark, "retag")
    added, removed = _pairs(new).subtract(_pairs(old)), _pairs(old).subtract(_pairs(new))
    changed = bounded_broadcast(added.unionAll(removed))
    lexicon = added.select(F.col("tweet_analysis").alias("word"), "sentiment")
    enrich(selected, lexicon, stop_words).select(*FACT_COLUMNS).write.parquet(f"{path}/added")
    fresh = spark.read.schema(FACT).parquet(f"{path}/added")
    stored = spark.table(table.name)
    held = stored.join(changed, PAIR, "left_semi")

    def counted(rows: DataFrame, n: str, posts: str) -> DataFrame:
        return rows.groupBy(*PAIR).agg(F.count(F.lit(1)).alias(n), F.count_distinct("id").alias(posts))

    both = counted(fresh, "n", "posts").join(counted(held, "_n", "_posts"), PAIR, "full").where("not n <=> _n")
    came = F.col("n").isNotNull()
    both.select(
        *PAIR,
        F.when(came, "added").otherwise("removed").alias("change"),
        F.coalesce("n", "_n").alias("n"),
        F.coalesce("posts", "_posts").alias("posts"),
    ).write.parquet(f"{path}/log")
    log = spark.read.schema("tweet_analysis string, sentiment string, change string, n bigint, posts bigint").parquet(f"{path}/log")
    if not log.isEmpty():
        days = [r[0] for r in held.select(DAY).union(fresh.select(post_day())).distinct().collect()]
        kept = stored.where(F.col(DAY).isin(days)).join(changed, PAIR, "left_anti").select(*FACT_COLUMNS)
        table.replace_days(kept.unionByName(fresh), days)
    table.register_views()
    return log
