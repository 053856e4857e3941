"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furorscope.session import work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again, so that later steps don't repeat its work."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the least node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    moved = both.where("b > a").join(least, "a")
    return moved.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its neighbours below it are linked to the least of them. Edges lead from the larger node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def connect(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id reachable, of every node of ``edges`` (``a``, ``b``) that isn't the least itself.

    Edges have no direction; repeated ones and loops do no harm. The number of
    steps grows with the logarithm of the longest path.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = stored(pairs, "edges"), None
    while True:
        sums = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sums == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        now, before = stored(_small_star(_large_star(now)), "edges"), sums
