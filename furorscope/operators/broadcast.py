"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word lists are user-supplied; a published emotion lexicon has about 14,000
# pairs and a stop list a few hundred words.  Anything up to this many rows is
# shipped to every task; beyond it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast if it has at most ``max_rows`` rows.

    The check runs one small counting job over ``side`` (a word list, never
    the post data).  Above the bound the frame is returned unmarked and
    Spark plans a shuffle join, with adaptive execution splitting skewed keys.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
