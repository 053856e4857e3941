"""Threat ranking: posts scored by their distinct severe word tags.

The score counts distinct (snapshot, word, emotion) rows of a post: a word
repeated in one post adds nothing, a word with anger, disgust and fear adds
three, and each counter snapshot of a re-fetched post counts again, because
the counters are part of what makes a row distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furorscope.schema import SEVERE_EMOTIONS, THREAT_COLUMNS

# The columns that make one snapshot of a post in the threat views.
SNAPSHOT = ["id", "date", "username", "tweet", "nlikes", "nreplies", "nretweets"]

# The snapshot a ranked post reports: the largest in this order, nulls lowest.
REPRESENTATIVE_ORDER = ["nlikes", "nreplies", "nretweets", "date", "username", "tweet"]

MODE_DOCUMENTED = "documented"
MODE_AS_WRITTEN = "as_written"


def with_emotions(fact: DataFrame, emotions: Sequence[str]) -> DataFrame:
    """Fact rows whose sentiment is exactly one of ``emotions``."""
    return fact.where(F.col("sentiment").isin(list(emotions)))


def severe_rows(fact: DataFrame, emotions: Sequence[str] = SEVERE_EMOTIONS) -> DataFrame:
    return with_emotions(fact, emotions).select("id", "fetch_id", "tweet_analysis", "sentiment")


def score(
    fact: DataFrame, emotions: Sequence[str] = SEVERE_EMOTIONS, by: Sequence[str] = (), without: str | None = None
) -> DataFrame:
    """One row per (``by``, id) with a severe tag: negativity_factor and snapshot.

    Posts with a row of the emotion ``without`` are left out.  Projection and
    filter come before the distinct, so only nine columns of the rows concerned
    are shuffled; both aggregations combine on the map side.
    """
    wanted = [*emotions] if without is None else [*emotions, without]
    rows = with_emotions(fact, wanted).select(*by, *SNAPSHOT, "tweet_analysis", "sentiment").distinct()
    severe = F.col("sentiment").isin(list(emotions))
    scored = rows.groupBy(*by, "id").agg(
        F.count_if(severe).alias("negativity_factor"),
        F.max(F.when(severe, F.struct(*REPRESENTATIVE_ORDER))).alias("_top"),
        F.count_if(F.col("sentiment") == F.lit(without)).alias("_without"),
    )
    if without is not None:
        scored = scored.where((F.col("_without") == 0) & (F.col("negativity_factor") > 0))
    return scored.select(
        *by,
        "id",
        "_top.date",
        "_top.username",
        "negativity_factor",
        "_top.tweet",
        "_top.nlikes",
        "_top.nreplies",
        "_top.nretweets",
    )


def by_score(threats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return threats.orderBy(*by, F.col("negativity_factor").desc(), F.col("id"))


def active_threats1(fact: DataFrame, emotions: Sequence[str] = SEVERE_EMOTIONS) -> DataFrame:
    """Posts ranked by negativity_factor, highest first."""
    return by_score(score(fact, emotions)).select(*THREAT_COLUMNS)


def positive_counts(fact: DataFrame) -> DataFrame:
    """Per post with positive rows: n, the raw positive rows (repeats count)."""
    return with_emotions(fact, ["positive"]).groupBy("id").agg(F.count(F.lit(1)).alias("n"))


def active_threats2(
    fact: DataFrame, emotions: Sequence[str] = SEVERE_EMOTIONS, mode: str = MODE_DOCUMENTED
) -> DataFrame:
    """Threat ranking without posts that carry any positive word.

    ``documented`` drops every id with a positive row of the fact table, which
    is scored together with the severe rows, in one scan.  ``as_written``
    keeps the original view's uncorrelated gate: the positive count of one
    arbitrary post compared with 1.  That count is at least 1 or null, so
    the gate never passes and the result is always empty.
    """
    if mode == MODE_DOCUMENTED:
        kept = score(fact, emotions, without="positive")
    elif mode == MODE_AS_WRITTEN:
        gate = positive_counts(fact).orderBy("id").limit(1).select("n")
        kept = score(fact, emotions).where(gate.scalar() < 1)
    else:
        raise ValueError(f"unknown mode: {mode!r}")
    return by_score(kept).select(*THREAT_COLUMNS)


def active_threats_by_term(fact: DataFrame, emotions: Sequence[str] = SEVERE_EMOTIONS) -> DataFrame:
    """The threat ranking computed separately for each search term."""
    return by_score(score(fact, emotions, by=["search"]), by=["search"]).select("search", *THREAT_COLUMNS)
