"""Batch jobs: select, tag and store posts; the fact rows every report reads.

``fact_rows`` is the plan the stored table holds.  Reports can read the
stored table or this plan directly; read directly, Catalyst prunes the scan
of posts to the few columns a report needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furorscope.operators.selection import select_own_term, select_posts
from furorscope.operators.tagging import AUTHOR_MATCH_BOTH, enrich
from furorscope.plans.tables import FactTable, gather_days
from furorscope.schema import DEFAULT_TERM


def fact_rows(
    posts: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    term: str = DEFAULT_TERM,
    language: str | None = "en",
    author_match: str = AUTHOR_MATCH_BOTH,
    gathered: bool = False,
) -> DataFrame:
    """Tagged rows of the posts that mention ``term``, in ``language``, not reposts.

    For the stored table, those of a day are ``gathered`` in few partitions.
    """
    selected = select_posts(posts, term, language)
    return enrich(gather_days(selected) if gathered else selected, lexicon, stop_words, author_match, gathered=gathered)


def all_terms_fact_rows(posts: DataFrame, lexicon: DataFrame, stop_words: DataFrame, gathered: bool = False) -> DataFrame:
    """Tagged rows of every post that mentions its own fetch's search term, ``gathered`` as in :func:`fact_rows`."""
    selected = select_own_term(posts)
    return enrich(gather_days(selected) if gathered else selected, lexicon, stop_words, gathered=gathered)


def ingest(table: FactTable, fact: DataFrame, fetches: DataFrame, gathered: bool = False) -> DataFrame:
    """Write the rows of ``fetches`` (``fetch_id``), register the views and return the table."""
    table.write_fetches(fact, fetches, gathered)
    table.note_fetches(fetches)
    table.register_views()
    return table.read()


def catch_up(table: FactTable, posts: DataFrame, tag: Callable[[DataFrame], DataFrame]) -> None:
    """Add the fetches that landed since the table was last written; fetch ids grow with time.

    ``tag`` makes fact rows of posts, ``gathered``.

    The last fetch ingested is kept as the table's property ``last_fetch``, as a
    fetch may leave no rows.  Nothing is tagged if the table is up to date.
    """
    newest = posts.agg(F.max("fetch_id")).first()[0]
    known = table.last_fetch()
    if newest is None or (known is not None and newest <= known):
        return
    fresh = posts if known is None else posts.where(F.col("fetch_id") > known)
    ingest(table, tag(fresh), fresh.select("fetch_id"), gathered=True)
