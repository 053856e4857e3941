"""Each job run over a folder of landed tables.

Every function takes a session and the folder holding ``posts``,
``raw_fetches``, ``lexicon`` and ``stop_words`` as Parquet, and returns the
job's result as a DataFrame.  Jobs that store tables (ingest, purge) keep
them under the session's checkpoint folder.  Views over the fact table read
the tagging plan directly unless they need the stored table, so Catalyst can
prune the post scan to the columns each result needs.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession

from furorscope.operators import analytics, attacks, audit, campaigns, duplicates, influence, partitioning, reports, selection, tagging, threats
from furorscope.plans import jobs, line_ingest, minutes, retag, tables, upkeep
from furorscope.plans.landing import Landing
from furorscope.schema import DEFAULT_TERM, POSTS
from furorscope.session import checkpoint_root, work_path

from furorscope.sources import raw_fetches as raw
from furorscope.sources import wordlists

# The instant the look-back example reads back from: the storm minute.
DEFAULT_AS_OF = dt.datetime(2026, 3, 11, 14, 31, 0, tzinfo=dt.timezone.utc)


def _store(spark: SparkSession, base: str) -> str:
    """The folder of the tables made from the posts in ``base``: the same for every job of a session."""
    return f"{checkpoint_root(spark).rstrip('/')}/tables-{zlib.crc32(base.encode()):08x}"


def _ingested(spark: SparkSession, base: str, fact: DataFrame, name: str) -> tables.FactTable:
    table = tables.store_table(spark, _store(spark, base), name)
    jobs.ingest(table, fact, Landing(spark, base).posts().select("fetch_id"))
    return table


def _fact(spark: SparkSession, base: str, term: str = DEFAULT_TERM) -> DataFrame:
    land = Landing(spark, base)
    return jobs.fact_rows(land.posts(), land.lexicon(), land.stop_words(), term)


def _all_terms_fact(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return jobs.all_terms_fact_rows(land.posts(), land.lexicon(), land.stop_words())


def _selected(spark: SparkSession, base: str, term: str = DEFAULT_TERM) -> DataFrame:
    return selection.select_posts(Landing(spark, base).posts(), term)


def _threats(spark: SparkSession, base: str) -> DataFrame:
    return threats.score(_fact(spark, base))


# Loading and selecting


def load_lexicon(spark: SparkSession, base: str) -> DataFrame:
    return wordlists.load_lexicon(Landing(spark, base).lexicon())


def load_stop_words(spark: SparkSession, base: str) -> DataFrame:
    return wordlists.load_stop_words(Landing(spark, base).stop_words())


def select_posts(spark: SparkSession, base: str) -> DataFrame:
    return _selected(spark, base).select(*POSTS.fieldNames())


def keyword_search(spark: SparkSession, base: str) -> DataFrame:
    return selection.keyword_search(Landing(spark, base).posts())


def recent_posts(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    posts = selection.recent_posts(Landing(spark, base).posts(), as_of)
    return posts.select("id", "fetch_id", "date", "search", "username", "tweet")


def latest_posts(spark: SparkSession, base: str) -> DataFrame:
    return selection.latest_posts(_selected(spark, base))


def capped_polls(spark: SparkSession, base: str) -> DataFrame:
    return selection.capped_polls(_selected(spark, base))


def parse_raw_fetches(spark: SparkSession, base: str) -> DataFrame:
    return raw.valid_lines(raw.parse_payloads(Landing(spark, base).raw_fetches()))


def quarantined_raw_fetches(spark: SparkSession, base: str) -> DataFrame:
    return raw.quarantined_lines(raw.parse_payloads(Landing(spark, base).raw_fetches()))


# Tagging steps


def flatten_lists(spark: SparkSession, base: str) -> DataFrame:
    from furorscope.functions.lists import flatten_list_columns

    posts = Landing(spark, base).posts()
    return flatten_list_columns(posts).select("id", "fetch_id", "hashtags", "cashtags", "urls", "photos", "reply_to")


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    return tagging.clean_posts(Landing(spark, base).posts())


def split_pieces(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return tagging.split_pieces(land.posts(), land.stop_words()).select("id", "fetch_id", "piece_pos", "piece")


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return tagging.tokenize(land.posts(), land.stop_words())


def author_filter(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return tagging.author_tokens(land.posts(), land.stop_words(), tagging.AUTHOR_MATCH_BOTH)


def author_filter_either(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return tagging.author_tokens(land.posts(), land.stop_words(), tagging.AUTHOR_MATCH_EITHER)


def enrich_posts(spark: SparkSession, base: str) -> DataFrame:
    return _fact(spark, base)


# Stored fact table


def ingest_posts(spark: SparkSession, base: str, table_name: str = tables.MAIN_TABLE) -> DataFrame:
    """Tag the velmora posts and store them in the fact table, which is created if absent.

    Fetches that the table already holds are replaced, the others are added.
    """
    return _ingested(spark, base, _fact(spark, base), table_name).read()


def ingest_all_terms(spark: SparkSession, base: str, table_name: str = "tweets_all_terms") -> DataFrame:
    """As :func:`ingest_posts` for every tracked term, in a table and with views of its own."""
    return _ingested(spark, base, _all_terms_fact(spark, base), table_name).read()


def purge_duplicates(spark: SparkSession, base: str, table_name: str = "tweets_purged") -> DataFrame:
    """Store, purge and return the surviving rows; the table's property ``rows_deleted`` says how many went."""
    table = _ingested(spark, base, _fact(spark, base), table_name)
    tables.purge(table)
    return table.read()


def emotion_report_after_purge(spark: SparkSession, base: str) -> DataFrame:
    return reports.emotion_report(purge_duplicates(spark, base))


def retag_posts(spark: SparkSession, base: str, lexicon: DataFrame, table_name: str = "tweets_retagged") -> DataFrame:
    """Store the velmora posts as ``base`` tags them, unless stored before, and bring them up to date with ``lexicon``.

    Returns the tags that came and went; none if the table is up to date already.
    """
    land = Landing(spark, base)
    table = tables.store_table(spark, _store(spark, base), table_name)
    jobs.catch_up(table, land.posts(), lambda posts: jobs.fact_rows(posts, land.lexicon(), land.stop_words(), gathered=True))
    return retag.retag(table, _selected(spark, base), land.lexicon(), lexicon, land.stop_words())


def daily_table_upkeep(spark: SparkSession, base: str, home: str | None = None) -> DataFrame:
    """One fact table kept up day by day: rows added, deleted by the purge and left, for each day of fetches.

    ``home`` is the folder of the table and its log, by default a new one.
    """
    land = Landing(spark, base)
    home = home or work_path(spark, "daily-table")
    return upkeep.keep_up(spark, land.posts(), land.lexicon(), land.stop_words(), home)


def minute_ingest_log(spark: SparkSession, base: str, home: str | None = None) -> DataFrame:
    """What the ingest of every minute brought, from the first post's minute to the last's.

    ``home`` is the folder of the table and its log, by default a new one.
    """
    land = Landing(spark, base)
    ingest = minutes.MinuteIngest(spark, home or work_path(spark, "minute-table"))
    return ingest.catch_up(land.posts(), land.lexicon(), land.stop_words()).log()


def ingest_raw_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Parse, tag and store all raw lines; unreadable ones go to the quarantine beside the table."""
    land = Landing(spark, base)
    ingest = line_ingest.LineIngest(spark, _store(spark, base))
    return ingest.run(land.raw_fetches(), land.lexicon(), land.stop_words())


# Views and reports over the fact rows


def all_tweets(spark: SparkSession, base: str) -> DataFrame:
    return tables.all_tweets(_fact(spark, base))


def active_threats1(spark: SparkSession, base: str) -> DataFrame:
    return threats.active_threats1(_fact(spark, base))


def active_threats2(spark: SparkSession, base: str) -> DataFrame:
    return threats.active_threats2(_fact(spark, base))


def active_threats2_as_written(spark: SparkSession, base: str) -> DataFrame:
    return threats.active_threats2(_fact(spark, base), mode=threats.MODE_AS_WRITTEN)


def active_threats_by_term(spark: SparkSession, base: str) -> DataFrame:
    return threats.active_threats_by_term(_all_terms_fact(spark, base))


def dupe_checker(spark: SparkSession, base: str) -> DataFrame:
    return duplicates.dupe_checker(_fact(spark, base))


def approx_dupe_checker(spark: SparkSession, base: str) -> DataFrame:
    return duplicates.approx_dupe_checker(_fact(spark, base))


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return duplicates.duplicate_rows(_fact(spark, base))


def severe_rows(spark: SparkSession, base: str) -> DataFrame:
    return threats.severe_rows(_fact(spark, base))


def positive_counts(spark: SparkSession, base: str) -> DataFrame:
    return threats.positive_counts(_fact(spark, base))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.word_counts(_fact(spark, base))


def word_emotion_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.word_emotion_counts(_fact(spark, base))


def word_report(spark: SparkSession, base: str, min_n: int = 50) -> DataFrame:
    return reports.word_report(_fact(spark, base), min_n)


def word_emotion_report(spark: SparkSession, base: str, min_n: int = 25) -> DataFrame:
    return reports.word_emotion_report(_fact(spark, base), min_n)


def emotion_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.emotion_report(_fact(spark, base))


def approx_top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return reports.approx_top_words(_fact(spark, base), k)


def hourly_emotion_counts(spark: SparkSession, base: str) -> DataFrame:
    return analytics.hourly_emotion_counts(_fact(spark, base))


def daily_word_trend(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_word_trend(_fact(spark, base))


def emotion_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return analytics.emotion_cooccurrence(_fact(spark, base))


def term_emotion_profile(spark: SparkSession, base: str) -> DataFrame:
    return analytics.term_emotion_profile(_all_terms_fact(spark, base))


def threat_posts_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return analytics.threat_posts_per_minute(_threats(spark, base))



def threat_trend_by_term(spark: SparkSession, base: str) -> DataFrame:
    """Threat posts per hour for each tracked term, from the all-terms tagging."""
    return analytics.threat_trend_by_term(threats.score(_all_terms_fact(spark, base), by=["search"]))

def hostile_authors(spark: SparkSession, base: str) -> DataFrame:
    fact = _fact(spark, base)
    return analytics.hostile_authors(threats.score(fact), fact)


def threat_conversations(spark: SparkSession, base: str) -> DataFrame:
    fact = _fact(spark, base)
    return analytics.threat_conversations(threats.score(fact), fact)


def threat_mentions(spark: SparkSession, base: str) -> DataFrame:
    return analytics.threat_mentions(_threats(spark, base), Landing(spark, base).posts())


def threat_reposts(spark: SparkSession, base: str) -> DataFrame:
    return analytics.threat_reposts(_threats(spark, base), Landing(spark, base).posts())


def top_threats_per_day(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return analytics.top_threats_per_day(_threats(spark, base), k)


def negativity_histogram(spark: SparkSession, base: str) -> DataFrame:
    return analytics.negativity_histogram(_threats(spark, base))


def approx_negativity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_negativity_quantiles(_threats(spark, base))


def hashtag_emotions(spark: SparkSession, base: str) -> DataFrame:
    return analytics.hashtag_emotions(_selected(spark, base), _fact(spark, base))


def unmatched_words(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return tagging.unmatched_words(selection.select_posts(land.posts()), land.lexicon(), land.stop_words())


def lexicon_coverage(spark: SparkSession, base: str) -> DataFrame:
    return analytics.lexicon_coverage(_selected(spark, base), _fact(spark, base))


def posts_without_emotion(spark: SparkSession, base: str) -> DataFrame:
    return analytics.posts_without_emotion(_selected(spark, base), _fact(spark, base))


def approx_distinct_authors_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_distinct_authors_per_hour(_selected(spark, base))


def lexicon_suggestions(spark: SparkSession, base: str, min_posts: int = 25) -> DataFrame:
    land = Landing(spark, base)
    return tagging.lexicon_suggestions(_selected(spark, base), land.lexicon(), land.stop_words(), min_posts)


# Attacks


def threat_surges(spark: SparkSession, base: str, min_posts: int = 5, factor: int = 3) -> DataFrame:
    by_term = threats.score(_all_terms_fact(spark, base), by=["search"])
    return attacks.threat_surges(by_term, Landing(spark, base).posts(), min_posts, factor)


def surge_causes(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """What each surge is about: the words that its posts hold far more often than those of the day before."""
    land = Landing(spark, base)
    scored = threats.score(_all_terms_fact(spark, base), by=["search"]).select("search", "id", "date")
    # Stored, so that the surges, the choice of posts and the count of their words don't each tag all posts.
    path = work_path(spark, "threats-by-term")
    scored.write.parquet(path)
    by_term = spark.read.schema(scored.schema).parquet(path)
    # Spread before the join, as counting the partitions of a join runs its shuffles.
    selected = partitioning.spread(selection.select_own_term(land.posts()))
    hostile = selected.join(by_term.select("search", "id"), ["search", "id"], "left_semi")
    tokens = tagging.author_tokens(hostile, land.stop_words(), carry=("search", "id"), gathered=True).select("search", "id", "token")
    return attacks.surge_causes(attacks.threat_surges(by_term, land.posts()), by_term, tokens, k)


def attack_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Hostile authors with their influence in the network of reposts."""
    fact, posts = _fact(spark, base), Landing(spark, base).posts()
    return influence.attack_leaders(posts, analytics.author_totals(threats.score(fact), fact))


def copied_attacks(spark: SparkSession, base: str, min_words: int = 5, min_share: int = 80) -> DataFrame:
    """Hostile texts that several accounts post in nearly the same words."""
    land = Landing(spark, base)
    return campaigns.copied_attacks(land.posts(), land.stop_words(), _threats(spark, base), min_words, min_share)


def hostile_cascades(spark: SparkSession, base: str) -> DataFrame:
    return attacks.hostile_cascades(Landing(spark, base).posts(), _threats(spark, base))


def daily_threat_brief(spark: SparkSession, base: str, table_name: str = "tweets_all_terms") -> DataFrame:
    """The daily brief from the stored table of all terms, after adding the fetches that it doesn't have yet."""
    table = tables.store_table(spark, _store(spark, base), table_name)
    land = Landing(spark, base)
    jobs.catch_up(table, land.posts(), lambda posts: jobs.all_terms_fact_rows(posts, land.lexicon(), land.stop_words(), gathered=True))
    return attacks.daily_brief(table.read(), threats.score(table.read(), by=["search"]))


# Audits of the landed posts


def late_posts(spark: SparkSession, base: str) -> DataFrame:
    return audit.late_posts(Landing(spark, base).posts())


def refetch_changes(spark: SparkSession, base: str) -> DataFrame:
    return audit.refetch_changes(Landing(spark, base).posts())


def fetch_summary(spark: SparkSession, base: str) -> DataFrame:
    return audit.fetch_summary(Landing(spark, base).posts())


def language_mix(spark: SparkSession, base: str) -> DataFrame:
    return audit.language_mix(Landing(spark, base).posts())


# Stream results computed over the whole landed table


def watermark_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """What the two-minute watermark dedupe stream keeps, one fetch per micro-batch."""
    from furorscope.operators.dedupe import dedupe_by_watermark

    return dedupe_by_watermark(Landing(spark, base).posts())


def stream_exact_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """The posts that the exact dedupe stream keeps after all fetches have passed through it in order."""
    from furorscope.sources.posts import read_posts_stream
    from furorscope.streaming import fetch_order

    home = work_path(spark, "exact-dedupe")
    fetch_order.land_in_order(Landing(spark, base).posts(), f"{home}/landed")
    dedupe = fetch_order.ExactDedupe(spark, home)
    stream = read_posts_stream(spark, f"{home}/landed", files_per_trigger=1)
    name = f"exact_dedupe_{home[-12:]}"
    dedupe.start(stream, f"{home}/checkpoint", name, {"availableNow": True}).awaitTermination()
    return dedupe.read()


def live_threat_monitor(spark: SparkSession, base: str, home: str | None = None) -> DataFrame:
    """Incidents of every search term after all raw lines have passed through the live monitor.

    ``home`` is the folder of the monitor's tables and its progress, by default a new one.
    """
    from furorscope.streaming.incidents import ThreatMonitor

    land = Landing(spark, base)
    home = home or work_path(spark, "threat-monitor")
    monitor = ThreatMonitor(spark, home, land.lexicon(), land.stop_words())
    monitor.start(land.raw_fetches_stream(), f"monitor_{home[-12:]}", {"availableNow": True}).awaitTermination()
    return monitor.incidents()


def scheduled_ingest_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every minute tick of the scheduled ingest over the landed period."""
    from furorscope.streaming.schedule import backfill

    land = Landing(spark, base)
    return backfill(land.posts(), land.lexicon(), land.stop_words())
