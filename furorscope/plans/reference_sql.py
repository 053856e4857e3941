"""Reference SQL (DuckDB dialect) for the batch jobs, used to test them.

Each constant states one job's result over tables registered as views
named ``posts``, ``lexicon``, ``stop_words`` and ``raw_fetches``.  They are
written independently of the Spark code, from the rules the jobs follow, so
a test comparing the two catches a misreading in either.  Regular
expressions use RE2 classes equal to the Java ones on this data.
"""

from __future__ import annotations

_POST_COLS = (
    "id, conversation_id, created_at, date, timezone, place, tweet, language, hashtags, cashtags, "
    "user_id, user_id_str, username, name, day, hour, link, urls, photos, video, thumbnail, retweet, "
    "nlikes, nreplies, nretweets, quote_url, search, near, geo, source, user_rt_id, user_rt, "
    "retweet_id, reply_to, retweet_date, translate, trans_src, trans_dest"
)

_VELMORA = r"regexp_matches(lower(tweet), '(^|[^\p{L}\p{N}])velmora([^\p{L}\p{N}]|$)')"

_SELECTED = f"""
selected AS (
  SELECT * REPLACE ('velmora' AS search) FROM posts
  WHERE {_VELMORA} AND language = 'en' AND retweet IS DISTINCT FROM true
)"""

_CLEAN = r"regexp_replace(lower(tweet), '[\p{P}[:punct:]]', '', 'g')"
_SPLIT = r"list_filter(string_split_regex(" + _CLEAN + r", '[\s\x{0B}\x{85}\p{Z}]+'), lambda x: x <> '')"
_WORD = r"'[\p{L}\p{N}][\p{L}\p{M}\p{N}]*'"


def _flat(src: str) -> str:
    def strings(c: str) -> str:
        return f"coalesce(array_to_string(list_transform({c}, lambda x: coalesce(x, 'NA')), ', '), '') AS {c}"

    records = "coalesce(array_to_string(list_transform(reply_to, lambda r: coalesce(to_json(r)::VARCHAR, 'NA')), ', '), '') AS reply_to"
    cols = ", ".join([strings(c) for c in ("hashtags", "cashtags", "urls", "photos")] + [records])
    return f"SELECT * REPLACE ({cols}) FROM {src}"


def _token_ctes(src: str, rule: str = "both") -> str:
    if rule == "both":
        keep = "(username IS NOT NULL AND username <> token) OR (name IS NOT NULL AND name <> token)"
    else:
        keep = "NOT (coalesce(token = lower(username), false) OR coalesce(token = lower(name), false))"
    return f"""
pieces AS (
  SELECT * EXCLUDE (_l), unnest(_l) AS piece, unnest(generate_series(0, len(_l) - 1)) AS piece_pos
  FROM (SELECT *, {_SPLIT} AS _l FROM {src})
),
kept AS (
  SELECT * FROM pieces p WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = p.piece)
),
tokens AS (
  SELECT * EXCLUDE (_t), unnest(_t) AS token, unnest(generate_series(0, len(_t) - 1)) AS sub_pos
  FROM (SELECT *, regexp_extract_all(piece, {_WORD}) AS _t FROM kept)
),
authored AS (SELECT * FROM tokens WHERE {keep})"""


_SELECTED_OWN_TERM = r"""
selected AS (
  SELECT * FROM posts
  WHERE search IS NOT NULL
    AND regexp_matches(lower(tweet), '(^|[^\p{L}\p{N}])' || lower(search) || '([^\p{L}\p{N}]|$)')
    AND language = 'en' AND retweet IS DISTINCT FROM true
)"""


def _fact_ctes(selected: str, by: str = "") -> str:
    part = f"PARTITION BY {by}id" if by else "PARTITION BY id"
    return f"""WITH {selected},
flat AS ({_flat("selected")}),{_token_ctes("flat")},
lex AS (SELECT DISTINCT word, sentiment FROM lexicon WHERE word IS NOT NULL AND sentiment IS NOT NULL),
f AS (
  SELECT {", ".join("a." + c for c in _POST_COLS.split(", "))}, a.token AS tweet_analysis, l.sentiment, a.fetch_id
  FROM authored a JOIN lex l ON a.token = l.word
),
snap AS (
  SELECT DISTINCT {by}id, date, username, tweet, nlikes, nreplies, nretweets, tweet_analysis, sentiment
  FROM f WHERE sentiment IN ('anger', 'disgust', 'fear')
),
threats AS (
  SELECT {by}id, date, username, negativity_factor, tweet, nlikes, nreplies, nretweets FROM (
    SELECT *, count(*) OVER ({part}) AS negativity_factor,
      row_number() OVER ({part} ORDER BY nlikes DESC NULLS LAST, nreplies DESC NULLS LAST,
        nretweets DESC NULLS LAST, date DESC NULLS LAST, username DESC NULLS LAST, tweet DESC NULLS LAST) AS _rn
    FROM snap
  ) WHERE _rn = 1
)
"""


# The fact rows: selected velmora posts tagged with every lexicon emotion of every token.
FACT_CTES = _fact_ctes(_SELECTED)

# The same over every post that mentions its own fetch's term, threats per term.
ALL_TERMS_FACT_CTES = _fact_ctes(_SELECTED_OWN_TERM, by="search, ")

_HOUR = "to_timestamp(floor(epoch(date) / 3600) * 3600)"
_MINUTE = "to_timestamp(floor(epoch(date) / 60) * 60)"
_DAY = "(DATE '1970-01-01' + CAST(floor(epoch(date) / 86400) AS INTEGER))"

ENRICH_POSTS = FACT_CTES + "SELECT * FROM f"

ALL_TWEETS = FACT_CTES + f"SELECT DISTINCT {_POST_COLS}, tweet_analysis, sentiment FROM f"

ACTIVE_THREATS1 = FACT_CTES + "SELECT * FROM threats"

ACTIVE_THREATS2 = FACT_CTES + (
    "SELECT * FROM threats WHERE id NOT IN (SELECT id FROM f WHERE sentiment = 'positive' AND id IS NOT NULL)"
)

DUPE_CHECKER = FACT_CTES + (
    "SELECT count(*) AS total_rows, count(DISTINCT CAST(id AS VARCHAR) || tweet_analysis || sentiment) AS distinct_keys FROM f"
)

SEVERE_ROWS = FACT_CTES + (
    "SELECT id, fetch_id, tweet_analysis, sentiment FROM f WHERE sentiment IN ('anger', 'disgust', 'fear')"
)

POSITIVE_COUNTS = FACT_CTES + "SELECT id, count(*) AS n FROM f WHERE sentiment = 'positive' GROUP BY id"

WORD_COUNTS = FACT_CTES + "SELECT tweet_analysis, count(*) AS n FROM f GROUP BY tweet_analysis"

WORD_EMOTION_COUNTS = FACT_CTES + (
    "SELECT tweet_analysis, sentiment, count(*) AS n FROM f GROUP BY tweet_analysis, sentiment"
)

EMOTION_REPORT = FACT_CTES + "SELECT sentiment, count(*) AS n FROM f GROUP BY sentiment"

WORD_REPORT = FACT_CTES + """
SELECT tweet_analysis, n, CAST(row_number() OVER (ORDER BY n DESC, tweet_analysis) AS INTEGER) AS word_rank
FROM (SELECT tweet_analysis, count(*) AS n FROM f GROUP BY tweet_analysis) WHERE n >= 50
"""

WORD_EMOTION_REPORT = FACT_CTES + """,
pairs AS (SELECT tweet_analysis, sentiment, count(*) AS n FROM f GROUP BY ALL HAVING count(*) >= 25),
words AS (
  SELECT tweet_analysis, CAST(dense_rank() OVER (ORDER BY avg(n) DESC, tweet_analysis) AS INTEGER) AS word_rank
  FROM pairs GROUP BY tweet_analysis
)
SELECT p.tweet_analysis, p.sentiment, p.n, w.word_rank,
  CAST(row_number() OVER (PARTITION BY p.sentiment ORDER BY w.word_rank) AS INTEGER) AS rank_in_sentiment
FROM pairs p JOIN words w USING (tweet_analysis)
""".replace(FACT_CTES + ",", FACT_CTES.rstrip() + ",")

HOURLY_EMOTION_COUNTS = FACT_CTES + (
    f"SELECT {_HOUR} AS hour_start, sentiment, count(*) AS n, count(DISTINCT id) AS posts FROM f GROUP BY ALL"
)

DAILY_WORD_TREND = FACT_CTES + (
    f"SELECT {_DAY} AS day, tweet_analysis, count(*) AS n, count(DISTINCT id) AS posts FROM f GROUP BY ALL"
)

NEGATIVITY_HISTOGRAM = FACT_CTES + "SELECT negativity_factor, count(*) AS posts FROM threats GROUP BY ALL"

THREAT_POSTS_PER_MINUTE = FACT_CTES + f"""
SELECT {_MINUTE} AS minute_start, count(*) AS threat_posts, max(negativity_factor) AS max_negativity,
  CAST(sum(negativity_factor) AS BIGINT) AS total_negativity
FROM threats GROUP BY ALL
"""

TOP_THREATS_PER_DAY = FACT_CTES + f"""
SELECT day, day_rank, id, negativity_factor FROM (
  SELECT {_DAY} AS day, id, negativity_factor,
    CAST(row_number() OVER (PARTITION BY {_DAY} ORDER BY negativity_factor DESC, id) AS INTEGER) AS day_rank
  FROM threats
) WHERE day_rank <= 10
"""

HOSTILE_AUTHORS = FACT_CTES + """,
per_author AS (
  SELECT o.user_id, count(*) AS threat_posts, CAST(sum(t.negativity_factor) AS BIGINT) AS total_negativity,
    max(t.negativity_factor) AS max_negativity
  FROM (SELECT DISTINCT user_id, id FROM f) o JOIN threats t USING (id) GROUP BY o.user_id
)
SELECT *, CAST(row_number() OVER (ORDER BY total_negativity DESC, user_id NULLS FIRST) AS INTEGER) AS author_rank
FROM per_author
""".replace(FACT_CTES + ",", FACT_CTES.rstrip() + ",")

THREAT_CONVERSATIONS = FACT_CTES + """,
conv AS (SELECT DISTINCT c.conversation_id, c.id, t.negativity_factor
  FROM (SELECT DISTINCT conversation_id, id FROM f) c JOIN threats t USING (id))
SELECT c.conversation_id, count(*) AS threat_posts, CAST(sum(c.negativity_factor) AS BIGINT) AS total_negativity,
  (SELECT count(DISTINCT u.user_id) FROM f u WHERE u.id IN (SELECT id FROM conv c2
     WHERE c2.conversation_id IS NOT DISTINCT FROM c.conversation_id)) AS authors
FROM conv c GROUP BY c.conversation_id
""".replace(FACT_CTES + ",", FACT_CTES.rstrip() + ",")

EMOTION_COOCCURRENCE = FACT_CTES + """,
s AS (SELECT DISTINCT id, sentiment FROM f WHERE sentiment IS NOT NULL)
SELECT a.sentiment AS emotion_a, b.sentiment AS emotion_b, count(*) AS posts
FROM s a JOIN s b ON a.id = b.id AND a.sentiment < b.sentiment GROUP BY ALL
""".replace(FACT_CTES + ",", FACT_CTES.rstrip() + ",")

DUPLICATE_ROWS = FACT_CTES + """
SELECT id, tweet_analysis, sentiment, fetch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id, tweet_analysis, sentiment ORDER BY fetch_id) AS _rn FROM f
) WHERE _rn > 1
"""

PURGE_DUPLICATES = FACT_CTES + """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, tweet_analysis, sentiment ORDER BY fetch_id) AS _rn FROM f
) WHERE _rn = 1
"""

EMOTION_REPORT_AFTER_PURGE = FACT_CTES + (
    "SELECT sentiment, count(*) AS n FROM (SELECT DISTINCT id, tweet_analysis, sentiment FROM f) GROUP BY sentiment"
)

THREAT_MENTIONS = FACT_CTES + """,
m AS (SELECT DISTINCT r.screen_name, p.id FROM posts p, unnest(p.reply_to) AS u(r) WHERE r.screen_name IS NOT NULL)
SELECT m.screen_name, count(*) AS threat_posts, CAST(sum(t.negativity_factor) AS BIGINT) AS total_negativity
FROM m JOIN threats t USING (id) GROUP BY m.screen_name
""".replace(FACT_CTES + ",", FACT_CTES.rstrip() + ",")

THREAT_REPOSTS = FACT_CTES + """
SELECT t.id, t.negativity_factor, count(DISTINCT p.id) AS reposts, count(DISTINCT p.user_id) AS reposters
FROM threats t JOIN posts p ON p.retweet_id = t.id AND p.retweet = true GROUP BY t.id, t.negativity_factor
"""

HASHTAG_EMOTIONS = FACT_CTES + r""",
tags AS (
  SELECT DISTINCT id, regexp_replace(lower(h), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS hashtag
  FROM (SELECT id, unnest(hashtags) AS h FROM selected)
)
SELECT t.hashtag, e.sentiment, count(*) AS posts
FROM (SELECT * FROM tags WHERE hashtag IS NOT NULL AND hashtag <> '') t
JOIN (SELECT DISTINCT id, sentiment FROM f) e USING (id) GROUP BY ALL
""".replace(FACT_CTES + ",", FACT_CTES.rstrip() + ",")

LEXICON_COVERAGE = FACT_CTES + f"""
SELECT s.day, s.selected_posts, coalesce(t.tagged_posts, 0) AS tagged_posts,
  CAST(coalesce(t.tagged_posts, 0) AS DOUBLE) / s.selected_posts AS coverage
FROM (SELECT {_DAY} AS day, count(DISTINCT id) AS selected_posts FROM selected GROUP BY ALL) s
LEFT JOIN (SELECT {_DAY} AS day, count(DISTINCT id) AS tagged_posts FROM f GROUP BY ALL) t
  ON s.day IS NOT DISTINCT FROM t.day
"""

POSTS_WITHOUT_EMOTION = FACT_CTES + """
SELECT s.n AS selected_posts, t.n AS tagged_posts, s.n - t.n AS untagged_posts
FROM (SELECT count(DISTINCT id) AS n FROM selected) s, (SELECT count(DISTINCT id) AS n FROM f) t
"""

UNMATCHED_WORDS = FACT_CTES + """
SELECT token, count(*) AS occurrences, count(DISTINCT id) AS posts FROM authored a
WHERE NOT EXISTS (SELECT 1 FROM lexicon l WHERE l.word = a.token) GROUP BY token
"""

INGEST_ALL_TERMS = ALL_TERMS_FACT_CTES + "SELECT * FROM f"

ACTIVE_THREATS_BY_TERM = ALL_TERMS_FACT_CTES + "SELECT * FROM threats"

THREAT_TREND_BY_TERM = ALL_TERMS_FACT_CTES + f"""
SELECT search, {_HOUR} AS hour_start, count(*) AS threat_posts, max(negativity_factor) AS max_negativity,
  CAST(sum(negativity_factor) AS BIGINT) AS total_negativity
FROM threats GROUP BY ALL
"""

TERM_EMOTION_PROFILE = ALL_TERMS_FACT_CTES + """
SELECT search, sentiment, count(*) AS n,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY search) AS share
FROM f GROUP BY search, sentiment
"""

# Post-level jobs

SELECT_POSTS = f"WITH {_SELECTED} SELECT * FROM selected"

LOAD_LEXICON = "SELECT DISTINCT word, sentiment FROM lexicon WHERE word IS NOT NULL AND sentiment IS NOT NULL"

LOAD_STOP_WORDS = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

KEYWORD_SEARCH = " UNION ALL ".join(
    f"SELECT '{t}' AS term, id, fetch_id, search FROM posts "
    rf"WHERE regexp_matches(lower(tweet), '(^|[^\p{{L}}\p{{N}}]){t}([^\p{{L}}\p{{N}}]|$)')"
    for t in ("velmora", "quorix", "tandrel", "brisca pay")
)

FLATTEN_LISTS = f"SELECT id, fetch_id, hashtags, cashtags, urls, photos, reply_to FROM ({_flat('posts')})"

CLEAN_TEXT = f"SELECT id, fetch_id, {_CLEAN} AS clean_text FROM posts"

SPLIT_PIECES = f"WITH {_token_ctes('posts').lstrip()} SELECT id, fetch_id, CAST(piece_pos AS INTEGER) AS piece_pos, piece FROM kept"

WORD_TOKENS = (
    f"WITH {_token_ctes('posts').lstrip()} SELECT id, fetch_id, CAST(piece_pos AS INTEGER) AS piece_pos, "
    "CAST(sub_pos AS INTEGER) AS sub_pos, token FROM tokens"
)

AUTHOR_FILTER = (
    f"WITH {_token_ctes('posts').lstrip()} SELECT id, fetch_id, CAST(piece_pos AS INTEGER) AS piece_pos, "
    "CAST(sub_pos AS INTEGER) AS sub_pos, token FROM authored"
)

AUTHOR_FILTER_EITHER = (
    f"WITH {_token_ctes('posts', 'either').lstrip()} SELECT id, fetch_id, CAST(piece_pos AS INTEGER) AS piece_pos, "
    "CAST(sub_pos AS INTEGER) AS sub_pos, token FROM authored"
)

RECENT_POSTS = """
SELECT id, fetch_id, date, search, username, tweet FROM posts
WHERE date >= TIMESTAMPTZ '2026-03-11 14:30:00+00' AND date < TIMESTAMPTZ '2026-03-11 14:31:00+00'
"""

_FIRST_SELECTED = f"""WITH {_SELECTED},
firsts AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_id) AS _rn FROM selected)
  WHERE _rn = 1
)
"""

LATEST_POSTS = _FIRST_SELECTED + """
SELECT CAST(row_number() OVER (ORDER BY date DESC, id DESC) AS INTEGER) AS rank, id, date, username, tweet, fetch_id
FROM firsts ORDER BY date DESC, id DESC LIMIT 100
"""

CAPPED_POLLS = _FIRST_SELECTED + f"""
SELECT * FROM (
  SELECT {_MINUTE} AS window_start,
    CAST(row_number() OVER (PARTITION BY {_MINUTE} ORDER BY date DESC, id DESC) AS INTEGER) AS rank_in_window,
    id, date, username, fetch_id
  FROM firsts
) WHERE rank_in_window <= 100
"""

LATE_POSTS = """
SELECT id, date, fetch_id, fetched_at, search,
  CAST(floor((epoch_us(fetched_at) - epoch_us(date)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_id) AS _rn FROM posts)
WHERE _rn = 1 AND date < fetched_at - INTERVAL 60 SECOND
"""

REFETCH_CHANGES = """
SELECT id, count(*) AS n_fetches, min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id,
  arg_min(nlikes, fetch_id) AS nlikes_first, arg_max(nlikes, fetch_id) AS nlikes_last,
  arg_min(nretweets, fetch_id) AS nretweets_first, arg_max(nretweets, fetch_id) AS nretweets_last
FROM (SELECT DISTINCT id, fetch_id, nlikes, nretweets FROM posts) GROUP BY id HAVING count(*) >= 2
"""

FETCH_SUMMARY = """
SELECT fetch_id, min(fetched_at) AS fetched_at, min(search) AS search, count(*) AS rows,
  count(DISTINCT id) AS posts, count(*) FILTER (WHERE date < fetched_at - INTERVAL 60 SECOND) AS late_rows,
  count(*) FILTER (WHERE retweet) AS retweets
FROM posts GROUP BY fetch_id
"""

LANGUAGE_MIX = """
SELECT search, language, count(*) AS rows, count(DISTINCT id) AS posts, count(*) FILTER (WHERE retweet) AS retweets
FROM posts GROUP BY search, language
"""

APPROX_DISTINCT_AUTHORS_PER_HOUR_EXACT = f"WITH {_SELECTED} SELECT {_HOUR} AS hour_start, count(DISTINCT user_id) AS authors FROM selected GROUP BY ALL"

# Job name -> reference SQL, for the jobs whose result SQL states exactly.
BY_JOB = {
    "enrich_posts": ENRICH_POSTS,
    "ingest_posts": ENRICH_POSTS,
    "all_tweets": ALL_TWEETS,
    "active_threats1": ACTIVE_THREATS1,
    "active_threats2": ACTIVE_THREATS2,
    "dupe_checker": DUPE_CHECKER,
    "severe_rows": SEVERE_ROWS,
    "positive_counts": POSITIVE_COUNTS,
    "word_counts": WORD_COUNTS,
    "word_emotion_counts": WORD_EMOTION_COUNTS,
    "emotion_report": EMOTION_REPORT,
    "word_report": WORD_REPORT,
    "word_emotion_report": WORD_EMOTION_REPORT,
    "hourly_emotion_counts": HOURLY_EMOTION_COUNTS,
    "daily_word_trend": DAILY_WORD_TREND,
    "negativity_histogram": NEGATIVITY_HISTOGRAM,
    "threat_posts_per_minute": THREAT_POSTS_PER_MINUTE,
    "top_threats_per_day": TOP_THREATS_PER_DAY,
    "hostile_authors": HOSTILE_AUTHORS,
    "threat_conversations": THREAT_CONVERSATIONS,
    "emotion_cooccurrence": EMOTION_COOCCURRENCE,
    "duplicate_rows": DUPLICATE_ROWS,
    "purge_duplicates": PURGE_DUPLICATES,
    "emotion_report_after_purge": EMOTION_REPORT_AFTER_PURGE,
    "threat_mentions": THREAT_MENTIONS,
    "threat_reposts": THREAT_REPOSTS,
    "hashtag_emotions": HASHTAG_EMOTIONS,
    "lexicon_coverage": LEXICON_COVERAGE,
    "posts_without_emotion": POSTS_WITHOUT_EMOTION,
    "unmatched_words": UNMATCHED_WORDS,
    "select_posts": SELECT_POSTS,
    "load_lexicon": LOAD_LEXICON,
    "load_stop_words": LOAD_STOP_WORDS,
    "keyword_search": KEYWORD_SEARCH,
    "clean_text": CLEAN_TEXT,
    "flatten_lists": FLATTEN_LISTS,
    "split_pieces": SPLIT_PIECES,
    "word_tokens": WORD_TOKENS,
    "author_filter": AUTHOR_FILTER,
    "author_filter_either": AUTHOR_FILTER_EITHER,
    "recent_posts": RECENT_POSTS,
    "latest_posts": LATEST_POSTS,
    "capped_polls": CAPPED_POLLS,
    "late_posts": LATE_POSTS,
    "refetch_changes": REFETCH_CHANGES,
    "fetch_summary": FETCH_SUMMARY,
    "language_mix": LANGUAGE_MIX,
    "ingest_all_terms": INGEST_ALL_TERMS,
    "active_threats_by_term": ACTIVE_THREATS_BY_TERM,
    "term_emotion_profile": TERM_EMOTION_PROFILE,
    "threat_trend_by_term": THREAT_TREND_BY_TERM,
}
