"""Column layouts of landed posts and of the tagged fact table.

Posts keep the fetcher's 38 fields plus the two landing columns.  The fact
table stores the same post fields with the five list columns flattened to
text, then the tagged word, its emotion and the fetch that landed the row.
Ids are 64-bit integers throughout: they have 19 digits, more than a double
holds.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REPLY_RECORD = StructType(
    [
        StructField("screen_name", StringType()),
        StructField("name", StringType()),
        StructField("id", StringType()),
    ]
)

_STR_LIST = ArrayType(StringType())

# The fetcher's fields, in the order the fact table stores them.
FETCHER_FIELDS = StructType(
    [
        StructField("id", LongType()),
        StructField("conversation_id", LongType()),
        StructField("created_at", LongType()),
        StructField("date", TimestampType()),
        StructField("timezone", StringType()),
        StructField("place", StringType()),
        StructField("tweet", StringType()),
        StructField("language", StringType()),
        StructField("hashtags", _STR_LIST),
        StructField("cashtags", _STR_LIST),
        StructField("user_id", LongType()),
        StructField("user_id_str", StringType()),
        StructField("username", StringType()),
        StructField("name", StringType()),
        StructField("day", ByteType()),
        StructField("hour", ByteType()),
        StructField("link", StringType()),
        StructField("urls", _STR_LIST),
        StructField("photos", _STR_LIST),
        StructField("video", ByteType()),
        StructField("thumbnail", StringType()),
        StructField("retweet", BooleanType()),
        StructField("nlikes", LongType()),
        StructField("nreplies", LongType()),
        StructField("nretweets", LongType()),
        StructField("quote_url", StringType()),
        StructField("search", StringType()),
        StructField("near", StringType()),
        StructField("geo", StringType()),
        StructField("source", StringType()),
        StructField("user_rt_id", StringType()),
        StructField("user_rt", StringType()),
        StructField("retweet_id", LongType()),
        StructField("reply_to", ArrayType(REPLY_RECORD)),
        StructField("retweet_date", TimestampType()),
        StructField("translate", StringType()),
        StructField("trans_src", StringType()),
        StructField("trans_dest", StringType()),
    ]
)

LANDING_FIELDS = [
    StructField("fetch_id", LongType()),
    StructField("fetched_at", TimestampType()),
]

# A landed post: one row per post per fetch.
POSTS = StructType(FETCHER_FIELDS.fields + LANDING_FIELDS)

POST_COLUMNS = [f.name for f in FETCHER_FIELDS.fields]

# The list columns that the fact table stores as text.
STRING_LISTS = ["hashtags", "cashtags", "urls", "photos"]
RECORD_LISTS = ["reply_to"]
LIST_COLUMNS = STRING_LISTS + RECORD_LISTS

# The 40 columns of a tagged row, without the landing fetch.
TAGGED_COLUMNS = POST_COLUMNS + ["tweet_analysis", "sentiment"]

# The stored fact table: the 40 tagged columns plus the fetch, which is also
# the partition column and the insertion order the purge relies on.
FACT_COLUMNS = TAGGED_COLUMNS + ["fetch_id"]

FACT = StructType(
    [
        StructField(f.name, StringType()) if f.name in LIST_COLUMNS else f
        for f in FETCHER_FIELDS.fields
    ]
    + [
        StructField("tweet_analysis", StringType()),
        StructField("sentiment", StringType()),
        StructField("fetch_id", LongType()),
    ]
)

LEXICON = StructType(
    [StructField("word", StringType()), StructField("sentiment", StringType())]
)

STOP_WORDS = StructType(
    [StructField("word", StringType()), StructField("source", StringType())]
)

RAW_FETCHES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("search", StringType()),
        StructField("line_no", IntegerType()),
        StructField("payload", StringType()),
    ]
)

# The columns a threat ranking reports, in order.
THREAT_COLUMNS = [
    "id",
    "date",
    "username",
    "negativity_factor",
    "tweet",
    "nlikes",
    "nreplies",
    "nretweets",
]

# The emotions the threat views treat as severe.
SEVERE_EMOTIONS = ("anger", "disgust", "fear")

# The search terms the fetcher tracks.
TRACKED_TERMS = ("velmora", "quorix", "tandrel", "brisca pay")

DEFAULT_TERM = "velmora"


def ddl(schema: StructType) -> str:
    """Column list of ``schema`` in SQL DDL form."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
