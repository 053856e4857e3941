"""Tagging posts with emotions: one row per post, word occurrence and emotion.

The plan is two generators and two broadcast joins on word lists, all inside
one stage: no shuffle of post data happens while tagging.

    posts -> clean -> pieces (posexplode) -> anti join stop words
          -> word tokens (posexplode) -> author filter -> join lexicon
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furorscope.functions.lists import flatten_list_columns
from furorscope.functions.text import clean_text, pieces, word_tokens
from furorscope.operators.broadcast import bounded_broadcast
from furorscope.operators.partitioning import spread
from furorscope.schema import FACT_COLUMNS, POST_COLUMNS
from furorscope.sources.wordlists import load_lexicon, load_stop_words

AUTHOR_MATCH_BOTH = "both"
AUTHOR_MATCH_EITHER = "either"


def clean_posts(posts: DataFrame) -> DataFrame:
    """id, fetch_id and the lower-cased text without punctuation."""
    return posts.select("id", "fetch_id", clean_text(F.col("tweet")).alias("clean_text"))


def split_pieces(
    posts: DataFrame, stop_words: DataFrame, carry: Sequence[str] = ("id", "fetch_id"), gathered: bool = False
) -> DataFrame:
    """Kept pieces of each post: ``carry`` columns, piece_pos and piece.

    Pieces equal to a stop word (exact, any list) are dropped; the others keep
    their position among the non-empty pieces, their order and repeats.
    Posts that are ``gathered`` on purpose stay in their partitions.
    """
    stop = bounded_broadcast(load_stop_words(stop_words).withColumnRenamed("word", "_stop"))
    exploded = (posts if gathered else spread(posts)).select(
        *carry, F.posexplode(pieces(clean_text(F.col("tweet")))).alias("piece_pos", "piece")
    )
    return exploded.join(stop, F.col("piece") == F.col("_stop"), "left_anti")


def tokenize(
    posts: DataFrame, stop_words: DataFrame, carry: Sequence[str] = ("id", "fetch_id"), gathered: bool = False
) -> DataFrame:
    """Word tokens of each kept piece: ``carry``, piece_pos, sub_pos, token.

    Stop words are not checked again, so a stop word glued to an emoji
    survives as a token, as the tagger's own tokeniser behaves.
    """
    kept = split_pieces(posts, stop_words, carry, gathered)
    return kept.select(
        *carry, "piece_pos", F.posexplode(word_tokens(F.col("piece"))).alias("sub_pos", "token")
    )


def author_keep(match: str = AUTHOR_MATCH_BOTH, token: str = "token") -> Column:
    """Condition keeping tokens that do not name the post's author.

    ``both`` (default) keeps a token when a non-null username or a non-null
    name differs from it, exactly and case-sensitively, so it drops a token
    only when it equals both names, equals one while the other is null, or
    when both names are null.  ``either`` drops tokens equal to the
    lower-cased username or name; a null name never matches.
    """
    tok = F.col(token)
    user, name = F.col("username"), F.col("name")
    if match == AUTHOR_MATCH_BOTH:
        return (user.isNotNull() & (user != tok)) | (name.isNotNull() & (name != tok))
    if match == AUTHOR_MATCH_EITHER:
        hit_user = F.coalesce(tok == F.lower(user), F.lit(False))
        hit_name = F.coalesce(tok == F.lower(name), F.lit(False))
        return ~(hit_user | hit_name)
    raise ValueError(f"unknown author match rule: {match!r}")


def author_tokens(
    posts: DataFrame,
    stop_words: DataFrame,
    match: str = AUTHOR_MATCH_BOTH,
    carry: Sequence[str] = ("id", "fetch_id"),
    gathered: bool = False,
) -> DataFrame:
    """Tokens left after the author filter, with ``carry`` columns."""
    need = list(dict.fromkeys([*carry, "username", "name"]))
    toks = tokenize(posts, stop_words, need, gathered).where(author_keep(match))
    return toks.select(*carry, "piece_pos", "sub_pos", "token")


def enrich(
    selected: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    author_match: str = AUTHOR_MATCH_BOTH,
    with_positions: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Tagged fact rows of the selected posts.

    One row per posts row, token occurrence and lexicon emotion of the token:
    repeated rows and repeated words each give rows; tokens without a pair
    and posts whose words all miss give nothing.  Columns are the fact
    table's; ``with_positions`` adds piece_pos and sub_pos.  Posts that are
    ``gathered`` on purpose are tagged in their partitions.
    """
    # Every piece and token is a row with its post. As one value, the post is copied whole instead of column by column.
    post = F.struct(*POST_COLUMNS, "fetch_id").alias("_post")
    posts = flatten_list_columns(selected).select("tweet", "username", "name", post)
    toks = author_tokens(posts, stop_words, author_match, ["_post"], gathered)
    lex = bounded_broadcast(load_lexicon(lexicon).withColumnRenamed("word", "_word"))
    tagged = toks.join(lex, F.col("token") == F.col("_word"))
    cols = [
        *(F.col(f"_post.{c}") for c in POST_COLUMNS),
        F.col("token").alias("tweet_analysis"),
        "sentiment",
        "_post.fetch_id",
    ]
    if with_positions:
        cols += ["piece_pos", "sub_pos"]
    return tagged.select(*cols)


def missing_tokens(selected: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``id`` and ``token`` of every token that the lexicon does not know."""
    toks = author_tokens(selected, stop_words, carry=("id",))
    words = bounded_broadcast(lexicon.select(F.col("word").alias("_word")).where(F.col("_word").isNotNull()).distinct())
    return toks.join(words, F.col("token") == F.col("_word"), "left_anti").select("id", "token")


def unmatched_words(selected: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokens the lexicon does not know: occurrences and distinct posts per token."""
    return missing_tokens(selected, lexicon, stop_words).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("posts")
    )


def lexicon_suggestions(
    selected: DataFrame, lexicon: DataFrame, stop_words: DataFrame, min_posts: int = 25
) -> DataFrame:
    """Which emotions the words missing from the lexicon travel with, for those found together in ``min_posts`` posts.

    ``lift`` is the share of a word's posts that carry the emotion over the
    share of all selected posts that do; above 1, the word attracts it.  Posts
    count once, whatever their repeats, and posts without a tagged word count
    in both shares.
    """
    words = missing_tokens(selected, lexicon, stop_words).distinct()
    emotions = enrich(selected, lexicon, stop_words).select("id", "sentiment").distinct()
    token_posts = words.groupBy("token").agg(F.count(F.lit(1)).alias("token_posts"))
    # Rarer words can't reach the threshold, so they needn't meet the emotions.
    frequent = words.join(token_posts.where(F.col("token_posts") >= min_posts), "token")
    together = frequent.join(emotions, "id").groupBy("token", "sentiment", "token_posts").agg(F.count(F.lit(1)).alias("posts"))
    carried = emotions.groupBy("sentiment").agg(F.count(F.lit(1)).alias("_carried"))
    total = selected.agg(F.count_distinct("id").alias("_total"))
    # A row for each emotion, with the one total.
    shares = bounded_broadcast(carried.join(F.broadcast(total), how="cross"))
    lift = (F.col("posts") / F.col("token_posts")) / (F.col("_carried") / F.col("_total"))
    found = together.where(F.col("posts") >= min_posts).join(shares, "sentiment")
    return found.select("token", "sentiment", "posts", "token_posts", lift.alias("lift"))


__all__ = [
    "AUTHOR_MATCH_BOTH",
    "AUTHOR_MATCH_EITHER",
    "FACT_COLUMNS",
    "author_keep",
    "author_tokens",
    "clean_posts",
    "enrich",
    "lexicon_suggestions",
    "missing_tokens",
    "split_pieces",
    "tokenize",
    "unmatched_words",
]
