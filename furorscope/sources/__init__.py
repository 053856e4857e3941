"""Readers for landed posts, raw fetcher lines and the user's word lists."""

from furorscope.sources.posts import read_posts, read_posts_stream
from furorscope.sources.raw_fetches import parse_payloads, read_raw_fetches
from furorscope.sources.wordlists import load_lexicon, load_stop_words, read_lexicon, read_stop_words

__all__ = [
    "load_lexicon",
    "load_stop_words",
    "parse_payloads",
    "read_lexicon",
    "read_posts",
    "read_posts_stream",
    "read_raw_fetches",
    "read_stop_words",
]
