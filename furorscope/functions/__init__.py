"""Column expressions shared by batch and streaming jobs; all run in the JVM."""

from furorscope.functions.lists import flatten_list_columns, join_records, join_strings
from furorscope.functions.text import (
    clean_text,
    mentions_term,
    pieces,
    term_pattern,
    word_tokens,
)

__all__ = [
    "clean_text",
    "flatten_list_columns",
    "join_records",
    "join_strings",
    "mentions_term",
    "pieces",
    "term_pattern",
    "word_tokens",
]
