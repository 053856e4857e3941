"""Text cleaning and tokenising as built-in column expressions.

The tagger's order of steps shows in its output, so it is kept:

1. lower-case the text;
2. delete punctuation, leaving no space (``hate-filled`` becomes
   ``hatefilled``, ``don't`` becomes ``dont``);
3. split on runs of white space into pieces;
4. (stop words are dropped here, by the caller, as whole pieces);
5. split each piece again into word tokens, so an emoji glued to a word
   separates it from the next one.

Every step is a Java regular expression evaluated inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode punctuation (category P) plus the ASCII punctuation and symbol
# characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's \p{Punct}).
PUNCTUATION = r"[\p{P}\p{Punct}]"

# Runs of Unicode white space and separators: no-break space, tab, new line
# and vertical tab included.
WHITESPACE = r"[\s\x0B\x85\p{Z}\p{IsWhite_Space}]+"

# A word token: starts with a letter or digit of any script, continues with
# letters, combining marks or digits.
WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"

# What may not touch a search term on either side for it to count as a whole word.
WORD_CHAR = r"[\p{L}\p{N}]"


def clean_text(text: Column) -> Column:
    """Lower-cased text with its punctuation deleted; null stays null.

    Every letter is lowered by itself: a final capital sigma and a dotted
    capital I would otherwise depend on their place or become two characters.
    """
    return F.regexp_replace(F.lower(F.translate(text, "Σİ", "σi")), PUNCTUATION, "")


def pieces(cleaned: Column) -> Column:
    """Non-empty white-space separated pieces of cleaned text, in order."""
    return F.filter(F.split(cleaned, WHITESPACE), lambda p: p != F.lit(""))


def word_tokens(piece: Column) -> Column:
    """Word tokens of one piece, in order; symbols between them vanish."""
    return F.regexp_extract_all(piece, F.lit(WORD), 0)


def term_pattern(term: str) -> str:
    """Regex that finds ``term`` (lower-cased, taken literally) as a whole word."""
    return rf"(^|[^\p{{L}}\p{{N}}]){re.escape(term.lower())}([^\p{{L}}\p{{N}}]|$)"


def mentions_term(text: Column, term: str | Column) -> Column:
    """True when lower-cased ``text`` holds ``term`` as a whole word.

    ``term`` may be a literal or a column (each row's own search term); a
    column term is quoted with ``\\Q...\\E`` so it is matched literally.  Null
    text or term gives null, which filters treat as false.
    """
    if isinstance(term, str):
        return F.lower(text).rlike(term_pattern(term))
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.lower(term), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(r"(^|[^\p{L}\p{N}])"), quoted, F.lit(r"([^\p{L}\p{N}]|$)"))
    return F.regexp(F.lower(text), pattern)
