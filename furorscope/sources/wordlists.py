"""The user's emotion lexicon and stop lists.

Both are inputs, not part of the library: scores are comparable with another
tool only when the same lists are supplied.  Words are kept exactly as
stored; a capitalised word or one with a trailing blank simply matches no
cleaned token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furorscope.schema import LEXICON, STOP_WORDS


def read_lexicon(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(LEXICON).format(fmt).load(path)


def read_stop_words(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(STOP_WORDS).format(fmt).load(path)


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct (word, sentiment) pairs; pairs with a null part are dropped."""
    return (
        lexicon.select("word", "sentiment")
        .where(F.col("word").isNotNull() & F.col("sentiment").isNotNull())
        .distinct()
    )


def load_stop_words(stop_words: DataFrame) -> DataFrame:
    """One row per distinct stop word over all lists; null words dropped."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()
