"""From raw documents to training texts, in stages that each write a table.

``STAGES`` lists the stages in order. Each takes a session, the documents that
the one before left, and the folder of the input tables. `run` applies them all.
All but the last return the columns of ``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furorscope.llm import bpe, containment, line_rules, near_duplicates, surrogates
from furorscope.llm.components import stored
from furorscope.llm.queries import SURROGATE_KEY, tokenizer_file
from furorscope.operators.broadcast import bounded_broadcast


def _with_text(found: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``found`` with ``text`` as the document's text."""
    texts = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return found.select(*(texts[c].alias(c) if c in texts else F.col(c) for c in columns))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the base rules or lose too much."""
    return _with_text(line_rules.clean_lines(docs).where("kept"), "clean_text", docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    copies = stored(near_duplicates.group_near_duplicates(docs).where("not kept").select("doc_id"), "copies")
    return docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return containment.find_items(docs, items).where(F.size("matches") == 0).select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and credentials."""
    return _with_text(surrogates.replace_personal_data(docs, SURROGATE_KEY), "safe_text", docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids, as little-endian unsigned 32-bit integers, their number and the text that they decode to for each document."""
    found = bpe.encode_texts(docs, tokenizer_file())
    return found.select("doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_text")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages for the ``documents`` in ``sf_dir``. Each stage's table is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
