"""Jobs that apply the operators of this package to whole tables.

Each takes a session and the folder that holds the tables as Parquet:
``documents`` (``doc_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``)
and ``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furorscope.llm import (
    alignment,
    bpe,
    containment,
    line_rules,
    near_duplicates,
    passages,
    repeats,
    surrogates,
    toxicity,
    warc,
)
from furorscope.session import work_path

#: The secret key of surrogates. Without one of your own, each run draws another, so that nobody can undo it.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies, by 4-word shingles."""
    return near_duplicates.group_near_duplicates(_documents(spark, sf_dir), width=4)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur again."""
    found = repeats.remove_repeats(_documents(spark, sf_dir))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of every document that a document with a smaller id nearly has, too."""
    return passages.find_passages(_documents(spark, sf_dir))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as a record of an archive, written and read back; repeated payloads are stored once."""
    path = work_path(spark, "archives")
    warc.write_archives(warc.mark_revisits(spark.read.parquet(f"{sf_dir}/pages.parquet")), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with each item found."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = containment.find_items(_documents(spark, sf_dir), items).select("doc_id", F.explode("matches").alias("m"))
    return found.select("doc_id", "m.item_id", "m.n_shared", "m.n_shingles")


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return line_rules.clean_lines(_documents(spark, sf_dir)).drop("text", "clean_text")


def private_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data and credentials."""
    found = surrogates.replace_personal_data(_documents(spark, sf_dir), SURROGATE_KEY)
    return found.select("doc_id", F.col("safe_text").alias("text"), "n_entities")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    found = bpe.encode_texts(_documents(spark, sf_dir), tokenizer_file())
    return found.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, learnt from four fifths of the labelled ones; ``held_out`` marks the other fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.learn(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level tokenizer and one of sentence pieces cut every document, and how their ids go together."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = _documents(spark, sf_dir)
    blocks = alignment.align_texts(docs, *files)
    return alignment.measure_texts(docs, blocks, alignment.count_pairs(blocks))
