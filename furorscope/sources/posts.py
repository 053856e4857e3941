"""Landed posts, read with a fixed schema so every job sees the same types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furorscope.schema import POSTS


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Posts landed as Parquet (default) or JSON lines at ``path``.

    The explicit schema keeps 19-digit ids as ``bigint`` and lets Parquet
    prune columns and push filters into the scan.
    """
    return spark.read.schema(POSTS).format(fmt).load(path)


def read_posts_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Posts as a stream of files landing under ``path``."""
    reader = spark.readStream.schema(POSTS).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)
