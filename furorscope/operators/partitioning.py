"""Keep every core busy when a scan yields too few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's cores when it has fewer partitions.

    A small table stored as one Parquet row group scans as one partition,
    and tagging would then run in one task.  Large inputs already scan into
    many partitions, so nothing changes for them and no shuffle is added.
    A stream is always spread, as nobody knows how few files its next batch has.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
