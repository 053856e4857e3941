"""Global 1-based ranks for results too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furorscope.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name``, the 1-based position in ``order`` (a total order).

    The rows are range-partitioned and sorted, written once to the session's
    checkpoint folder so the partitions are stable, and numbered within each
    partition; each partition's offset comes from a table of per-partition
    counts (one row per partition).  No task ever holds more than one
    partition of the result.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + local + 1).cast("int")).drop("_mid", "_part", "_offset")
