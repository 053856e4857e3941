"""Parsing raw fetcher lines as they land, with bad lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from furorscope.sources.raw_fetches import parse_payloads, quarantined_lines, valid_lines


def start_parse(
    raw_stream: DataFrame,
    parsed_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    name: str = "parse_raw_fetches",
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two exactly-once Parquet sinks: typed rows and quarantined lines.

    Each is its own query with its own checkpoint, so both restart without
    loss or repeats; parsing is stateless, so the result does not depend on
    micro-batch boundaries.
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    parsed = parse_payloads(raw_stream)

    def sink(df: DataFrame, path: str, suffix: str) -> StreamingQuery:
        return (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root}/{suffix}")
            .queryName(f"{name}_{suffix}")
            .trigger(**trigger)
            .start(path)
        )

    return sink(valid_lines(parsed), parsed_path, "valid"), sink(quarantined_lines(parsed), quarantine_path, "quarantine")
