"""Continuous landing of raw lines as typed rows plus a quarantine.

Each micro-batch is parsed once (and kept in memory for its two writes);
valid rows go to the target folder and rejected lines with their reason to
the quarantine, both through idempotent per-batch folders. With the
checkpoint, a stopped job resumes where it left off and a replayed batch
replaces its own output, so every line lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import ingest as ing
from tidemark.streaming.sinks import write_batch


def land_lines(
    lines: DataFrame,
    layout: ing.LineLayout,
    target: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start landing the streaming line table ``lines``; returns the query."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ing.parse_lines(batch, layout).persist()
        try:
            write_batch(ing.valid_events(parsed, layout), target, batch_id)
            write_batch(ing.rejected_lines(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
