"""Start streaming queries and wait for them."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop. The checkpoint keeps
    source offsets and state, so a later run resumes where this one ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def start_live(writer: DataStreamWriter, checkpoint: str, every: str):
    """Start a long-running query polling its sources ``every`` (for
    example "500 milliseconds"); the checkpoint makes a restart resume
    from the last committed offsets and state. Returns the running query."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
