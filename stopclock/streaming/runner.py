"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class Progress:
    """Starts streaming queries with a shared checkpoint root and trigger interval.

    Without an ``interval`` (such as ``"5 minutes"``), a query processes the available data and
    terminates. When restarted with the same ``checkpoint``, it resumes where it stopped.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
        return writer.trigger(**trigger).start()


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
