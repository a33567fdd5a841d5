"""Structured Streaming jobs: file-stream ingest into bronze and a streaming
upsert of current orders."""

from strata.streaming.ingest import feed_stream, ingest_available, read_sink

__all__ = [
    "feed_stream",
    "ingest_available",
    "read_sink",
]
