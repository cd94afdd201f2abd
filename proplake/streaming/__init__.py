"""Structured Streaming versions of the incremental jobs."""

from proplake.streaming.jobs import (
    incremental_ingest,
    stream_dedup_listing_lines,
    stream_discovered_urls,
    stream_fetch_outcomes,
)

__all__ = [
    "incremental_ingest",
    "stream_dedup_listing_lines",
    "stream_discovered_urls",
    "stream_fetch_outcomes",
]
