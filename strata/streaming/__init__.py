"""Structured Streaming jobs over the landing log of daily sales files."""

from strata.streaming.extracts import (
    ExtractStreams,
    cleanse_extract_rows,
    daily_line_totals,
    daily_order_counts,
    stream_base,
)

__all__ = [
    "ExtractStreams",
    "cleanse_extract_rows",
    "daily_line_totals",
    "daily_order_counts",
    "stream_base",
]
