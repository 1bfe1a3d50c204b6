"""Structured Streaming jobs: raw intake, running daily counts, a review monitor and visits to the shop.

Each job reads a folder of arriving Parquet files with a fixed
schema, keeps its progress in a checkpoint folder, and can be stopped and
restarted at any time without losing or repeating rows.
"""

from marketlens.streaming.jobs import (
    daily_orders_stream,
    ingest_raw_stream,
    read_latest_batch,
    review_monitor_result,
    review_monitor_stream,
)
from marketlens.streaming.sessions import shopping_sessions, shopping_sessions_stream

__all__ = ["daily_orders_stream", "ingest_raw_stream", "read_latest_batch", "review_monitor_result", "review_monitor_stream", "shopping_sessions", "shopping_sessions_stream"]
