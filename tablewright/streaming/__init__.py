"""Structured Streaming sinks for keyed tables.

All state is stored in the tables, so there is no watermark and late data is never dropped. Spark
may replay a micro-batch after a restart, so every sink is idempotent.
"""

from tablewright.streaming.batches import write_batches
from tablewright.streaming.sinks import count_failures, keep_history, upsert_stream

__all__ = ["count_failures", "keep_history", "upsert_stream", "write_batches"]
