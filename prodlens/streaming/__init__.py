"""Incremental jobs on Structured Streaming: file sources, event-time watermarks,
stateful aggregation in update mode, and idempotent partition upserts."""
