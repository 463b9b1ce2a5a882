"""Arrival-driven jobs on Structured Streaming: message dedup, metric buckets, loads and copies."""
