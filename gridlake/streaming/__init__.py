"""Structured Streaming versions of the order ingest and summaries."""
