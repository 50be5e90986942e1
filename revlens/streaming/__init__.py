"""Structured Streaming versions of ingest and of the running aggregates."""
