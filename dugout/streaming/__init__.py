"""Structured Streaming versions of the ingest and plate-appearance jobs."""
