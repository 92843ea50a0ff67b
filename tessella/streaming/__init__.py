"""Structured Streaming versions of the ingest, outcome and merge jobs."""
