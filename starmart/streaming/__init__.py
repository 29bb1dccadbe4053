"""Structured Streaming jobs: trip ingest, running counts and load monitoring."""
