"""Structured Streaming jobs: log ingest and continuously maintained look-back reports."""
