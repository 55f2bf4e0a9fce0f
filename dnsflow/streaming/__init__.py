"""Structured Streaming jobs: counters, message tables and the full ingest."""
