"""Structured Streaming jobs: bar ingest, fetch status and monthly summary."""
