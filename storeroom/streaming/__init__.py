"""Structured Streaming jobs: ingestion and running aggregates that survive restarts."""
