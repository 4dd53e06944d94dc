"""Structured Streaming jobs: continuous ingestion, running aggregates, windowed counts and stream dedupe."""
