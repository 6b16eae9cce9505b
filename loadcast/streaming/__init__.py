"""Structured Streaming jobs: incremental CSV and reading ingestion, and a
live forecast-error monitor."""
