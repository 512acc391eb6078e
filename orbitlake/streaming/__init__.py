"""Structured Streaming forms of the ingest and prediction-store jobs."""
