"""Structured Streaming versions of feed ingestion, request scoring and request tallies."""
