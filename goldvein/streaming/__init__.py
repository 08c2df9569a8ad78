"""Continuous sales ingestion with Structured Streaming."""
