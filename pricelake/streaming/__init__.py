"""Structured Streaming jobs for price ingestion and monitoring, backed by file sources."""
