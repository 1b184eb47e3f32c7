"""Structured Streaming jobs for incremental ingestion, scoring and monitoring."""
