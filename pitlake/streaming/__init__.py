"""Structured Streaming jobs: deduplicated ingestion and incremental scoring."""
