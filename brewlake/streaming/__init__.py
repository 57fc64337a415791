"""Structured Streaming versions of page ingestion, the state mart and per-load quality counts."""
