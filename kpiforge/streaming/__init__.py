"""Structured Streaming jobs: continuous ingestion of arriving files and keyed upserts of bulletin loads."""
