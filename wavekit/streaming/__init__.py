"""Structured Streaming jobs: running cell totals and the curated-table upsert."""
