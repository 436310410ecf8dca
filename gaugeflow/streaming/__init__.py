"""Structured Streaming forms of the jobs: file and topic ingest, windowed sums with watermarks,
interval joins, deduplication, upserts, resumable word counts and keyed stateful processors."""
