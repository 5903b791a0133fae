"""Structured Streaming jobs: running counters, archive backfill, publishing, live report."""
