"""Structured Streaming versions of the counting, loading and upsert jobs."""
