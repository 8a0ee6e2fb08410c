"""Structured Streaming jobs that keep daily rollups current as readings arrive."""
