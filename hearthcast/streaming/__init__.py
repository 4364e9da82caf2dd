"""Structured Streaming jobs: release feed, request log, landing assessment files."""
