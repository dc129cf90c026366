"""Structured Streaming jobs that read sales and posts from file sources."""
