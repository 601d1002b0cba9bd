"""Shared sources, windows and sinks for the Structured Streaming jobs."""
