"""Streaming coverage aggregates and a dashboard for mobile network readings."""
