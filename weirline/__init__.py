"""Batch, incremental and streaming data jobs on Apache Spark."""

__version__ = "0.1.0"
