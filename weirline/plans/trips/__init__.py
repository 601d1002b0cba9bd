"""Taxi trips ingested as two streams: trip start events and trip end events."""
