"""Tumbling event-time windows with the same semantics in streaming and batch queries."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    histogram_numeric,
    lit,
    pmod,
    to_json,
    unix_seconds,
    window,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from weirline.functions.times import from_zoned_timestamp, to_zoned_timestamp

_EVENT_TIME_COLUMN = "event_instant"
_ARRIVALS_METRIC = "window_arrivals"
# Event counts are exact for up to this many windows per batch. Beyond that, adjacent windows share a histogram bin.
_WINDOWS_COUNTED = 4096
# The watermark starts at 1970, so Spark would drop earlier events as late even in the initial backlog. Event
# time is therefore shifted forward by exactly 2000 years, and query progress shows the year 2024 as 4024.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def _format_duration(length: timedelta) -> str:
    return f"{length.total_seconds():.0f} seconds"


def with_event_time(
    events: DataFrame, time: str, allowed_lateness: timedelta
) -> DataFrame:
    """Use the timezone-naive column ``time`` as event time. Windows close ``allowed_lateness`` after they end."""
    event_time = to_zoned_timestamp(col(time) + lit(_EVENT_TIME_OFFSET))
    return events.withColumn(_EVENT_TIME_COLUMN, event_time).withWatermark(
        _EVENT_TIME_COLUMN, _format_duration(allowed_lateness)
    )


def aggregate_tumbling_windows(
    events: DataFrame, width: timedelta, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate the output of ``with_event_time`` by ``window_start``, ``window_end`` and ``keys``.

    Streaming queries also report per-window event counts with every batch, for use by ``count_late_events``.
    """
    window_offset = _EVENT_TIME_OFFSET % width
    if events.isStreaming:
        event_seconds = unix_seconds(_EVENT_TIME_COLUMN)
        width_seconds = width.total_seconds()
        window_end = (
            event_seconds
            - pmod(event_seconds - window_offset.total_seconds(), lit(width_seconds))
            + width_seconds
        )
        events = events.observe(
            _ARRIVALS_METRIC,
            to_json(histogram_numeric(window_end, lit(_WINDOWS_COUNTED))).alias("ends"),
        )
    grouped = events.groupBy(
        window(
            _EVENT_TIME_COLUMN,
            _format_duration(width),
            startTime=_format_duration(window_offset),
        ),
        *keys,
    )
    return grouped.agg(
        *[measure.alias(name) for name, measure in measures.items()]
    ).select(
        (from_zoned_timestamp(col("window.start")) - lit(_EVENT_TIME_OFFSET)).alias(
            "window_start"
        ),
        (from_zoned_timestamp(col("window.end")) - lit(_EVENT_TIME_OFFSET)).alias(
            "window_end"
        ),
        *keys,
        *measures,
    )


class LateEventCount(NamedTuple):
    """A count of dropped late events. It is an estimate if the batch's windows reached the histogram bin limit."""

    count: int
    is_estimate: bool = False

    def __str__(self) -> str:
        return f"an estimated {self.count}" if self.is_estimate else str(self.count)


def count_late_events(
    batch: StreamingQueryProgress, previous_batch: StreamingQueryProgress | None
) -> LateEventCount:
    """Count the events that a batch dropped because the previous batch's watermark had closed their window.

    Spark's own metric counts partial aggregates, so it only shows whether anything was dropped. The first batch
    of a run uses its own watermark, which is the same unless the previous run was interrupted.
    """
    if _ARRIVALS_METRIC not in batch.observedMetrics or not any(
        op.numRowsDroppedByWatermark for op in batch.stateOperators
    ):
        return LateEventCount(0)
    watermark_seconds = datetime.fromisoformat(
        (previous_batch or batch).eventTime["watermark"]
    ).timestamp()
    histogram = json.loads(batch.observedMetrics[_ARRIVALS_METRIC]["ends"])
    dropped_count = sum(
        int(bucket["y"])
        for bucket in histogram
        if round(bucket["x"]) <= watermark_seconds
    )
    return LateEventCount(dropped_count, is_estimate=len(histogram) >= _WINDOWS_COUNTED)


def filter_closed_windows(
    windows_df: DataFrame, events: DataFrame, time: str, allowed_lateness: timedelta
) -> DataFrame:
    """Filter batch-computed windows to those that a streaming query over the same events would have emitted."""
    watermark = events.agg(F.max(time) - lit(allowed_lateness)).scalar()
    return windows_df.where(col("window_end") <= watermark)
