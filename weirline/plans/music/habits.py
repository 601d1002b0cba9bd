"""Listening sequence metrics: first and last track, number of track changes and longest run of repeats."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit

from weirline.functions.forms import as_datetime
from weirline.operators.columns import union_labelled
from weirline.operators.custom import Values, fold_in_order
from weirline.sources.catalog import load_table


class ListenSegment(NamedTuple):
    """Mergeable aggregation state for consecutive listens. Each field is an array with one value per segment."""

    listen_count: np.ndarray
    first_track_id: np.ndarray
    last_track_id: np.ndarray
    track_changes: np.ndarray
    longest_repeat: np.ndarray
    opening_repeat: np.ndarray
    closing_repeat: np.ndarray


MEASURES = ListenSegment._fields[:-2]


def join_stretches(earlier: Values, later: Values) -> ListenSegment:
    """Merge two adjacent segments. A run of repeats continues across the boundary if the track is the same."""
    left = ListenSegment(*earlier)
    right = ListenSegment(*later)
    is_same_track = left.last_track_id == right.first_track_id
    boundary_repeat = is_same_track * (left.closing_repeat + right.opening_repeat)
    return ListenSegment(
        listen_count=left.listen_count + right.listen_count,
        first_track_id=left.first_track_id,
        last_track_id=right.last_track_id,
        track_changes=left.track_changes + right.track_changes + ~is_same_track,
        longest_repeat=np.maximum.reduce(
            [left.longest_repeat, right.longest_repeat, boundary_repeat]
        ),
        opening_repeat=np.where(
            is_same_track & (left.track_changes == 0),
            boundary_repeat,
            left.opening_repeat,
        ),
        closing_repeat=np.where(
            is_same_track & (right.track_changes == 0),
            boundary_repeat,
            right.closing_repeat,
        ),
    )


def listening_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listens in time order with ``join_stretches``, both per user and across all users."""
    listens = load_table(spark, data_dir, "listens").withColumn(
        "time", as_datetime(col("listen_time"))
    )
    one = lit(1).cast("bigint")
    track_id = col("track_id")
    initial_state = ListenSegment(
        one, track_id, track_id, one - one, one, one, one
    )._asdict()
    segments = (
        listens.select("time", "user_id", "track_id")
        .dropna()
        .withColumns(initial_state)
    )
    per_user = fold_in_order(
        segments, ["user_id"], ["time", "track_id"], join_stretches
    )
    overall = fold_in_order(
        segments, [], ["time", "user_id", "track_id"], join_stretches
    )
    # A global aggregation returns exactly one row, even if the input is empty.
    overall_summary = overall.agg(*[first(name).alias(name) for name in MEASURES])
    return union_labelled(
        "scope", {"user": per_user.select("user_id", *MEASURES), "all": overall_summary}
    )
