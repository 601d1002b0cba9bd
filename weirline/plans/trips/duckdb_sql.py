"""DuckDB SQL implementations of the trip reports."""

from weirline.functions.duckdb_sql import sql_decode_base64_json, sql_number
from weirline.plans.trips.records import END_AMOUNTS


def sql_amount(key: str) -> str:
    return sql_number(f"(doc->>'{key}')", "DECIMAL(18,2)")


_INVALID_END_CONDITION = " OR ".join(
    f"(json_exists(doc, '{key}') AND {sql_amount(key)} IS NULL)" for key in END_AMOUNTS
)

VALIDATED_RECORDS = f"""
decoded AS (SELECT *, {sql_decode_base64_json("data")} AS doc FROM trip_records WHERE stream_name IN ('trip_start', 'trip_end')),
identified AS (
    SELECT *, CASE WHEN json_type(doc, 'trip_id') = 'VARCHAR' THEN nullif(doc->>'trip_id', '') END AS trip_id
    FROM decoded
),
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'undecodable' WHEN trip_id IS NULL THEN 'no_trip_id'
                   WHEN stream_name = 'trip_start' AND {sql_amount("estimated_fare_amount")} IS NULL THEN 'bad_amount'
                   WHEN stream_name = 'trip_end' AND ({_INVALID_END_CONDITION}) THEN 'bad_amount' ELSE 'ok' END AS status
    FROM identified
)"""

RECORD_STATUSES = f"WITH {VALIDATED_RECORDS} SELECT sequence_number, stream_name, status, trip_id FROM judged"

UNMATCHED_ENDS = f"""
WITH {VALIDATED_RECORDS}
SELECT trip_id, count(*) AS end_records, min(arrived_at) AS first_arrived_at,
       max(sequence_number) AS last_sequence_number
FROM judged
WHERE status = 'ok' AND trip_id NOT IN (SELECT trip_id FROM judged WHERE status = 'ok' AND stream_name = 'trip_start')
GROUP BY ALL
"""

_END_VALUES = {
    key: f"doc->>'{key}'" for key in ["dropoff_datetime", "payment_type"]
} | {key: sql_amount(key) for key in END_AMOUNTS}
_LATEST_END_VALUES = ", ".join(
    f"first({value} ORDER BY sequence_number DESC) FILTER (json_exists(doc, '{key}')) AS {key}"
    for key, value in _END_VALUES.items()
)
TRIPS = f"""{VALIDATED_RECORDS},
starts AS (
    SELECT trip_id, doc->>'pickup_datetime' AS pickup_datetime, doc->>'pickup_zone' AS pickup_zone,
           {sql_amount("estimated_fare_amount")} AS estimated_fare_amount, sequence_number
    FROM judged WHERE status = 'ok' AND stream_name = 'trip_start'
    QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY trip_id)
),
ends AS (
    SELECT trip_id, {_LATEST_END_VALUES}, true AS has_end
    FROM judged WHERE status = 'ok' AND stream_name = 'trip_end' GROUP BY trip_id
),
trips AS (
    SELECT * EXCLUDE sequence_number REPLACE (coalesce(has_end, false) AS has_end) FROM starts LEFT
    JOIN ends USING (trip_id)
)"""

FARES_PER_DAY = """
SELECT left(pickup_datetime, 10) AS pickup_date, sum(fare)::DOUBLE AS total_fare, count(*) AS count_trips,
       max(fare)::DOUBLE AS max_fare, min(fare)::DOUBLE AS min_fare, avg(fare)::DOUBLE AS average_fare
FROM (SELECT *, coalesce(fare_amount, 0) AS fare FROM counted) WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

DAILY_FARES = f"WITH {TRIPS}, counted AS (FROM trips) {FARES_PER_DAY}"
COMPLETED_TRIP_FARES = (
    f"WITH {TRIPS}, counted AS (FROM trips WHERE has_end) {FARES_PER_DAY}"
)

FARE_CHANGES = f"""
WITH {VALIDATED_RECORDS},
standing AS (
    SELECT sequence_number, trip_id,
        last_value(CASE WHEN stream_name = 'trip_start' THEN [left(doc->>'pickup_datetime', 10)] END IGNORE NULLS)
            OVER so_far AS started,
        last_value(CASE WHEN stream_name = 'trip_end' THEN {sql_amount("fare_amount")} END IGNORE NULLS)
            OVER so_far AS fare
    FROM judged WHERE status = 'ok' WINDOW so_far AS (PARTITION BY trip_id ORDER BY sequence_number)
),
entries AS (
    SELECT *, if(started[1] IS NULL, NULL, {{'pickup_date': started[1], 'fare': coalesce(fare, 0)}}) AS added
    FROM standing
),
altered AS (
    SELECT *, lag(added) OVER (PARTITION BY trip_id ORDER BY sequence_number) AS retracted FROM entries
    QUALIFY added IS DISTINCT FROM retracted
)
SELECT sequence_number, -1 AS weight, trip_id, retracted.* FROM altered WHERE retracted IS NOT NULL
UNION ALL SELECT sequence_number, 1, trip_id, added.* FROM altered WHERE added IS NOT NULL
"""
