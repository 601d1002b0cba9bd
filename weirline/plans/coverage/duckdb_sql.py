"""The coverage reports in DuckDB SQL."""

from weirline.functions.duckdb_sql import sql_datetime, sql_json_object, sql_number

_TEXT_COLUMNS = ", ".join(
    f"nullif(doc->>'{key}', '') AS \"{key}\""
    for key in ["postal_code", "operator", "provider", "status"]
)
_NUMERIC_COLUMNS = ", ".join(
    sql_number(f"(doc->>'{key}')", "DECIMAL(27,12)") + f" AS {key}"
    for key in ["signal", "satellites", "precission"]
)

READINGS_CTES = f"""
parsed AS (SELECT *, {sql_json_object("payload")} AS doc FROM coverage_logs),
readings AS (
    SELECT sequence_number, arrived_at, {sql_datetime("('2023-01-01 ' || (doc->>'hour'))")} AS event_time,
           time_bucket(INTERVAL 2 MINUTE, event_time) AS window_start, window_start + INTERVAL 2 MINUTE AS window_end,
           strftime(window_start, '%H') AS partition_hour, {_TEXT_COLUMNS}, {_NUMERIC_COLUMNS}
    FROM parsed WHERE event_time IS NOT NULL
),
closed AS (FROM readings WHERE window_end <= (SELECT max(event_time) FROM readings) - INTERVAL 10 MINUTE)"""

AGGREGATE_CTES = f"""{READINGS_CTES},
signal_table AS (
    SELECT window_start, window_end, postal_code, "operator", partition_hour, avg(signal)::DOUBLE AS average_signal
    FROM closed GROUP BY ALL
),
gps_table AS (
    SELECT window_start, window_end, provider, partition_hour, avg(precission)::DOUBLE AS average_precision,
           avg(satellites)::DOUBLE AS average_satellites
    FROM closed GROUP BY ALL
),
status_table AS (
    SELECT window_start, window_end, postal_code, status, partition_hour, count(*) AS status_count FROM closed
    GROUP BY ALL
)"""

SIGNAL_BY_OPERATOR = f"WITH {AGGREGATE_CTES} SELECT * FROM signal_table"
PRECISION_BY_PROVIDER = f"WITH {AGGREGATE_CTES} SELECT * FROM gps_table"
STATUS_COUNTS = f"WITH {AGGREGATE_CTES} SELECT * FROM status_table"

DASHBOARD_PANELS = f"""
WITH {AGGREGATE_CTES},
panels AS (
    SELECT 'signal' AS panel, "operator" AS group_name, * FROM signal_table
    UNION ALL BY NAME SELECT 'gps' AS panel, provider AS group_name, * FROM gps_table
    UNION ALL BY NAME SELECT 'status' AS panel, status AS group_name, * FROM status_table
)
SELECT panel, window_start, window_end, partition_hour, postal_code, group_name,
       round(average_signal::DECIMAL(27,9), 0)::DOUBLE AS average_signal,
       round(average_precision::DECIMAL(27,9), 2)::DOUBLE AS average_precision,
       round(average_satellites::DECIMAL(27,9), 2)::DOUBLE AS average_satellites, status_count
FROM panels
QUALIFY row_number() OVER (PARTITION BY panel ORDER BY window_start DESC, postal_code NULLS LAST,
    group_name NULLS LAST) <= 10
"""

SIGNAL_FILL = f"""
WITH {READINGS_CTES}
SELECT sequence_number, postal_code, event_time, r.signal::DOUBLE AS signal,
       last_value(r.signal::DOUBLE IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING) AS signal_forward,
       first_value(r.signal::DOUBLE IGNORE NULLS) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
           AS signal_backward
FROM readings r WINDOW series AS (PARTITION BY postal_code ORDER BY event_time, sequence_number)
"""
