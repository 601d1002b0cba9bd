"""The flight reports in DuckDB SQL."""

CURRENT_FLIGHTS_CTE = """current_flights AS (
    FROM flight_extracts QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY extracted_at DESC) = 1
)"""

EXTRACT_DIFF = """
WITH reduced AS (
    SELECT flight_id, gate, actual_departure_time, actual_arrival_time, created_at, extracted_at FROM flight_extracts
),
early AS (SELECT * EXCLUDE extracted_at FROM reduced WHERE extracted_at < '2024-06-09'),
late AS (SELECT * EXCLUDE extracted_at FROM reduced WHERE extracted_at >= '2024-06-09')
SELECT *, 'both' AS side FROM (FROM early INTERSECT FROM late)
UNION ALL SELECT *, 'first_only' FROM (FROM early EXCEPT FROM late)
UNION ALL SELECT *, 'second_only' FROM (FROM late EXCEPT FROM early)
"""

DELAYED_DEPARTURES = """
SELECT flight_id, extracted_at, departure_airport || '-' || arrival_airport AS route,
       (epoch_us(actual_departure_time) - epoch_us(scheduled_departure_time)) // 60000000 AS delay_minutes
FROM flight_extracts WHERE actual_departure_time > scheduled_departure_time + INTERVAL 15 MINUTE
"""

SCHEDULE_ERRORS = f"""
WITH {CURRENT_FLIGHTS_CTE},
errors AS (
    SELECT airline, (epoch_us(scheduled_arrival_time) - epoch_us(scheduled_departure_time)
                     - epoch_us(actual_arrival_time) + epoch_us(actual_departure_time)) / 60000000 AS minutes_off
    FROM current_flights
)
SELECT airline, count(*) AS flight_count, avg(abs(minutes_off)) AS mae, avg(minutes_off ** 2) AS mse,
       sqrt(avg(minutes_off ** 2)) AS rmse
FROM errors WHERE minutes_off IS NOT NULL GROUP BY ALL
"""
