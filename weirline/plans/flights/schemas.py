"""Table schemas for the flight operations database. All tables are keyed by ``flight_id``."""

PRIMARY_KEY = ["flight_id"]

TABLE_SCHEMAS = {
    "flights": """
        flight_id string, airline string, flight_number int, aircraft_type string,
        departure_airport string, arrival_airport string,
        scheduled_departure_time timestamp_ntz, actual_departure_time timestamp_ntz,
        scheduled_arrival_time timestamp_ntz, actual_arrival_time timestamp_ntz,
        gate string, terminal string, created_at timestamp_ntz
    """,
    "flight_logistics": """
        flight_id string, fuel_usage decimal(15,8), maintenance_check int,
        baggage_errors int, safety_incidents int
    """,
    "passenger_experience": """
        flight_id string, passenger_count int, seat_occupancy decimal(3,2), customer_satisfaction int,
        catering_score int, entertainment_score int, cabin_crew_score int
    """,
}

# Timestamp column used for incremental extracts and date partitioning, for the tables that have one.
PARTITION_DATE_COLUMNS = {"flights": "created_at"}
