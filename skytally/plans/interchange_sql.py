"""DuckDB reference queries for the ingestion and export jobs."""

from skytally.plans.flights_sql import LATEST_ROUTES

LOAD_LANDED_RECORDS = """
    SELECT record_id, stored_at::DATE AS stored_day, count(*) AS copies, flight_id, captured_at, ground_speed,
        status_text, time_details, trail
    FROM flight_records GROUP BY ALL
"""

EXPORT_FLIGHTS_CSV = f"""
    SELECT flight_id, captured_at::DATE AS captured_day, airline_name, aircraft_model, origin_airport_name,
        destination_airport_name, status_text, route_distance
    FROM {LATEST_ROUTES}
"""
