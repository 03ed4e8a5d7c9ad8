"""DuckDB reference query for the current flights table."""

from skytally.plans.flights_sql import LATEST_FLIGHTS

UPSERT_CURRENT_FLIGHTS = f"""
    SELECT flight_id, record_id, captured_at, airline_icao, destination_airport_iata, on_ground, status_text,
        first_captured_at, records
    FROM {LATEST_FLIGHTS} JOIN (
        SELECT flight_id, min(captured_at) AS first_captured_at, count(DISTINCT record_id) AS records
        FROM flight_records GROUP BY ALL
    ) USING (flight_id)
"""
