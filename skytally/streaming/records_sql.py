"""DuckDB reference queries for the record streams' results after all input is processed."""

from skytally.plans.cleaning_sql import CLEAN_FLIGHT_RECORDS
from skytally.plans.extraction_sql import PARSED_RESPONSES

STREAM_CLEAN_RECORDS = f"SELECT DISTINCT * FROM ({CLEAN_FLIGHT_RECORDS})"

STREAM_ENRICH_FLIGHTS = f"""
    SELECT l.flight_id, captured_at, response_id, date_diff('second', captured_at, fetched_at) AS wait_seconds,
        airline_name, aircraft_model
    FROM live_flights l LEFT JOIN (
        SELECT flight_id, fetched_at, response_id, coalesce(airline_name, 'N/A') AS airline_name,
            coalesce(aircraft_model, 'N/A') AS aircraft_model
        FROM {PARSED_RESPONSES} WHERE usable
    ) r ON l.flight_id = r.flight_id AND fetched_at BETWEEN captured_at AND captured_at + INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (PARTITION BY l.flight_id, captured_at ORDER BY fetched_at, response_id) = 1
"""
