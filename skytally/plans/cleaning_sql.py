"""DuckDB reference queries for the cleaning jobs."""

from skytally.plans.flights_sql import parse_integer

LIST_TEXT = """
    registration callsign airline_icao origin_airport_iata destination_airport_iata altitude ground_speed
    on_ground
""".split()
DETAIL_TEXT = """
    airline_name aircraft_model origin_airport_name origin_airport_timezone_name origin_airport_country_code
    destination_airport_name destination_airport_timezone_name destination_airport_country_code status_text
""".split()


def _time(time_type: str, event: str) -> str:
    return f"coalesce({parse_integer(f'time_details.{time_type}.{event}')}, 0)"


TEXT_COLUMNS = ", ".join(
    f"coalesce({name}::VARCHAR, 'N/A') AS {name}" for name in LIST_TEXT + DETAIL_TEXT
)
_TIME_COLUMNS = ", ".join(
    f"{_time(time_type, event)} AS time_details_{time_type}_{event}"
    for time_type in ("scheduled", "real")
    for event in ("departure", "arrival")
)
_TRAIL_COLUMNS = ", ".join(
    f"coalesce(list_transform(trail, lambda p: p.{name}), []) AS trail_{name}"
    for name in ("alt", "hd", "lat", "lng", "spd", "ts")
)
CLEAN_COLUMNS = f"{TEXT_COLUMNS}, {_TIME_COLUMNS}, {_TRAIL_COLUMNS}"

CLEAN_FLIGHT_RECORDS = f"SELECT record_id, flight_id, captured_at, stored_at, {CLEAN_COLUMNS} FROM flight_records"

FLATTEN_NESTED_FIELDS = """
    SELECT DISTINCT record_id,
        time_details.scheduled.departure AS time_details__scheduled__departure,
        time_details.scheduled.arrival AS time_details__scheduled__arrival,
        time_details.real.departure AS time_details__real__departure,
        time_details.real.arrival AS time_details__real__arrival,
        aircraft_history
    FROM flight_records
"""

CAST_NESTED_LEAVES = f"""
    SELECT DISTINCT record_id,
        list_transform(aircraft_history, lambda h: CASE WHEN h IS NOT NULL THEN struct_pack(
            flight_id := coalesce(h.flight_id, 'N/A'),
            route := CASE WHEN h.route IS NOT NULL THEN struct_pack(
                origin := coalesce(h.route.origin, 'N/A'),
                destination := coalesce(h.route.destination, 'N/A')) END,
            departure := coalesce(h.departure::VARCHAR, 'N/A')) END) AS aircraft_history,
        list_transform(aircraft_images, lambda i: CASE WHEN i IS NOT NULL THEN struct_pack(
            src := coalesce(i.src, 'N/A'), width := coalesce(i.width::VARCHAR, 'N/A')) END) AS aircraft_images,
        CASE WHEN time_details IS NOT NULL THEN struct_pack(
            scheduled := CASE WHEN time_details.scheduled IS NOT NULL THEN struct_pack(
                departure := {_time("scheduled", "departure")}, arrival := {_time("scheduled", "arrival")}) END,
            "real" := CASE WHEN time_details.real IS NOT NULL THEN struct_pack(
                departure := {_time("real", "departure")}, arrival := {_time("real", "arrival")}) END
        ) END AS time_details
    FROM flight_records
"""
