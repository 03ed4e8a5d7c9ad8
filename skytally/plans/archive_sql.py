"""DuckDB reference query for the flight logbook."""

_FIELDS = [
    "registration",
    "airline_icao",
    "origin_airport_iata",
    "destination_airport_iata",
    "aircraft_model",
]
_LATEST_VALUE_COLUMNS = ", ".join(
    f"first({f} ORDER BY time DESC, {f}) FILTER ({f} <> 'N/A') AS {f}" for f in _FIELDS
)
_CONFLICT_EXPRESSIONS = ", ".join(
    f"CASE WHEN count(DISTINCT nullif({f}, 'N/A')) > 1 THEN '{f}' END"
    for f in sorted(_FIELDS)
)

FLIGHT_LOGBOOK = f"""
    WITH observations AS (
        SELECT *, 'records' AS source, captured_at AS time FROM flight_records
        UNION ALL BY NAME SELECT *, 'live' AS source, captured_at AS time FROM live_flights
        UNION ALL BY NAME SELECT *, 'feed' AS source, seen_at AS time FROM position_reports
    ), flights AS (
        SELECT flight_id, bool_or(source = 'records') AS in_records, bool_or(source = 'live') AS in_live,
            bool_or(source = 'feed') AS in_feed, min(time) AS first_seen_at, max(time) AS last_seen_at, {_LATEST_VALUE_COLUMNS},
            list_filter([{_CONFLICT_EXPRESSIONS}], lambda name: name IS NOT NULL) AS disputed
        FROM observations GROUP BY flight_id
    )
    SELECT flights.*, nullif(airlines.country_code, 'N/A') AS airline_country_code,
        string_split(nullif(o.timezone_name, 'N/A'), '/')[1] AS origin_continent,
        string_split(nullif(d.timezone_name, 'N/A'), '/')[1] AS destination_continent
    FROM flights LEFT JOIN airlines USING (airline_icao)
        LEFT JOIN airports o ON o.airport_iata = origin_airport_iata
        LEFT JOIN airports d ON d.airport_iata = destination_airport_iata
"""
