"""DuckDB reference queries for the directory jobs."""

from skytally.plans.flights_sql import (
    LATEST_FLIGHTS,
    HAS_VALID_COORDINATES,
    parse_epoch_time,
    track,
)


def _mode_sql(source: str, key: str, value: str) -> str:
    """Build SQL for each key's non-null mode (``winner``) and its count (``votes``); ties use the smallest value."""
    return f"""(
        SELECT {key}, first(candidate ORDER BY support DESC, candidate) AS winner, max(support) AS votes
        FROM (SELECT {key}, {value} AS candidate, count(*) AS support FROM {source} GROUP BY ALL)
        WHERE candidate IS NOT NULL GROUP BY {key}
    )"""


def _airport_observations_sql(end: str, condition: str) -> str:
    """Build SQL that selects each flight's origin or destination airport attributes."""
    return f"""
        SELECT {end}_airport_iata AS airport_iata, nullif({end}_airport_name, 'N/A') AS name,
            nullif({end}_airport_country_code, 'N/A') AS country, nullif({end}_airport_timezone_name, 'N/A') AS tz,
            CASE WHEN {end}.alt <= 0 AND {condition} THEN [floor({end}.lat * 50), floor({end}.lng * 50)] END AS cell
        FROM {LATEST_FLIGHTS} LEFT JOIN trail_ends USING (flight_id) WHERE {end}_airport_iata <> 'N/A'
    """


AIRCRAFT_REGISTRY = f"""
    WITH seen AS (
        SELECT registration, count(*) AS flights, count(nullif(aircraft_model, 'N/A')) AS with_model,
            min(captured_at) AS first_flight_at, max(captured_at) AS last_flight_at
        FROM {LATEST_FLIGHTS} WHERE registration <> 'N/A' GROUP BY ALL
    )
    SELECT registration, m.winner AS aircraft_model, a.winner AS airline_icao, flights,
        flights - with_model AS flights_without_model, m.votes / with_model AS model_agreement, first_flight_at,
        last_flight_at
    FROM seen LEFT JOIN {_mode_sql(LATEST_FLIGHTS, "registration", "nullif(aircraft_model, 'N/A')")} m USING (registration)
        LEFT JOIN {_mode_sql(LATEST_FLIGHTS, "registration", "nullif(airline_icao, 'N/A')")} a USING (registration)
"""

COMPLETE_AIRPORT_DIRECTORY = f"""
    WITH trail_ends AS (
        SELECT flight_id, arg_min(point, ts) AS origin, arg_max(point, ts) AS destination
        FROM {track(f"{HAS_VALID_COORDINATES} AND alt IS NOT NULL")} point GROUP BY flight_id
    ), claims AS (
        {_airport_observations_sql("origin", "true")} UNION ALL
        {_airport_observations_sql("destination", f"{parse_epoch_time('real.arrival')} IS NOT NULL")}
    ), codes AS (
        SELECT airport_iata FROM claims UNION SELECT airport_iata FROM airports
    )
    SELECT airport_iata, coalesce(nullif(airport_name, 'N/A'), n.winner) AS airport_name,
        coalesce(nullif(country_code, 'N/A'), c.winner) AS country_code,
        coalesce(nullif(timezone_name, 'N/A'), z.winner) AS timezone_name,
        CASE WHEN lat + lng IS NULL THEN (p.winner[1] + 0.5) / 50 ELSE lat END AS lat,
        CASE WHEN lat + lng IS NULL THEN (p.winner[2] + 0.5) / 50 ELSE lng END AS lng,
        airports.airport_iata IS NOT NULL AS listed,
        (SELECT count(*) FROM claims WHERE claims.airport_iata = codes.airport_iata) AS flights
    FROM codes LEFT JOIN airports USING (airport_iata)
        LEFT JOIN {_mode_sql("claims", "airport_iata", "name")} n USING (airport_iata)
        LEFT JOIN {_mode_sql("claims", "airport_iata", "country")} c USING (airport_iata)
        LEFT JOIN {_mode_sql("claims", "airport_iata", "tz")} z USING (airport_iata)
        LEFT JOIN {_mode_sql("claims", "airport_iata", "cell")} p USING (airport_iata)
"""
