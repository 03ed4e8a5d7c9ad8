"""DuckDB reference queries for the airport and route jobs."""

from skytally.plans.flights_sql import (
    LATEST_FLIGHTS,
    LATEST_ROUTES,
    HAS_VALID_COORDINATES,
    ORIGIN_CONTINENT,
    HAS_DISTINCT_AIRPORTS,
    parse_epoch_time,
    km,
    track,
)

BUSIEST_ROUTES_BY_CONTINENT = f"""
    WITH kept AS (SELECT * FROM {LATEST_FLIGHTS} WHERE origin_airport_timezone_name <> 'N/A' AND {HAS_DISTINCT_AIRPORTS}),
    routes AS (
        SELECT {ORIGIN_CONTINENT} AS continent, origin_airport_iata, destination_airport_iata,
            count(*) AS count, count(DISTINCT nullif(airline_icao, 'N/A')) AS airlines
        FROM kept GROUP BY ALL
    )
    SELECT *, rank() OVER (PARTITION BY continent ORDER BY count DESC) AS rank,
        (SELECT count(*) FROM kept WHERE kept.origin_airport_iata = routes.destination_airport_iata
            AND kept.destination_airport_iata = routes.origin_airport_iata) AS return_flights
    FROM routes QUALIFY rank <= 5
"""

ROUTE_DETOUR_RATIO = f"""
    SELECT origin_airport_iata, destination_airport_iata, count(*) AS flights,
        median(route_distance) AS median_flown_km, direct_km,
        median(route_distance) / nullif(direct_km, 0) AS detour_ratio
    FROM (
        SELECT f.*, {km("o.lat", "o.lng", "d.lat", "d.lng")} AS direct_km FROM {LATEST_ROUTES} f
        JOIN airports o ON o.airport_iata = origin_airport_iata
        JOIN airports d ON d.airport_iata = destination_airport_iata
    )
    WHERE direct_km IS NOT NULL AND route_distance > 0 AND {parse_epoch_time("real.arrival")} IS NOT NULL
        AND origin_airport_iata <> destination_airport_iata
    GROUP BY origin_airport_iata, destination_airport_iata, direct_km
"""

AIRPORT_HOURLY_BALANCE = f"""
    WITH movements AS (
        SELECT origin_airport_iata AS airport_iata, {parse_epoch_time("real.departure")} AS ts, true AS departs
        FROM {LATEST_FLIGHTS}
        UNION ALL SELECT destination_airport_iata, {parse_epoch_time("real.arrival")}, false FROM {LATEST_FLIGHTS}
    )
    SELECT *, (sum(departures - arrivals) OVER (PARTITION BY airport_iata ORDER BY hour_start))::BIGINT
        AS running_difference
    FROM (
        SELECT airport_iata, date_trunc('hour', make_timestamp(ts * 1000000)) AS hour_start,
            count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
        FROM movements WHERE airport_iata <> 'N/A' AND ts IS NOT NULL GROUP BY ALL
    )
"""

INFER_MISSING_ORIGIN = f"""
    WITH lost AS (SELECT flight_id FROM {LATEST_FLIGHTS} WHERE coalesce(origin_airport_iata, 'N/A') = 'N/A'),
    starts AS (
        SELECT * FROM {track(HAS_VALID_COORDINATES)} JOIN lost USING (flight_id)
        QUALIFY ts = min(ts) OVER (PARTITION BY flight_id)
    ), nearest AS (
        SELECT flight_id, airport_iata, timezone_name, {km("s.lat", "s.lng", "a.lat", "a.lng")} AS distance_km
        FROM starts s JOIN airports a ON {km("s.lat", "s.lng", "a.lat", "a.lng")} <= 25
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY distance_km, airport_iata) = 1
    )
    SELECT * FROM lost LEFT JOIN nearest USING (flight_id)
"""
