"""DuckDB reference queries for the position report batch jobs."""

from skytally.plans.flights_sql import HAS_VALID_COORDINATES, km

HOURLY_ACTIVE_FLIGHTS = """
    WITH states AS (
        SELECT * FROM (
            SELECT *, date_trunc('hour', seen_at + INTERVAL 3599 SECOND) AS snapshot_at FROM position_reports
        ) WHERE seen_at > snapshot_at - INTERVAL 15 MINUTE
        QUALIFY row_number() OVER (PARTITION BY snapshot_at, flight_id ORDER BY seen_at DESC, report_id DESC) = 1
    ), leaders AS (
        SELECT snapshot_at, airline_icao AS top_airline, count(*) AS top_count
        FROM states WHERE on_ground = 0 AND airline_icao <> 'N/A' GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY snapshot_at ORDER BY count(*) DESC, airline_icao) = 1
    )
    SELECT snapshot_at, count(*) AS listed_flights, count(*) FILTER (on_ground = 0) AS active_flights,
        top_airline, coalesce(top_count, 0) AS top_airline_flights
    FROM states LEFT JOIN leaders USING (snapshot_at) GROUP BY ALL
"""

REPORTS_WITH_KNOWN_DETAILS = """
    SELECT report_id, p.flight_id, seen_at, record_id, aircraft_model, destination_airport_name,
        date_diff('second', captured_at, seen_at) AS age_seconds
    FROM (SELECT DISTINCT report_id, flight_id, seen_at FROM position_reports) p
    ASOF LEFT JOIN (
        SELECT flight_id, captured_at, record_id, aircraft_model, destination_airport_name FROM flight_records
        QUALIFY row_number() OVER (PARTITION BY flight_id, captured_at ORDER BY record_id DESC) = 1
    ) r ON p.flight_id = r.flight_id AND seen_at >= captured_at
"""

TRAFFIC_DENSITY_GRID = f"""
    SELECT (CASE WHEN lat = 90 THEN 89 ELSE floor(lat) END)::INTEGER AS cell_lat,
        (CASE WHEN lng = 180 THEN -180 ELSE floor(lng) END)::INTEGER AS cell_lng,
        count(*) AS reports, count(DISTINCT flight_id) AS flights, avg(alt) AS avg_alt, avg(spd) AS avg_spd
    FROM (SELECT DISTINCT * FROM position_reports) WHERE on_ground = 0 AND {HAS_VALID_COORDINATES} GROUP BY ALL
"""

CLOSE_ENCOUNTERS = f"""
    WITH aloft AS (
        SELECT *, epoch(seen_at)::BIGINT AS ts FROM position_reports
        WHERE on_ground = 0 AND alt >= 10000 AND {HAS_VALID_COORDINATES}
    ), pairs AS (
        SELECT a.flight_id, a.seen_at, b.flight_id AS partner, {km("a.lat", "a.lng", "b.lat", "b.lng")} AS km
        FROM aloft a JOIN aloft b ON b.ts BETWEEN a.ts - 15 AND a.ts + 15
        WHERE a.flight_id <> b.flight_id AND abs(a.alt - b.alt) < 1000
    )
    SELECT flight_id, count(DISTINCT partner) AS other_flights, min(km) AS closest_km,
        min(seen_at) AS first_met_at
    FROM pairs WHERE km <= 5 GROUP BY flight_id
"""
