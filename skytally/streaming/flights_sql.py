"""DuckDB reference queries for the per-flight streams' results after all input is processed."""

from skytally.plans.flights_sql import HAS_COORDINATES
from skytally.plans.trails_sql import with_previous_point

ON_TIME_REPORTS = "(SELECT DISTINCT * FROM position_reports WHERE received_at <= seen_at + INTERVAL 30 MINUTE)"

_DEDUPLICATE_PER_SECOND = "QUALIFY row_number() OVER (PARTITION BY flight_id, seen_at ORDER BY report_id DESC) = 1"

STREAM_ACTIVE_FLIGHTS_BY_AIRLINE = """
    SELECT airline_icao, count(*) AS count, rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM (SELECT * FROM position_reports
          QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seen_at DESC, report_id DESC) = 1)
    WHERE on_ground = 0 AND airline_icao <> 'N/A' GROUP BY airline_icao
"""

STREAM_ROUTE_DISTANCE = f"""
    WITH kept AS (SELECT *, seen_at AS ts FROM position_reports WHERE {HAS_COORDINATES} {_DEDUPLICATE_PER_SECOND})
    SELECT flight_id, count(*) AS points, max(seen_at) AS last_seen_at, coalesce(sum(km), 0) AS route_distance
    FROM {with_previous_point("kept")} GROUP BY flight_id
"""

STREAM_TAKEOFFS_AND_LANDINGS = f"""
    SELECT flight_id, seen_at, CASE on_ground WHEN 0 THEN 'takeoff' ELSE 'landing' END AS movement,
        CASE on_ground WHEN 0 THEN origin_airport_iata ELSE destination_airport_iata END AS airport_iata
    FROM (SELECT * FROM {ON_TIME_REPORTS} WHERE on_ground IN (0, 1) {_DEDUPLICATE_PER_SECOND})
    QUALIFY on_ground <> lag(on_ground) OVER (PARTITION BY flight_id ORDER BY seen_at)
"""
