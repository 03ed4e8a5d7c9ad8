"""DuckDB reference queries for the per-continent streaming results after all input has been processed."""

from skytally.plans.flights_sql import continent
from skytally.streaming.flights_sql import ON_TIME_REPORTS

STREAM_SPEED_BY_CONTINENT = f"""
    SELECT window_start, continent, count(*) AS reports, avg(spd) AS avg_ground_speed FROM (
        SELECT time_bucket(INTERVAL 15 MINUTE, seen_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
            {continent("timezone_name")} AS continent, spd
        FROM {ON_TIME_REPORTS} JOIN airports ON airport_iata = origin_airport_iata
        WHERE on_ground = 0 AND spd IS NOT NULL AND timezone_name <> 'N/A'
    ) GROUP BY ALL
"""

STREAM_TOP_DESTINATIONS = f"""
    SELECT * FROM (
        SELECT date_trunc('hour', seen_at) AS hour_start, {continent("timezone_name")} AS continent, airport_iata,
            count(DISTINCT flight_id) AS flights
        FROM position_reports JOIN airports ON airport_iata = destination_airport_iata
        WHERE timezone_name <> 'N/A' GROUP BY ALL
    ) QUALIFY flights = max(flights) OVER (PARTITION BY hour_start, continent)
"""
