"""DuckDB reference queries for the airline jobs."""

from skytally.plans.flights_sql import (
    LATEST_FLIGHTS,
    MANUFACTURER,
    ORIGIN_CONTINENT,
    parse_epoch_time,
)

AIRLINE_FLEET_PROFILE = f"""
    WITH flown AS (SELECT * FROM {LATEST_FLIGHTS} WHERE airline_icao <> 'N/A'),
    totals AS (
        SELECT airline_icao, count(*) AS flights, count(*) FILTER (on_ground = '0') AS active_flights,
            count(DISTINCT nullif(registration, 'N/A')) AS aircraft,
            count(DISTINCT nullif(aircraft_model, 'N/A')) AS models
        FROM flown GROUP BY ALL
    ), served AS (
        SELECT airline_icao, count(DISTINCT nullif(code, 'N/A')) AS airports
        FROM (SELECT airline_icao, unnest([origin_airport_iata, destination_airport_iata]) AS code FROM flown)
        GROUP BY ALL
    ), leaders AS (
        SELECT airline_icao, aircraft_model AS top_model FROM flown WHERE aircraft_model <> 'N/A' GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY airline_icao ORDER BY count(*) DESC, aircraft_model) = 1
    )
    SELECT airline_icao, airline_name, country_code, flights, active_flights, aircraft, models, airports, top_model
    FROM totals JOIN served USING (airline_icao)
    LEFT JOIN leaders USING (airline_icao) LEFT JOIN airlines USING (airline_icao)
"""

MANUFACTURER_SHARE_BY_REGION = f"""
    WITH kept AS (
        SELECT {ORIGIN_CONTINENT} AS continent, origin_airport_country_code AS country_code,
            {MANUFACTURER} AS aircraft_manufacturer
        FROM {LATEST_FLIGHTS}
        WHERE aircraft_model <> 'N/A' AND origin_airport_timezone_name <> 'N/A'
            AND origin_airport_country_code <> 'N/A'
    ), counted AS (
        SELECT *, count(*) AS flights FROM (
            SELECT 'country' AS region_level, * FROM kept
            UNION ALL SELECT 'continent', continent, 'ALL', aircraft_manufacturer FROM kept
            UNION ALL SELECT 'world', 'ALL', 'ALL', aircraft_manufacturer FROM kept
        ) GROUP BY ALL
    )
    SELECT *, flights / sum(flights) OVER (PARTITION BY region_level, continent, country_code) AS share FROM counted
"""

AIRLINE_PUNCTUALITY = f"""
    SELECT airline_icao, count(*) AS flights, avg(delay) AS avg_delay,
        quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.9) AS p90_delay,
        count(*) FILTER (delay <= 900) / count(*) AS on_time_share
    FROM (SELECT airline_icao, {parse_epoch_time("real.arrival")} - {parse_epoch_time("scheduled.arrival")} AS delay
          FROM {LATEST_FLIGHTS})
    WHERE airline_icao <> 'N/A' AND delay IS NOT NULL GROUP BY airline_icao
"""

AIRCRAFT_TURNAROUNDS = f"""
    SELECT flight_id, registration, lag(flight_id) OVER w AS previous_flight_id,
        departure - lag(arrival) OVER w AS ground_seconds,
        nullif(origin_airport_iata, 'N/A') = lag(nullif(destination_airport_iata, 'N/A')) OVER w AS same_airport
    FROM (SELECT *, {parse_epoch_time("real.departure")} AS departure, {parse_epoch_time("real.arrival")} AS arrival
          FROM {LATEST_FLIGHTS})
    WHERE registration <> 'N/A' AND departure IS NOT NULL
    WINDOW w AS (PARTITION BY registration ORDER BY departure, flight_id)
    QUALIFY previous_flight_id IS NOT NULL
"""

AIRLINE_PEAK_AIRBORNE = """
    WITH spans AS (
        SELECT airline_icao, flight_id, min(seen_at) AS up, max(seen_at) AS down
        FROM position_reports WHERE on_ground = 0 AND airline_icao <> 'N/A' GROUP BY ALL
    )
    SELECT a.airline_icao, count(*) OVER (PARTITION BY a.airline_icao) AS flights, count(*) AS peak_airborne,
        a.up AS peak_at
    FROM spans a JOIN spans b ON a.airline_icao = b.airline_icao AND a.up BETWEEN b.up AND b.down
    GROUP BY a.airline_icao, a.flight_id, a.up
    QUALIFY row_number() OVER (PARTITION BY a.airline_icao ORDER BY count(*) DESC, a.up) = 1
"""

AIRLINE_DAILY_RANK_CHANGE = """
    WITH league AS (
        SELECT *, rank() OVER (PARTITION BY captured_day ORDER BY count DESC) AS rank FROM (
            SELECT captured_at::DATE AS captured_day, airline_icao, count(DISTINCT flight_id) AS count
            FROM flight_records WHERE on_ground = '0' AND airline_icao <> 'N/A' GROUP BY ALL
        )
    )
    SELECT a.*, a.count - coalesce(b.count, 0) AS count_change, b.rank - a.rank AS places_gained
    FROM league a LEFT JOIN league b ON a.airline_icao = b.airline_icao AND b.captured_day = a.captured_day - 1
"""
