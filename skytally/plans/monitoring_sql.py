"""DuckDB reference queries for the monitoring jobs."""

from skytally.plans.extraction_sql import PARSED_RESPONSES
from skytally.plans.flights_sql import HAS_VALID_COORDINATES, km

DETAIL_CALL_HEALTH = f"""
    SELECT date_trunc('minute', fetched_at) AS period_start, count(*) AS calls, count(*) FILTER (ok) AS usable,
        count(*) FILTER (NOT ok AND http_status IS NULL) AS timeouts,
        count(*) FILTER (NOT ok AND http_status = 402) AS payment_required,
        count(*) FILTER (NOT ok AND http_status = 429) AS throttled,
        count(*) FILTER (NOT ok AND http_status >= 500) AS server_errors,
        count(*) FILTER (NOT ok AND http_status < 500 AND http_status NOT IN (402, 429)) AS bad_bodies,
        avg(ok::INT) AS usable_share
    FROM (SELECT fetched_at, http_status, usable AS ok FROM {PARSED_RESPONSES}) GROUP BY period_start
"""

FEED_DELAY_PROFILE = """
    SELECT date_trunc('hour', seen_at) AS hour_start, count(*) AS reports,
        count(*) FILTER (delay > 1800) AS late_reports, quantile_cont(delay, 0.5) AS median_delay,
        quantile_cont(delay, 0.99) AS p99_delay, max(delay) AS max_delay
    FROM (SELECT DISTINCT *, date_diff('second', seen_at, received_at) AS delay FROM position_reports)
    GROUP BY hour_start
"""

COVERAGE_GAPS = f"""
    WITH positions AS (
        SELECT * FROM position_reports WHERE {HAS_VALID_COORDINATES}
        QUALIFY row_number() OVER (PARTITION BY flight_id, seen_at ORDER BY report_id DESC) = 1
    )
    SELECT a.flight_id, a.seen_at AS lost_at, a.lat AS lost_lat, a.lng AS lost_lng,
        date_diff('second', a.seen_at, b.seen_at) AS gap_seconds, {km("a.lat", "a.lng", "b.lat", "b.lng")} AS gap_km
    FROM positions a ASOF JOIN positions b ON a.flight_id = b.flight_id AND a.seen_at < b.seen_at
    WHERE [a.on_ground, b.on_ground] = [0, 0] AND gap_seconds > 1200
"""

MISSED_FLIGHTS = """
    SELECT earlier.flight_id, registration, earlier.route.origin AS origin_airport_iata,
        earlier.route.destination AS destination_airport_iata, earlier.departure, record_id AS named_by
    FROM (
        SELECT record_id, captured_at, registration, unnest(aircraft_history) AS earlier,
            generate_subscripts(aircraft_history, 1) AS place
        FROM flight_records
    )
    WHERE earlier.flight_id <> 'N/A' AND earlier.flight_id NOT IN (SELECT flight_id FROM flight_records)
    QUALIFY row_number() OVER (PARTITION BY earlier.flight_id ORDER BY captured_at DESC, record_id DESC, place) = 1
"""
