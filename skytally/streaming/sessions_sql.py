"""DuckDB reference query for the tracking session stream's result after all input is processed."""

from skytally.streaming.flights_sql import ON_TIME_REPORTS

STREAM_TRACKING_SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(seen_at > lag(seen_at) OVER (PARTITION BY registration ORDER BY seen_at)
            + INTERVAL 20 MINUTE, true) AS opens
        FROM {ON_TIME_REPORTS} WHERE registration <> 'N/A'
    ), numbered AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY registration ORDER BY seen_at) AS spell FROM marked
    )
    SELECT registration, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS reports,
        count(*) FILTER (on_ground = 0) AS airborne_reports, count(DISTINCT flight_id) AS flights
    FROM numbered GROUP BY registration, spell
"""
