"""DuckDB reference queries for the trail jobs."""

from skytally.plans.flights_sql import (
    LATEST_FLIGHTS,
    HAS_COORDINATES,
    km,
    points,
    track,
)

_FLIGHT_TIME_WINDOW = "(PARTITION BY flight_id ORDER BY ts)"


def _normalize_angle(angle: str) -> str:
    return f"(({angle}) - 360 * floor((({angle}) + 180) / 360))"


def with_previous_point(source: str) -> str:
    """Build a subquery that adds the previous point and the distance from it (``km``) to each point of ``source``."""
    return f"""(
        SELECT *, {km("from_lat", "from_lng", "lat", "lng")} AS km FROM (
            SELECT *, lag(ts) OVER w AS from_ts, lag(lat) OVER w AS from_lat, lag(lng) OVER w AS from_lng
            FROM {source} WINDOW w AS {_FLIGHT_TIME_WINDOW}
        )
    )"""


ASSEMBLE_TRAILS = """
    SELECT flight_id, count(*) AS points,
        list(alt ORDER BY seen_at DESC) AS trail_alt, list(hd ORDER BY seen_at DESC) AS trail_hd,
        list(lat ORDER BY seen_at DESC) AS trail_lat, list(lng ORDER BY seen_at DESC) AS trail_lng,
        list(spd ORDER BY seen_at DESC) AS trail_spd, list(epoch(seen_at)::BIGINT ORDER BY seen_at DESC) AS trail_ts
    FROM (SELECT * FROM position_reports
          QUALIFY row_number() OVER (PARTITION BY flight_id, seen_at ORDER BY report_id DESC) = 1)
    GROUP BY flight_id
"""

MERGE_FLIGHT_TRAILS = f"""
    WITH kept AS (
        SELECT * FROM {points("flight_records", HAS_COORDINATES)}
        QUALIFY row_number() OVER (PARTITION BY flight_id, ts ORDER BY captured_at DESC, record_id DESC, place) = 1
    ), merged AS (
        SELECT flight_id, list(ts ORDER BY ts DESC) AS times, list(lat ORDER BY ts DESC) AS lats,
            list(lng ORDER BY ts DESC) AS lngs, sum(km) AS total
        FROM {with_previous_point("kept")} GROUP BY flight_id
    )
    SELECT flight_id, records, coalesce(times, []) AS trail_ts, coalesce(lats, []) AS trail_lat,
        coalesce(lngs, []) AS trail_lng, coalesce(total, 0) AS route_distance
    FROM (SELECT flight_id, count(DISTINCT record_id) AS records FROM flight_records GROUP BY ALL)
    LEFT JOIN merged USING (flight_id)
"""

TRAIL_SEGMENTS = f"""
    SELECT flight_id, row_number() OVER w AS segment_no, from_ts, ts AS to_ts, km AS distance_km,
        km * 3600 / (ts - from_ts) AS speed_kmh, sum(km) OVER w AS cumulative_km
    FROM {with_previous_point(track(HAS_COORDINATES))} WHERE from_ts IS NOT NULL WINDOW w AS {_FLIGHT_TIME_WINDOW}
"""

RESAMPLE_TRAILS = f"""
    SELECT flight_id, ts, lat, lng, false AS interpolated FROM {track(HAS_COORDINATES)} WHERE ts % 300 = 0
    UNION ALL
    SELECT flight_id, tick, from_lat + (lat - from_lat) * progress,
        {_normalize_angle(f"from_lng + {_normalize_angle('lng - from_lng')} * progress")}, true
    FROM (
        SELECT *, (tick - from_ts) / (ts - from_ts) AS progress FROM (
            SELECT *, unnest(range(from_ts // 300 * 300, ts, 300)) AS tick
            FROM {with_previous_point(track(HAS_COORDINATES))} WHERE ts - from_ts <= 1800
        ) WHERE tick > from_ts
    )
"""

ROUTE_DISTANCE_WITHOUT_SPIKES = f"""
    WITH judged AS (
        SELECT flight_id, ts, lat, lng, km AS raw_step, coalesce(fast AND lead(fast) OVER {_FLIGHT_TIME_WINDOW}, false) AS spike
        FROM (SELECT *, km * 3600 / (ts - from_ts) > 1500 AS fast FROM {with_previous_point(track(HAS_COORDINATES))})
    ), whole AS (
        SELECT flight_id, count(*) AS n, count(*) FILTER (spike) AS bad, sum(raw_step) AS raw FROM judged GROUP BY ALL
    ), cleaned AS (
        SELECT flight_id, sum(km) AS clean FROM {with_previous_point("(SELECT * FROM judged WHERE NOT spike)")} GROUP BY ALL
    )
    SELECT flight_id, coalesce(n, 0) AS points, coalesce(bad, 0) AS spikes, coalesce(raw, 0) AS raw_km,
        coalesce(clean, 0) AS clean_km
    FROM {LATEST_FLIGHTS} LEFT JOIN whole USING (flight_id) LEFT JOIN cleaned USING (flight_id)
"""

FLIGHT_PHASE_DURATIONS = f"""
    WITH stepped AS (
        SELECT flight_id, alt, ts - lag(ts) OVER w AS seconds, lag(alt) OVER w AS from_alt
        FROM {track("alt IS NOT NULL")} WINDOW w AS {_FLIGHT_TIME_WINDOW}
    ), phased AS (
        SELECT *, CASE WHEN alt <= 0 AND from_alt <= 0 THEN 'ground' WHEN (alt - from_alt) / seconds > 5 THEN 'climb'
            WHEN (alt - from_alt) / seconds < -5 THEN 'descent' ELSE 'level' END AS phase
        FROM stepped
    )
    SELECT flight_id,
        coalesce(sum(seconds) FILTER (phase = 'ground'), 0)::BIGINT AS ground_seconds,
        coalesce(sum(seconds) FILTER (phase = 'climb'), 0)::BIGINT AS climb_seconds,
        coalesce(sum(seconds) FILTER (phase = 'level'), 0)::BIGINT AS level_seconds,
        coalesce(sum(seconds) FILTER (phase = 'descent'), 0)::BIGINT AS descent_seconds,
        max(alt) AS max_alt
    FROM phased GROUP BY flight_id HAVING count(*) > 1
"""

HOLDING_PATTERNS = f"""
    WITH stepped AS (
        SELECT flight_id, ts, lag(ts) OVER w AS from_ts, {_normalize_angle("hd - lag(hd) OVER w")} AS turn
        FROM {track("hd IS NOT NULL")} WINDOW w AS {_FLIGHT_TIME_WINDOW}
    ), sided AS (
        SELECT *, CASE WHEN ts - from_ts <= 120 THEN sign(turn) ELSE 0 END AS side FROM stepped
    ), runs AS (
        SELECT *, row_number() OVER {_FLIGHT_TIME_WINDOW} - row_number() OVER (PARTITION BY flight_id, side ORDER BY ts) AS run
        FROM sided
    )
    SELECT flight_id, min(from_ts) AS start_ts, max(ts) AS end_ts, sum(turn) AS turn_degrees,
        destination_airport_iata
    FROM runs JOIN {LATEST_FLIGHTS} USING (flight_id) WHERE side <> 0
    GROUP BY flight_id, side, run, destination_airport_iata HAVING abs(sum(turn)) >= 360
"""
