"""DuckDB reference queries for the data quality checks."""

from skytally.plans.cleaning_sql import DETAIL_TEXT, LIST_TEXT
from skytally.plans.flights_sql import parse_decimal, parse_integer

VALIDATE_FLIGHT_RECORDS = f"""
    WITH checked AS (
        SELECT DISTINCT record_id, flight_id,
            (trail IS NULL)::BIGINT + (time_details IS NULL)::BIGINT AS missing_section,
            (on_ground IS NULL OR on_ground NOT IN ('0', '1'))::BIGINT AS bad_on_ground,
            (ground_speed <> 'N/A' AND {parse_decimal("ground_speed")} IS NULL)::BIGINT AS bad_speed,
            len(list_filter(
                [time_details.scheduled.departure, time_details.scheduled.arrival,
                 time_details.real.departure, time_details.real.arrival],
                lambda t: t <> 'N/A' AND {parse_integer("t")} IS NULL)) AS bad_time,
            len(list_filter(trail, lambda p: p.lat IS NULL OR p.lng IS NULL)) AS incomplete_point,
            len(list_filter(trail, lambda p: abs(p.lat) > 90 OR abs(p.lng) > 180)) AS off_globe
        FROM flight_records
    )
    SELECT record_id, rule, flight_id, faults
    FROM checked UNPIVOT (
        faults FOR rule IN (missing_section, bad_on_ground, bad_speed, bad_time, incomplete_point, off_globe)
    )
    WHERE faults > 0
"""

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS v FROM flight_records"
    for name in ["flight_id", *LIST_TEXT, *DETAIL_TEXT]
)

MISSING_VALUE_PROFILE = f"""
    SELECT column_name, count(*) AS total_rows,
        count(*) FILTER (v IS NULL) AS null_rows,
        count(*) FILTER (v = 'N/A') AS na_rows,
        count(*) FILTER (v = 'None') AS none_rows,
        count(*) FILTER (regexp_full_match(v, ' *')) AS blank_rows,
        count(*) FILTER (NOT regexp_full_match(v, 'N/A|None| *')) AS other_rows,
        count(DISTINCT v) FILTER (NOT regexp_full_match(v, 'N/A|None| *')) AS distinct_values
    FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL
"""
