"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected output as a DuckDB query over views named after the input tables.
The queries favour readability over performance, and the tests compare every job against its reference query.
"""


def km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Build SQL for the great-circle distance in km, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    return f"CASE WHEN {haversine} IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, greatest(0, {haversine})))) END"


def continent(timezone_name: str) -> str:
    """Build SQL that extracts the part of a timezone name before the first slash."""
    return f"split_part({timezone_name}, '/', 1)"


def parse_integer(expr: str) -> str:
    """Build SQL that parses a signed 64-bit integer, returning null on invalid input or overflow."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS BIGINT) END"


def parse_decimal(expr: str) -> str:
    """Build SQL that parses a decimal number, returning null if it is invalid or not finite."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_epoch_time(field_path: str) -> str:
    """Build SQL that parses a ``time_details`` field as ten-digit epoch seconds, returning null if invalid."""
    expr = f"time_details.{field_path}"
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{10}} *') THEN try_cast({expr} AS BIGINT) END"


def points(source: str, condition: str) -> str:
    """Build SQL with one row per timestamped trail point matching ``condition``; ``place`` is its array index."""
    return f"""(
        SELECT * FROM (
            SELECT flight_id, captured_at, record_id, generate_subscripts(trail, 1) AS place,
                unnest(trail, max_depth := 2)
            FROM {source}
        ) WHERE ts IS NOT NULL AND {condition}
    )"""


def track(condition: str) -> str:
    """Build SQL for the points in each flight's latest trail that match ``condition``, deduplicated by timestamp."""
    return f"""(
        SELECT * FROM {points(LATEST_FLIGHTS, condition)}
        QUALIFY row_number() OVER (PARTITION BY flight_id, ts ORDER BY place) = 1
    )"""


def with_route_distance(source: str) -> str:
    """Build SQL that adds ``route_distance``, the trail length in km, to the raw records in ``source``."""
    segment_km = km(
        "located[i].lat", "located[i].lng", "located[i + 1].lat", "located[i + 1].lng"
    )
    return f"""(
        SELECT *, coalesce(list_sum(list_transform(range(1, len(located)), lambda i: {segment_km})), 0) AS route_distance
        FROM (SELECT *, list_filter(trail, lambda p: p.lat IS NOT NULL AND p.lng IS NOT NULL) AS located
              FROM {source})
    )"""


HAS_COORDINATES = "lat IS NOT NULL AND lng IS NOT NULL"
HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
HAS_DISTINCT_AIRPORTS = """
    origin_airport_iata <> 'N/A' AND destination_airport_iata <> 'N/A'
    AND origin_airport_iata <> destination_airport_iata
"""
ORIGIN_CONTINENT = continent("origin_airport_timezone_name")
DESTINATION_CONTINENT = continent("destination_airport_timezone_name")
MANUFACTURER = "split_part(aircraft_model, ' ', 1)"

LATEST_FLIGHTS = """(
    SELECT * FROM flight_records
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY captured_at DESC, record_id DESC) = 1
)"""
LATEST_ROUTES = with_route_distance(LATEST_FLIGHTS)
