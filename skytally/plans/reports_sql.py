"""DuckDB reference queries for the standard reports.

Each query reads ``flights`` (cleaned records with ``route_distance``) and computes its result per ``part``.
"""

from skytally.plans.cleaning_sql import TEXT_COLUMNS
from skytally.plans.flights_sql import (
    DESTINATION_CONTINENT,
    MANUFACTURER,
    ORIGIN_CONTINENT,
    parse_decimal,
    with_route_distance,
)

_ROUTE_DESCRIPTION_COLUMNS = """
    airline_name, aircraft_model, origin_airport_name, origin_airport_timezone_name,
    destination_airport_name, destination_airport_timezone_name
"""

_BUSIEST_AIRLINE = """
    SELECT part, airline_icao, count(*) AS count FROM flights WHERE on_ground = '0' AND airline_icao <> 'N/A'
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY part ORDER BY count(*) DESC, airline_icao) = 1
"""
_CONTINENT_PAIRS = f"""
    SELECT part, {ORIGIN_CONTINENT} AS origin_airport_continent,
        {DESTINATION_CONTINENT} AS destination_airport_continent, airline_icao, count(*) AS count
    FROM flights WHERE on_ground = '0' AND airline_icao <> 'N/A' GROUP BY ALL
"""
_LONGEST_ROUTE = f"""
    SELECT part, {_ROUTE_DESCRIPTION_COLUMNS}, on_ground, ground_speed, route_distance FROM flights WHERE on_ground = '0'
    QUALIFY row_number() OVER (PARTITION BY part ORDER BY route_distance DESC, flight_id, record_id) = 1
"""
_MEAN_ROUTES = f"""
    SELECT part, {ORIGIN_CONTINENT} AS origin_airport_continent, avg(route_distance) AS avg_route_distance
    FROM flights WHERE on_ground = '0' GROUP BY ALL
"""
_MANUFACTURERS = f"SELECT part, {MANUFACTURER} AS aircraft_manufacturer, count(*) AS count FROM flights GROUP BY ALL"
_MODELS = "SELECT part, aircraft_model, count(*) AS count FROM flights GROUP BY ALL"
_TOP_MODELS = """
    SELECT part, origin_airport_country_code, aircraft_model, count(*) AS count,
        rank() OVER (PARTITION BY part, origin_airport_country_code ORDER BY count(*) DESC) AS rank
    FROM flights GROUP BY 1, 2, 3 QUALIFY rank <= 3
"""
_TOP_DESTINATIONS = f"""
    SELECT *, rank() OVER (PARTITION BY part, destination_airport_continent ORDER BY count DESC) AS rank
    FROM (SELECT part, {DESTINATION_CONTINENT} AS destination_airport_continent, destination_airport_name,
            count(*) AS count
          FROM flights GROUP BY ALL)
    QUALIFY rank = 1
"""
_AIRPORT_BALANCE = """
    SELECT *, outbound_flights - inbound_flights AS flights_inout_difference
    FROM (SELECT part, destination_airport_name AS airport_name, count(*) AS inbound_flights
          FROM flights GROUP BY ALL)
    JOIN (SELECT part, origin_airport_name AS airport_name, count(*) AS outbound_flights
          FROM flights GROUP BY ALL) USING (part, airport_name)
"""
_MEAN_SPEEDS = f"""
    SELECT part, {ORIGIN_CONTINENT} AS origin_airport_continent,
        avg({parse_decimal("ground_speed")}) AS avg_ground_speed
    FROM flights WHERE on_ground = '0' GROUP BY ALL
"""

# Maps each output folder to (query, label columns, measure column).
_REPORTS_BY_FOLDER = {
    "J1": (_BUSIEST_AIRLINE, "airline_icao", "count"),
    "J2": (
        _CONTINENT_PAIRS,
        "origin_airport_continent, destination_airport_continent, airline_icao",
        "count",
    ),
    "J3": (_LONGEST_ROUTE, _ROUTE_DESCRIPTION_COLUMNS, "route_distance"),
    "J4": (_MEAN_ROUTES, "origin_airport_continent", "avg_route_distance"),
    "J5.1": (_MANUFACTURERS, "aircraft_manufacturer", "count"),
    "J5.2": (_MODELS, "aircraft_model", "count"),
    "J6": (_TOP_MODELS, "origin_airport_country_code, aircraft_model", "count"),
    "J7.1": (
        _TOP_DESTINATIONS,
        "destination_airport_continent, destination_airport_name",
        "count",
    ),
    "J7.2": (_AIRPORT_BALANCE, "airport_name", "flights_inout_difference"),
    "J8": (_MEAN_SPEEDS, "origin_airport_continent", "avg_ground_speed"),
}


def _build_flights_cte(source: str = "flight_records", part: str = "0") -> str:
    return f"""
        WITH flights AS (
            SELECT {part} AS part, record_id, flight_id, {TEXT_COLUMNS}, route_distance
            FROM {with_route_distance(source)}
        )
    """


def _build_archive_query(report_sql: str) -> str:
    return f"{_build_flights_cte()} SELECT * EXCLUDE (part) FROM ({report_sql})"


def build_report_rows_query(source: str, part: str) -> str:
    """Build a union of all ten reports over raw ``source`` records, as ``part``, ``job``, ``label`` and ``value``."""
    queries = (
        f"SELECT part, '{folder}' AS job, concat_ws('|', {labels}) AS label, {measure}::DOUBLE AS value"
        f" FROM ({report_sql})"
        for folder, (report_sql, labels, measure) in _REPORTS_BY_FOLDER.items()
    )
    return f"({_build_flights_cte(source, part)} {' UNION ALL '.join(queries)})"


def build_route_rows_query(source: str) -> str:
    """Build a query returning every active row of ``source`` in the longest-route report's row format."""
    return f"""(
        {_build_flights_cte(source)}
        SELECT 'J3' AS job, concat_ws('|', {_ROUTE_DESCRIPTION_COLUMNS}) AS label, route_distance AS value
        FROM flights WHERE on_ground = '0'
    )"""


ACTIVE_ROUTE_DISTANCES = f"""
    {_build_flights_cte()}
    SELECT record_id, {_ROUTE_DESCRIPTION_COLUMNS}, on_ground, ground_speed, route_distance FROM flights WHERE on_ground = '0'
"""
BUSIEST_AIRLINE = _build_archive_query(_BUSIEST_AIRLINE)
AIRLINE_FLIGHTS_BY_CONTINENT_PAIR = _build_archive_query(_CONTINENT_PAIRS)
LONGEST_ACTIVE_ROUTE = _build_archive_query(_LONGEST_ROUTE)
AVG_ROUTE_BY_CONTINENT = _build_archive_query(_MEAN_ROUTES)
MANUFACTURER_FLIGHT_COUNTS = _build_archive_query(_MANUFACTURERS)
MODEL_FLIGHT_COUNTS = _build_archive_query(_MODELS)
TOP_MODELS_BY_ORIGIN_COUNTRY = _build_archive_query(_TOP_MODELS)
TOP_DESTINATION_BY_CONTINENT = _build_archive_query(_TOP_DESTINATIONS)
AIRPORT_INOUT_DIFFERENCE = _build_archive_query(_AIRPORT_BALANCE)
AVG_SPEED_BY_CONTINENT = _build_archive_query(_MEAN_SPEEDS)
