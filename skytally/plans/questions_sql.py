"""DuckDB reference queries for the traffic metrics over deduplicated flights."""

from skytally.plans.flights_sql import (
    DESTINATION_CONTINENT,
    LATEST_FLIGHTS,
    LATEST_ROUTES,
    MANUFACTURER,
    ORIGIN_CONTINENT,
    parse_decimal,
)

_SPEED = parse_decimal("ground_speed")

TOP_REGIONAL_AIRLINE_BY_CONTINENT = f"""
    SELECT * FROM (
        SELECT {ORIGIN_CONTINENT} AS continent, airline_icao, count(*) AS count FROM {LATEST_FLIGHTS}
        WHERE on_ground = '0' AND airline_icao <> 'N/A' AND origin_airport_timezone_name <> 'N/A'
            AND destination_airport_timezone_name <> 'N/A' AND {ORIGIN_CONTINENT} = {DESTINATION_CONTINENT}
        GROUP BY ALL
    ) QUALIFY count = max(count) OVER (PARTITION BY continent)
"""

AVG_ROUTE_BY_KNOWN_CONTINENT = f"""
    SELECT {ORIGIN_CONTINENT} AS origin_airport_continent, count(*) AS flights,
        avg(route_distance) AS avg_route_distance
    FROM {LATEST_ROUTES} WHERE on_ground = '0' AND origin_airport_timezone_name <> 'N/A' GROUP BY ALL
"""

TOP_ACTIVE_MANUFACTURER = f"""
    SELECT {MANUFACTURER} AS aircraft_manufacturer, count(*) AS count
    FROM {LATEST_FLIGHTS} WHERE on_ground = '0' AND aircraft_model <> 'N/A' GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1
"""

TOP_MODEL_BY_CONTINENT = f"""
    SELECT * FROM (
        SELECT {ORIGIN_CONTINENT} AS origin_airport_continent, aircraft_model, count(*) AS count
        FROM {LATEST_FLIGHTS} WHERE aircraft_model <> 'N/A' AND origin_airport_timezone_name <> 'N/A' GROUP BY ALL
    ) QUALIFY count = max(count) OVER (PARTITION BY origin_airport_continent)
"""

TOP_MODELS_BY_AIRLINE_COUNTRY = f"""
    SELECT country_code AS airline_country_code, aircraft_model, count(*) AS count,
        rank() OVER (PARTITION BY country_code ORDER BY count(*) DESC) AS rank
    FROM {LATEST_FLIGHTS} JOIN airlines USING (airline_icao)
    WHERE on_ground = '0' AND aircraft_model <> 'N/A' AND airline_icao <> 'N/A' AND country_code <> 'N/A'
    GROUP BY 1, 2 QUALIFY rank <= 3
"""

TOP_DESTINATION_BY_KNOWN_CONTINENT = f"""
    SELECT * FROM (
        SELECT {DESTINATION_CONTINENT} AS destination_airport_continent, destination_airport_name, count(*) AS count
        FROM {LATEST_FLIGHTS} WHERE destination_airport_name <> 'N/A' AND destination_airport_timezone_name <> 'N/A'
        GROUP BY ALL
    ) QUALIFY count = max(count) OVER (PARTITION BY destination_airport_continent)
"""

AIRPORT_TRAFFIC_BALANCE = f"""
    SELECT airport_name, coalesce(arriving, 0) AS inbound_flights, coalesce(leaving, 0) AS outbound_flights,
        outbound_flights - inbound_flights AS flights_inout_difference
    FROM (SELECT destination_airport_name AS airport_name, count(*) AS arriving FROM {LATEST_FLIGHTS} GROUP BY ALL)
    FULL JOIN (SELECT origin_airport_name AS airport_name, count(*) AS leaving FROM {LATEST_FLIGHTS} GROUP BY ALL)
        USING (airport_name)
    WHERE airport_name <> 'N/A'
"""

GREATEST_INOUT_GAP = f"""
    SELECT * FROM ({AIRPORT_TRAFFIC_BALANCE}) ORDER BY abs(flights_inout_difference) DESC, airport_name LIMIT 1
"""

AVG_SPEED_BY_KNOWN_CONTINENT = f"""
    SELECT {ORIGIN_CONTINENT} AS origin_airport_continent, count(*) AS flights,
        count({_SPEED}) AS measured_flights, avg({_SPEED}) AS avg_ground_speed
    FROM {LATEST_FLIGHTS} WHERE on_ground = '0' AND origin_airport_timezone_name <> 'N/A' GROUP BY ALL
"""

CONTINENT_SCORECARD = f"""
    WITH placed AS (
        SELECT *, {ORIGIN_CONTINENT} AS continent, on_ground = '0' AS active
        FROM {LATEST_ROUTES} WHERE origin_airport_timezone_name <> 'N/A'
    ), leaders AS (
        SELECT continent, airline_icao AS top_airline FROM placed WHERE active AND airline_icao <> 'N/A'
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY continent ORDER BY count(*) DESC, airline_icao) = 1
    )
    SELECT continent, count(*) AS flights, count(*) FILTER (active) AS active_flights,
        count(*) FILTER (active AND destination_airport_timezone_name <> 'N/A'
            AND {DESTINATION_CONTINENT} = continent) AS regional_flights,
        count(DISTINCT airline_icao) FILTER (active AND airline_icao <> 'N/A') AS airlines, top_airline,
        avg(route_distance) FILTER (active) AS avg_route_distance,
        avg({_SPEED}) FILTER (active) AS avg_ground_speed
    FROM placed LEFT JOIN leaders USING (continent) GROUP BY continent, top_airline
"""
