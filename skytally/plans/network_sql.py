"""DuckDB reference queries for the network jobs that have a unique correct result."""

from skytally.plans.flights_sql import (
    LATEST_FLIGHTS,
    HAS_DISTINCT_AIRPORTS,
    parse_epoch_time,
    km,
)

_EDGE_COLUMNS = "origin_airport_iata AS src, destination_airport_iata AS dst"
_HUB_CTE = "hub AS (SELECT src AS hub_iata FROM legs GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)"

AIRPORT_HUB_RANK = f"""
    WITH RECURSIVE legs AS (SELECT {_EDGE_COLUMNS} FROM {LATEST_FLIGHTS} WHERE {HAS_DISTINCT_AIRPORTS}),
    routes AS (SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share FROM legs GROUP BY 1, 2),
    nodes AS (SELECT src AS node FROM legs UNION SELECT dst FROM legs),
    walks(flown, node, chance) AS (
        SELECT 0, node, 1::DOUBLE FROM nodes
        UNION ALL
        SELECT flown + 1, dst, sum(chance * share * 0.85) FROM walks JOIN routes ON src = node
        WHERE flown < 200 GROUP BY flown, dst
    )
    SELECT node AS airport_iata, visits / sum(visits) OVER () AS score,
        (SELECT count(*) FROM legs WHERE dst = node) AS inbound_flights,
        (SELECT count(*) FROM legs WHERE src = node) AS outbound_flights
    FROM (SELECT node, sum(chance) AS visits FROM walks GROUP BY node)
"""

AIRLINE_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE legs AS (SELECT airline_icao, {_EDGE_COLUMNS} FROM {LATEST_FLIGHTS} WHERE airline_icao <> 'N/A' AND {HAS_DISTINCT_AIRPORTS}),
    links AS (SELECT * FROM legs UNION SELECT airline_icao, dst, src FROM legs),
    reach(airline_icao, airport_iata, other) AS (
        SELECT airline_icao, src, src FROM links
        UNION
        SELECT r.airline_icao, airport_iata, dst
        FROM reach r JOIN links l ON l.airline_icao = r.airline_icao AND src = other
    )
    SELECT airline_icao, airport_iata, min(other) AS component, count(*) AS component_airports
    FROM reach GROUP BY ALL
"""

SHORTEST_ROUTES_FROM_HUB = f"""
    WITH RECURSIVE legs AS (
        SELECT * FROM (
            SELECT {_EDGE_COLUMNS}, {km("o.lat", "o.lng", "d.lat", "d.lng")} AS km FROM {LATEST_FLIGHTS}
            JOIN airports o ON o.airport_iata = origin_airport_iata
            JOIN airports d ON d.airport_iata = destination_airport_iata
        ) WHERE src <> dst AND km IS NOT NULL
    ), {_HUB_CTE},
    routes AS (SELECT DISTINCT * FROM legs),
    walks(flown, node, total) AS (
        SELECT 0::BIGINT, hub_iata, 0::DOUBLE FROM hub
        UNION ALL
        SELECT flown + 1, dst, min(total + km) FROM walks JOIN routes ON src = node
        WHERE flown < (SELECT count(DISTINCT src) FROM routes) GROUP BY flown, dst
    )
    SELECT node AS airport_iata, (SELECT hub_iata FROM hub) AS hub_iata, min(flown) AS fewest_legs,
        min(total) AS shortest_km
    FROM walks GROUP BY node
"""

EARLIEST_ARRIVAL_FROM_HUB = f"""
    WITH RECURSIVE legs AS (
        SELECT * FROM (
            SELECT {_EDGE_COLUMNS}, {parse_epoch_time("scheduled.departure")} AS departure,
                {parse_epoch_time("scheduled.arrival")} AS arrival
            FROM {LATEST_FLIGHTS} WHERE {HAS_DISTINCT_AIRPORTS}
        ) WHERE arrival > departure
    ), {_HUB_CTE},
    journeys(node, reached) AS (
        SELECT dst, arrival FROM legs JOIN hub ON src = hub_iata
        UNION
        SELECT dst, arrival FROM journeys JOIN legs ON src = node AND departure >= reached + 1800
    )
    SELECT node AS airport_iata, hub_iata, min(reached) AS earliest_arrival
    FROM journeys JOIN hub ON node <> hub_iata GROUP BY ALL
"""
