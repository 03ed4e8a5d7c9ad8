"""DuckDB reference queries for the flight operations jobs."""

from skytally.plans.flights_sql import (
    LATEST_FLIGHTS,
    HAS_DISTINCT_AIRPORTS,
    parse_epoch_time,
    km,
)

FLIGHT_DIVERSIONS = f"""
    WITH captures AS (
        SELECT *, upper(trim(origin_airport_iata, ' ')) AS origin, upper(trim(destination_airport_iata)) AS destination
        FROM flight_records WHERE regexp_full_match(destination_airport_iata, ' *[A-Za-z0-9]{{3}} *')
    ), last_known AS (
        SELECT flight_id, destination AS diverted_iata, destination IS NOT DISTINCT FROM origin AS turned_back,
            first(destination) OVER (PARTITION BY flight_id ORDER BY captured_at, record_id) AS planned_iata,
            min(captured_at) OVER (PARTITION BY flight_id, destination) AS noticed_at
        FROM captures QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY captured_at DESC, record_id DESC) = 1
    )
    SELECT flight_id, planned_iata, diverted_iata, noticed_at, turned_back,
        {km("p.lat", "p.lng", "d.lat", "d.lng")} AS apart_km
    FROM last_known LEFT JOIN airports p ON p.airport_iata = planned_iata
        LEFT JOIN airports d ON d.airport_iata = diverted_iata
    WHERE planned_iata <> diverted_iata
"""

DELAY_PROPAGATION = f"""
    WITH timed AS (
        SELECT *, {parse_epoch_time("scheduled.departure")} AS due, {parse_epoch_time("real.departure")} AS departure,
            {parse_epoch_time("real.arrival")} AS arrival
        FROM {LATEST_FLIGHTS}
    ), chained AS (
        SELECT airline_icao, greatest(departure - due, 0) AS delay, lag(arrival) OVER w + 1800 - due AS overrun,
            least(greatest(overrun, 0), delay) AS inherited
        FROM timed WHERE registration <> 'N/A' AND departure IS NOT NULL
        WINDOW w AS (PARTITION BY registration ORDER BY departure, flight_id)
        QUALIFY nullif(origin_airport_iata, 'N/A') = lag(destination_airport_iata) OVER w AND overrun IS NOT NULL
    )
    SELECT airline_icao, count(*) AS flights, count(*) FILTER (delay > 900) AS late_departures,
        count(*) FILTER (delay > 900 AND delay - inherited <= 900) AS knock_on_departures,
        sum(delay)::BIGINT AS delay_seconds, sum(inherited)::BIGINT AS inherited_seconds,
        sum(inherited) / nullif(sum(delay), 0) AS inherited_share
    FROM chained WHERE airline_icao <> 'N/A' GROUP BY airline_icao
"""

AIRPORT_CONNECTIONS = f"""
    WITH legs AS (
        SELECT flight_id, origin_airport_iata AS origin, destination_airport_iata AS destination,
            {parse_epoch_time("scheduled.departure")} AS departure, {parse_epoch_time("scheduled.arrival")} AS arrival
        FROM {LATEST_FLIGHTS} WHERE {HAS_DISTINCT_AIRPORTS} AND arrival > departure
    ), changes AS (
        SELECT a.destination AS hub, a.flight_id
        FROM legs a JOIN legs b ON a.destination = b.origin AND b.departure - a.arrival BETWEEN 1800 AND 14400
    )
    SELECT airport_iata, (SELECT count(*) FROM legs WHERE destination = airport_iata) AS arrivals,
        (SELECT count(*) FROM legs WHERE origin = airport_iata) AS departures,
        (SELECT count(*) FROM changes WHERE hub = airport_iata) AS connections,
        (SELECT count(DISTINCT flight_id) FROM changes WHERE hub = airport_iata) AS connected_arrivals
    FROM (SELECT DISTINCT unnest([origin, destination]) AS airport_iata FROM legs)
"""

ROUTE_COMPETITION = f"""
    WITH counts AS (
        SELECT least(origin_airport_iata, destination_airport_iata) AS first_iata,
            greatest(origin_airport_iata, destination_airport_iata) AS second_iata, airline_icao, count(*) AS n
        FROM {LATEST_FLIGHTS} WHERE {HAS_DISTINCT_AIRPORTS} AND airline_icao <> 'N/A' GROUP BY ALL
    )
    SELECT first_iata, second_iata, sum(n)::BIGINT AS flights, count(*) AS airlines,
        first(airline_icao ORDER BY n DESC, airline_icao) AS leader_icao, max(share) AS leader_share,
        sum(share * share) AS concentration
    FROM (SELECT *, n / sum(n) OVER (PARTITION BY first_iata, second_iata) AS share FROM counts) GROUP BY ALL
"""
