"""DuckDB reference queries for the extraction jobs."""

import json

from skytally.plans.cleaning_sql import CLEAN_COLUMNS, DETAIL_TEXT

_TIME_FIELD_TYPES = {"departure": "VARCHAR", "arrival": "VARCHAR"}
_DETAILS_JSON_SCHEMA = {
    **dict.fromkeys(DETAIL_TEXT, "VARCHAR"),
    "time_details": {"scheduled": _TIME_FIELD_TYPES, "real": _TIME_FIELD_TYPES},
    "trail": [
        {**dict.fromkeys(["alt", "hd", "lat", "lng", "spd"], "DOUBLE"), "ts": "BIGINT"}
    ],
}

PARSED_RESPONSES = f"""(
    SELECT * EXCLUDE (object), object IS NOT NULL AS usable,
        unnest(json_transform(object, '{json.dumps(_DETAILS_JSON_SCHEMA)}'))
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
        FROM detail_responses
    )
)"""

ENRICHED_FLIGHTS = f"""(
    SELECT * FROM live_flights JOIN (
        SELECT * FROM {PARSED_RESPONSES} WHERE usable
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY fetched_at DESC, response_id DESC) = 1
    ) USING (flight_id)
)"""

EXTRACT_LIVE_FLIGHTS = (
    f"SELECT flight_id, captured_at, {CLEAN_COLUMNS} FROM {ENRICHED_FLIGHTS}"
)

PARSE_DETAIL_RESPONSES = f"""
    SELECT response_id, flight_id,
        CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN usable THEN 'usable' ELSE 'unusable' END AS outcome,
        {", ".join(_DETAILS_JSON_SCHEMA)}
    FROM {PARSED_RESPONSES}
"""

FAILED_ENRICHMENTS = f"""
    WITH listed AS (SELECT flight_id, count(*) AS listed_rows FROM live_flights GROUP BY ALL),
    calls AS (
        SELECT flight_id, http_status, count(*) OVER (PARTITION BY flight_id) AS calls FROM detail_responses
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    SELECT flight_id, listed_rows, coalesce(calls, 0) AS attempts, http_status AS last_http_status,
        CASE WHEN calls IS NULL THEN 'not_fetched' WHEN http_status = 402 THEN 'payment_required'
            ELSE 'bad_answer' END AS reason
    FROM listed LEFT JOIN calls c USING (flight_id)
    WHERE flight_id NOT IN (SELECT flight_id FROM {PARSED_RESPONSES} WHERE usable)
"""
