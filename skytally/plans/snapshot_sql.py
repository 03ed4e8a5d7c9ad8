"""DuckDB reference queries for the snapshot jobs."""

from skytally.plans.cleaning_sql import DETAIL_TEXT, LIST_TEXT
from skytally.plans.extraction_sql import ENRICHED_FLIGHTS
from skytally.plans.flights_sql import LATEST_FLIGHTS
from skytally.plans.reports_sql import build_report_rows_query, build_route_rows_query

_SNAPSHOT = f"(SELECT *, 0 AS record_id FROM {ENRICHED_FLIGHTS})"
_NULL_AS_NONE = ", ".join(
    f"coalesce({name}::VARCHAR, 'None') AS {name}" for name in LIST_TEXT + DETAIL_TEXT
)

SNAPSHOT_ETL_RUN = (
    f"SELECT job, label, value FROM {build_report_rows_query(_SNAPSHOT, part='0')}"
)

PREVIEW_REPORTS = f"""
    SELECT job,
        row_number() OVER (
            PARTITION BY job ORDER BY CASE WHEN job IN ('J2', 'J3', 'J5.1', 'J5.2', 'J7.2') THEN value END DESC, label
        ) AS row_no,
        label, value, count(*) OVER (PARTITION BY job) > 20 AS has_more
    FROM ({SNAPSHOT_ETL_RUN} WHERE job <> 'J3' UNION ALL FROM {build_route_rows_query(_SNAPSHOT)})
    QUALIFY row_no <= 20
"""

RECONCILE_NULL_SPELLING = f"""
    SELECT job, label, a.value AS value_na, b.value AS value_none,
        CASE WHEN b.part IS NULL THEN 'na_only' WHEN a.part IS NULL THEN 'none_only' ELSE 'both' END AS found_in
    FROM {build_report_rows_query(_SNAPSHOT, part="0")} a
        FULL JOIN {build_report_rows_query(f"(SELECT * REPLACE ({_NULL_AS_NONE}) FROM {_SNAPSHOT})", part="0")} b
        USING (job, label)
"""

SNAPSHOT_CHANGES = f"""
    WITH archived AS (
        SELECT flight_id, CASE on_ground WHEN '0' THEN 'air' WHEN '1' THEN 'ground' ELSE 'unknown' END AS old_state
        FROM {LATEST_FLIGHTS}
    ), listed AS (
        SELECT flight_id, CASE WHEN bool_or(on_ground = 0) THEN 'air' WHEN bool_or(on_ground = 1) THEN 'ground'
            ELSE 'unknown' END AS new_state
        FROM (SELECT * FROM live_flights QUALIFY captured_at = max(captured_at) OVER (PARTITION BY flight_id))
        GROUP BY flight_id
    )
    SELECT flight_id, old_state, new_state,
        CASE WHEN old_state IS NULL THEN 'new' WHEN new_state IS NULL THEN 'vanished'
            WHEN old_state = 'ground' AND new_state = 'air' THEN 'took_off'
            WHEN old_state = 'air' AND new_state = 'ground' THEN 'landed'
            WHEN 'unknown' IN (old_state, new_state) THEN 'unclear' ELSE 'unchanged' END AS change_kind
    FROM archived FULL JOIN listed USING (flight_id)
    WHERE new_state IS NOT NULL OR old_state = 'air'
"""
