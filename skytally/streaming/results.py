"""Result tables maintained by the streaming jobs. Other jobs can read them even while a stream is running.

Their directories store per-batch changes, so a plain Parquet read would also return superseded and deleted rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import utc_day
from skytally.sources.folders import join_path
from skytally.sources.merged_table import MergedTable


class _TableSpec(NamedTuple):
    schema: str
    key: list[str]
    dated_by: str | None = None
    compact_every: int = 8


RESULT_TABLES = {
    "active_flights/leaderboard": _TableSpec(
        "airline_icao string, count bigint, rank bigint",
        ["airline_icao"],
        compact_every=1,
    ),
    "route_distance/flights": _TableSpec(
        "flight_id string, points bigint, last_seen_at timestamp_ntz, route_distance double",
        ["flight_id"],
        "last_seen_at",
    ),
    "movements/events": _TableSpec(
        "flight_id string, seen_at timestamp_ntz, movement string, airport_iata string",
        ["flight_id", "seen_at"],
        "seen_at",
    ),
    "tracking/sessions": _TableSpec(
        "registration string, session_start timestamp_ntz, session_end timestamp_ntz, reports bigint,"
        " airborne_reports bigint, flights bigint",
        ["registration", "session_start"],
        "session_end",
    ),
    "speeds/windows": _TableSpec(
        "window_start timestamp_ntz, continent string, reports bigint, avg_ground_speed double, speed_sum double",
        ["window_start", "continent"],
    ),
    "destinations/leaders": _TableSpec(
        "hour_start timestamp_ntz, continent string, airport_iata string, flights bigint",
        ["hour_start", "continent", "airport_iata"],
    ),
}


def read_result(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``RESULT_TABLES`` from a stream's ``output_dir``, as of the last completed batch."""
    return get_result_table(spark, output_dir, table_name).read()


def get_result_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> MergedTable:
    """Return one of the ``RESULT_TABLES`` as a ``MergedTable`` for its stream to write to."""
    schema, key, dated_by, compact_every = RESULT_TABLES[table_name]
    return MergedTable(
        spark,
        join_path(output_dir, table_name),
        schema,
        key,
        compact_every,
        dated_by and utc_day(dated_by),
    )
