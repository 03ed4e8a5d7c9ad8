"""Maintain a table of each flight's latest state, upserted from the archive in daily batches."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import utc_day
from skytally.functions.trails import array_total
from skytally.plans.days import list_days, filter_by_days
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.merged_table import MergedTable
from skytally.sources.tables import read_table, temporary_table

log = logging.getLogger(__name__)

_STATE_COLUMNS = (
    "record_id",
    "captured_at",
    "airline_icao",
    "destination_airport_iata",
    "on_ground",
    "status_text",
)
_SCHEMA = """
    flight_id string, record_id bigint, captured_at timestamp_ntz, airline_icao string,
    destination_airport_iata string, on_ground string, status_text string, first_captured_at timestamp_ntz,
    records bigint, records_by_day map<date, bigint>
"""


def current_flights_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the flight state table stored at ``path``."""
    return MergedTable(
        spark, path, _SCHEMA, ["flight_id"], combine=_merge_daily_updates
    )


def build_daily_updates(records: DataFrame) -> DataFrame:
    """Aggregate records into one update row per ``stored_day`` and flight."""
    deduplicated = records.select(
        utc_day("stored_at").alias("stored_day"), "flight_id", *_STATE_COLUMNS
    ).distinct()
    daily = deduplicated.groupBy("stored_day", "flight_id").agg(
        _latest_state(),
        F.min("captured_at").alias("first_captured_at"),
        F.count("*").alias("records"),
    )
    return daily.select(
        "*", "state.*", F.create_map("stored_day", "records").alias("records_by_day")
    ).drop("state")


def _merge_daily_updates(rows: DataFrame) -> DataFrame:
    """Merge updates from multiple batches into one row per flight.

    The latest capture is kept regardless of arrival order. Records are counted per storage date, which is the
    same for all duplicates of a record, so the merge is idempotent and order-independent.
    """

    def merge_max_counts(acc: Column, counts: Column) -> Column:
        return F.map_zip_with(acc, counts, lambda _, a, b: F.greatest(a, b))

    by_day = F.aggregate(
        F.collect_list("records_by_day"),
        F.create_map().cast("map<date, bigint>"),
        merge_max_counts,
    )
    flights = rows.groupBy("flight_id").agg(
        _latest_state(),
        F.min("first_captured_at").alias("first_captured_at"),
        by_day.alias("records_by_day"),
    )
    return flights.select(
        "*",
        "state.*",
        array_total(F.map_values("records_by_day"), "bigint").alias("records"),
    )


def _latest_state() -> Column:
    return F.max_by(
        F.struct(*_STATE_COLUMNS), F.struct("captured_at", "record_id")
    ).alias("state")


def upsert_current_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert into ``current_flights``, one batch per storage date, oldest first.

    A restart resumes from the first unfinished day, and a day with new records is merged again. Pending days
    are aggregated in a single pass, so individual batches do not scan the archive. They do not read the target
    table either: updates are merged with existing rows on read or during compaction.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = current_flights_table(spark, join_path(output_dir, "current_flights"))
    records = read_table(spark, data_dir, "flight_records")
    merged_batches = set(table.batches())
    days = list_days(
        spark, data_dir, "stored_at", join_path(output_dir, "current_flights_files")
    )
    pending_days = [day for day in days if day.fingerprint not in merged_batches]
    if pending_days:
        daily_updates = build_daily_updates(
            filter_by_days(records, "stored_at", pending_days)
        )
        with temporary_table(
            daily_updates.hint("rebalance", "stored_day"), ["stored_day"]
        ) as staged_updates:
            for day in pending_days:
                table.merge(
                    day.fingerprint,
                    staged_updates.filter(F.col("stored_day") == day.date),
                )
                log.info("Merged the records stored on %s", day.date)
    return table.read().drop("records_by_day")
