"""Incremental backfill of the ten reports for each day in the archive, including late-arriving records."""

import logging
import posixpath
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.times import utc_day
from skytally.plans.days import DayManifest, list_days, filter_by_days
from skytally.plans.flights import active_route_km
from skytally.plans.reports import REPORTS, prepare_report_input
from skytally.plans.threads import map_concurrently
from skytally.sources.folders import join_path, find_paths, resolve_output_folder, touch
from skytally.sources.tables import read_parts, read_table, temporary_table, write_table

log = logging.getLogger(__name__)

_LINES = "report_day date, job string, label string, value double"


def backfill_daily_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_per_pass: int = 31,
) -> DataFrame:
    """Write the ten reports for each capture date to ``daily_reports``, partitioned by day and job.

    Each completed day gets a marker with a fingerprint of its records. A run processes only the days without
    a matching marker: those that never completed or have since received new records. Days are processed in
    batches of up to ``days_per_pass``, so an interruption loses at most one batch. The days in each input
    file are cached in ``daily_reports_files``, so a run with no new files reads no input records.
    """
    root = resolve_output_folder(spark, output_dir, "daily_reports")
    records = read_table(spark, data_dir, "flight_records")
    days = list_days(spark, data_dir, "captured_at", f"{root}_files")
    partition_paths = {day: join_path(root, f"report_day={day.date}") for day in days}
    markers = {
        posixpath.basename(marker)
        for marker in find_paths(spark, root, "report_day=*/_complete_*")
    }
    pending_days = [
        day for day in days if f"_complete_{day.fingerprint}" not in markers
    ]
    log.info("%d of %d days need their reports", len(pending_days), len(days))

    def write_partition(report_rows: DataFrame, day: DayManifest) -> None:
        write_table(
            report_rows.filter(F.col("report_day") == day.date).drop("report_day"),
            partition_paths[day],
            ["job"],
        )
        touch(spark, join_path(partition_paths[day], f"_complete_{day.fingerprint}"))
        log.info("Stored the reports of %s", day.date)

    for batch_days in batched(pending_days, days_per_pass):
        batch_records = filter_by_days(records, "captured_at", batch_days)
        report_input = prepare_report_input(
            batch_records.withColumn("route_distance", active_route_km()).drop("trail")
        )
        with temporary_table(report_input) as flights, temporary_table(
            build_daily_report_rows(flights)
        ) as report_rows:
            map_concurrently(spark, partial(write_partition, report_rows), batch_days)
    return read_parts(
        spark, root, list(partition_paths.values()), StructType.fromDDL(_LINES)
    )


def build_daily_report_rows(flights: DataFrame) -> DataFrame:
    """Return the rows of all ten reports for each capture date in the cleaned flights."""
    dated_flights = flights.withColumn("report_day", utc_day("captured_at"))
    group_keys = ["report_day"]
    return reduce(
        DataFrame.unionByName,
        (
            report.as_lines(report.answer(dated_flights, group_keys), group_keys)
            for report in REPORTS
        ),
    )
