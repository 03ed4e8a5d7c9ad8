"""Snapshot jobs: end-to-end ETL from live flights to reports, and change detection against the archive."""

import logging
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import MISSING, ON_GROUND, is_active
from skytally.functions.trails import route_km
from skytally.operators.ranking import first_per_key
from skytally.plans.extraction import enrich_flights, parse_valid_details
from skytally.plans.flights import read_latest_flights
from skytally.plans.reports import (
    LONGEST_ROUTE,
    REPORTS,
    ROUTE_DESCRIPTION_COLUMNS,
    Report,
    get_active_routes,
    prepare_report_input,
)
from skytally.plans.threads import map_concurrently
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.tables import read_table, temporary_table

log = logging.getLogger(__name__)

# Reports previewed by descending measure; the others are sorted by label only.
_RANKED_REPORTS = ("J2", "J3", "J5.1", "J5.2", "J7.2")


def read_snapshot_flights(
    spark: SparkSession, data_dir: str, null_text: str = MISSING
) -> DataFrame:
    """Read live flights, enrich them with their details and prepare them as report input.

    Route distance is computed right after parsing the response body, so the trail can be dropped before the join.
    """
    details = parse_valid_details(read_table(spark, data_dir, "detail_responses"))
    route_details = details.withColumn("route_distance", route_km()).drop("trail")
    return prepare_report_input(
        enrich_flights(read_table(spark, data_dir, "live_flights"), route_details),
        null_text,
    )


def snapshot_etl_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_text: str = MISSING,
    preview_rows: int = 0,
) -> DataFrame:
    """Enrich and clean the live flights, then publish the ten reports, one CSV folder each.

    The flights are materialized once, so all reports see the same rows, and the reports run concurrently. Null or
    missing text fields are filled with ``null_text``. If ``preview_rows`` is set, the first rows of each report are
    also printed. A rerun overwrites all output. Returns the published rows, read back from the CSV files.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    log.info("Snapshot run started: reading %s, writing %s", data_dir, output_dir)

    def publish(flights: DataFrame, report: Report) -> DataFrame:
        published_df = report.publish(flights, output_dir)
        log.info(
            "Published %s to %s",
            report.answer.__name__,
            join_path(output_dir, report.folder),
        )
        return report.as_lines(published_df)

    with temporary_table(read_snapshot_flights(spark, data_dir, null_text)) as flights:
        report_dfs = map_concurrently(spark, partial(publish, flights), REPORTS)
        if preview_rows:
            _print_previews(flights, preview_rows)
    log.info("Snapshot run finished")
    return reduce(DataFrame.unionByName, report_dfs)


def preview_reports(
    spark: SparkSession, data_dir: str, rows: int = 20, null_text: str = MISSING
) -> DataFrame:
    """Print and return the first rows of each report on the live flights, without publishing anything.

    The longest-route preview also lists the next-longest routes. ``has_more`` flags truncated reports.
    """
    with temporary_table(read_snapshot_flights(spark, data_dir, null_text)) as flights:
        return _print_previews(flights, rows)


def _print_previews(flights: DataFrame, rows: int) -> DataFrame:
    def collect_preview(report: Report) -> pa.Table:
        if report is LONGEST_ROUTE:
            result = get_active_routes(flights).select(
                *ROUTE_DESCRIPTION_COLUMNS, report.measure
            )
        else:
            result = report.answer(flights)
        measure_order = (
            [F.desc(report.measure)] if report.folder in _RANKED_REPORTS else []
        )
        return result.orderBy(*measure_order, report.label()).limit(rows + 1).toArrow()

    spark, previews = flights.sparkSession, []
    for report, head in zip(REPORTS, map_concurrently(spark, collect_preview, REPORTS)):
        preview_df = spark.createDataFrame(
            head.append_column("row_no", pa.arange(1, len(head) + 1))[:rows]
        )
        print(report.folder)
        preview_df.drop("row_no").show(rows)
        previews.append(
            report.as_lines(preview_df, ["row_no"]).withColumn(
                "has_more", F.lit(len(head) > rows)
            )
        )
    return reduce(DataFrame.unionByName, previews).select(
        "job", "row_no", "label", "value", "has_more"
    )


def reconcile_null_spelling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the reports twice, with 'N/A' and 'None' as the null placeholder, and compare the results.

    'N/A' merges nulls with the source's own placeholder and is not counted as an airline, whereas 'None' is a distinct
    value. The runs write to ``null_as_na`` and ``null_as_none``; ``found_in`` indicates which of them contain each row.
    """

    def run_variant(name: str, null_text: str) -> DataFrame:
        result = snapshot_etl_run(
            spark,
            data_dir,
            resolve_output_folder(spark, output_dir, f"null_as_{name}"),
            null_text,
        )
        return result.withColumnRenamed("value", f"value_{name}").withColumn(
            f"in_{name}", F.lit(True)
        )

    in_na, in_none = F.col("in_na"), F.col("in_none")
    found_in = (
        F.when(in_na & in_none, "both").when(in_na, "na_only").otherwise("none_only")
    )
    joined_df = run_variant("na", MISSING).join(
        run_variant("none", "None"), ["job", "label"], "full"
    )
    return joined_df.select(
        "job", "label", "value_na", "value_none", found_in.alias("found_in")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live flights with their latest archived state to detect new, vanished, departed and landed flights.

    An archived flight missing from the live list is reported only if it was last seen in the air.
    """
    state = (
        F.when(is_active(), "air")
        .when(F.col("on_ground") == ON_GROUND, "ground")
        .otherwise("unknown")
    )
    archived_states = read_latest_flights(spark, data_dir, old_state=state).drop(
        "captured_at"
    )
    live_states = (
        read_table(spark, data_dir, "live_flights")
        .withColumn("on_ground", F.col("on_ground").cast("string"))
        .select("flight_id", "captured_at", state.alias("new_state"))
    )
    # Break timestamp ties alphabetically, which gives the precedence 'air', 'ground', 'unknown'.
    current_states = first_per_key(
        live_states, ["flight_id"], [F.desc("captured_at"), "new_state"]
    )

    old_state = F.col("old_state")
    new_state = F.col("new_state")
    change_kind = (
        F.when(old_state.isNull(), "new")
        .when(new_state.isNull(), "vanished")
        .when((old_state == "ground") & (new_state == "air"), "took_off")
        .when((old_state == "air") & (new_state == "ground"), "landed")
        .when((old_state == "unknown") | (new_state == "unknown"), "unclear")
        .otherwise("unchanged")
    )
    return (
        archived_states.join(current_states, "flight_id", "full")
        .filter(new_state.isNotNull() | (old_state == "air"))
        .select("flight_id", old_state, new_state, change_kind.alias("change_kind"))
    )
