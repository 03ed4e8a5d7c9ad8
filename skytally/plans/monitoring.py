"""Ingestion health metrics: API failures, feed latency, coverage gaps and missed flights."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.geo import great_circle_km, is_valid_coordinate
from skytally.functions.text import is_present
from skytally.functions.times import (
    HOUR,
    MINUTE,
    floor_to,
    from_epoch,
    period_start,
    seconds_between,
    to_epoch,
)
from skytally.operators.ranking import first_per_key, latest_numeric_per_key
from skytally.operators.sequences import with_previous
from skytally.plans.extraction import DETAIL_FIELDS, with_parsed_details
from skytally.plans.flights import DESTINATION, ORIGIN, latest_capture_order
from skytally.sources.tables import read_table

_CALL_OUTCOMES = (
    "usable",
    "timeouts",
    "payment_required",
    "throttled",
    "server_errors",
    "bad_bodies",
)


def detail_call_health(
    spark: SparkSession, data_dir: str, period_seconds: int = MINUTE
) -> DataFrame:
    """Count detail API calls by period (one minute by default) and outcome to show when and why the API fails.

    A call is usable if its body is a single JSON object. Every other call is assigned one outcome by HTTP status.
    """
    status = F.col("http_status")
    outcome = (
        F.when(F.isnotnull("details"), "usable")
        .when(status.isNull(), "timeouts")
        .when(status == HTTPStatus.PAYMENT_REQUIRED.value, "payment_required")
        .when(status == HTTPStatus.TOO_MANY_REQUESTS.value, "throttled")
        .when(status >= HTTPStatus.INTERNAL_SERVER_ERROR.value, "server_errors")
        .otherwise("bad_bodies")
    )
    outcome_counts = (
        F.count_if(F.col("outcome") == name).alias(name) for name in _CALL_OUTCOMES
    )
    return (
        with_parsed_details(
            read_table(spark, data_dir, "detail_responses"), *DETAIL_FIELDS
        )
        .withColumn("outcome", outcome)
        .groupBy(period_start("fetched_at", period_seconds).alias("period_start"))
        .agg(F.count("*").alias("calls"), *outcome_counts)
        .withColumn("usable_share", F.col("usable") / F.col("calls"))
    )


def feed_delay_profile(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute hourly position feed latency and count the reports that a lateness threshold would drop.

    Delays are whole seconds, so exact percentiles can be computed from a histogram of reports by delay.
    """
    reports = read_table(spark, data_dir, "position_reports").select(
        "report_id", "seen_at", "received_at"
    )
    delay = seconds_between("seen_at", "received_at")
    late_count = F.when(F.col("delay") > late_after_seconds, F.col("count")).otherwise(
        0
    )
    percentiles = F.percentile("delay", [0.5, 0.99], F.col("count"))
    return (
        reports.distinct()
        .groupBy(
            period_start("seen_at", HOUR).alias("hour_start"), delay.alias("delay")
        )
        .count()
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("reports"),
            F.sum(late_count).alias("late_reports"),
            percentiles[0].alias("median_delay"),
            percentiles[1].alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, max_silence_seconds: int = 20 * MINUTE
) -> DataFrame:
    """Find the location and duration of in-flight reporting gaps, which indicate missing receiver coverage.

    A gap is an interval longer than ``max_silence_seconds`` between consecutive positions of a flight, both airborne.
    Invalid coordinates are ignored, and reports are deduplicated per flight and second by highest ``report_id``.
    """
    reports = read_table(spark, data_dir, "position_reports").filter(
        is_valid_coordinate("lat", "lng")
    )
    positions = latest_numeric_per_key(
        reports.select(
            "flight_id",
            to_epoch("seen_at").alias("ts"),
            "report_id",
            "lat",
            "lng",
            "on_ground",
        ),
        keys=["flight_id", "ts"],
        serial="report_id",
    )
    gap_seconds = F.col("ts") - F.col("previous.ts")
    gaps = with_previous(
        positions.withColumn("hour", floor_to("ts", HOUR)),
        keys=["flight_id"],
        order=["ts"],
        block="hour",
        columns=["ts", "lat", "lng", "on_ground"],
        keep=(gap_seconds > max_silence_seconds)
        & (F.col("on_ground") == 0)
        & (F.col("previous.on_ground") == 0),
    )
    return gaps.select(
        "flight_id",
        from_epoch("previous.ts").alias("lost_at"),
        F.col("previous.lat").alias("lost_lat"),
        F.col("previous.lng").alias("lost_lng"),
        gap_seconds.alias("gap_seconds"),
        great_circle_km("previous.lat", "previous.lng", "lat", "lng").alias("gap_km"),
    )


def missed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that appear in an aircraft's history but were never captured, so are missing from all reports.

    Each flight's attributes come from the latest record that references it, identified by ``named_by``.
    """
    records = read_table(spark, data_dir, "flight_records")
    history = F.posexplode("aircraft_history").alias("place", "earlier")
    references = records.select(
        "captured_at", "record_id", "registration", history
    ).select(
        "earlier.flight_id",
        "registration",
        F.col("earlier.route.origin").alias(ORIGIN),
        F.col("earlier.route.destination").alias(DESTINATION),
        "earlier.departure",
        "record_id",
        "captured_at",
        "place",
    )
    latest = first_per_key(
        references.filter(is_present("flight_id")),
        ["flight_id"],
        [*latest_capture_order(), "place"],
    )
    unmatched = latest.join(
        records.select("flight_id").distinct(), "flight_id", "left_anti"
    )
    return unmatched.drop("captured_at", "place").withColumnRenamed(
        "record_id", "named_by"
    )
