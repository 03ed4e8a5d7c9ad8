"""Batch jobs on the position report feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.geo import great_circle_km, is_valid_coordinate
from skytally.functions.text import null_if_missing
from skytally.functions.times import HOUR, ceil_to, from_epoch, to_epoch
from skytally.operators.joins import join_as_of
from skytally.operators.proximity import Axis, join_neighbours, spatial_axes
from skytally.operators.ranking import first_per_key, most_frequent
from skytally.sources.tables import read_table


def hourly_active_flights(
    spark: SparkSession, data_dir: str, listed_for_seconds: int = 900
) -> DataFrame:
    """Build hourly snapshots of the live flight list: listed and active flight counts, and the busiest airline.

    A flight is listed if it reported within ``listed_for_seconds`` before the hour. Its state comes from the
    latest such report.
    """
    seen_epoch = to_epoch("seen_at")
    recent_reports = (
        read_table(spark, data_dir, "position_reports")
        .withColumn("hour", ceil_to(seen_epoch, HOUR))
        .filter(F.col("hour") - seen_epoch < listed_for_seconds)
    )
    latest_reports = first_per_key(
        recent_reports, ["flight_id", "hour"], [F.desc("seen_at"), F.desc("report_id")]
    )
    is_airborne = F.col("on_ground") == 0
    per_airline = latest_reports.groupBy(
        "hour", F.when(is_airborne, null_if_missing("airline_icao")).alias("airline")
    ).agg(F.count("*").alias("listed"), F.count_if(is_airborne).alias("active"))
    return per_airline.groupBy(from_epoch("hour").alias("snapshot_at")).agg(
        F.sum("listed").alias("listed_flights"),
        F.sum("active").alias("active_flights"),
        most_frequent("airline", "active").alias("top_airline"),
        F.max(F.when(F.isnotnull("airline"), F.col("active")).otherwise(0)).alias(
            "top_airline_flights"
        ),
    )


def reports_with_known_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each position report with the latest flight details as of the report time, and their age."""
    detail_columns = ["record_id", "aircraft_model", "destination_airport_name"]
    reports = read_table(spark, data_dir, "position_reports").select(
        "report_id", "flight_id", "seen_at"
    )
    records = read_table(spark, data_dir, "flight_records").select(
        "flight_id", to_epoch("captured_at").alias("captured"), *detail_columns
    )
    enriched_reports = join_as_of(
        events=reports.distinct().withColumn("seen", to_epoch("seen_at")),
        versions=first_per_key(
            records, ["flight_id", "captured"], [F.desc("record_id")]
        ),
        key="flight_id",
        at="seen",
        since="captured",
    )
    return enriched_reports.select(
        *reports.columns,
        *detail_columns,
        (F.col("seen") - F.col("captured")).alias("age_seconds"),
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne reports into a global one-degree grid, with mean altitude and speed per cell."""
    reports = read_table(spark, data_dir, "position_reports")
    binned_reports = reports.filter(
        (F.col("on_ground") == 0) & is_valid_coordinate("lat", "lng")
    ).select(
        "report_id",
        "flight_id",
        F.least(F.floor("lat"), F.lit(89)).cast("int").alias("cell_lat"),
        F.when(F.col("lng") == 180, -180)
        .otherwise(F.floor("lng"))
        .cast("int")
        .alias("cell_lng"),
        "alt",
        "spd",
    )
    return (
        binned_reports.distinct()
        .groupBy("cell_lat", "cell_lng")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("flight_id").alias("flights"),
            F.avg("alt").alias("avg_alt"),
            F.avg("spd").alias("avg_spd"),
        )
    )


def close_encounters(
    spark: SparkSession,
    data_dir: str,
    within_km: float = 5.0,
    within_seconds: int = 15,
    within_feet: float = 1000.0,
    above_feet: float = 10000.0,
) -> DataFrame:
    """Find airborne flights that came close to another flight, a sign of congested airspace or duplicate tracking.

    Reports are binned into a grid by position, altitude and time, and compared only with those in nearby cells.
    Each pair is matched from its earlier report and then counted for both flights.
    """
    reports = read_table(spark, data_dir, "position_reports")
    airborne_reports = reports.filter(
        (F.col("on_ground") == 0)
        & (F.col("alt") >= above_feet)
        & is_valid_coordinate("lat", "lng")
    )
    points = airborne_reports.select(
        "flight_id", to_epoch("seen_at").alias("ts"), "lat", "lng", "alt"
    ).distinct()
    axes = [
        *spatial_axes("lat", "lng", within_km, cell_km=8 * within_km),
        Axis(F.col("alt"), width=8 * within_feet, back=within_feet, ahead=within_feet),
        Axis(
            F.col("ts"), width=4 * max(within_seconds, 1), back=0, ahead=within_seconds
        ),
    ]
    distance = great_circle_km("own.lat", "own.lng", "other.lat", "other.lng")
    join_condition = (
        (F.col("other.ts") - F.col("own.ts")).between(0, within_seconds)
        & (F.abs(F.col("other.alt") - F.col("own.alt")) < within_feet)
        & (F.col("other.flight_id") != F.col("own.flight_id"))
        & (distance <= within_km)
    )

    def build_encounter(side: str, other_side: str) -> Column:
        return F.struct(
            f"{side}.flight_id",
            f"{side}.ts",
            F.col(f"{other_side}.flight_id").alias("partner"),
        )

    both_sides = F.inline(
        F.array(build_encounter("own", "other"), build_encounter("other", "own"))
    )
    return (
        join_neighbours(points, axes, join_condition)
        .select(distance.alias("km"), both_sides)
        .groupBy("flight_id")
        .agg(
            F.count_distinct("partner").alias("other_flights"),
            F.min("km").alias("closest_km"),
            from_epoch(F.min("ts")).alias("first_met_at"),
        )
    )
