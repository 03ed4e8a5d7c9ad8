"""Approximate aggregations that trade a small error for bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column
from skytally.functions.text import continent_of, is_present, null_if_missing
from skytally.functions.times import utc_day
from skytally.plans.flights import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    active_route_km,
    read_latest_flights,
)
from skytally.sources.folders import resolve_output_folder
from skytally.sources.tables import read_table, write_table

# 2**14 registers: at most 8 KB per sketch and a standard error of 0.8%, a sixth of the 5% tolerance.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first so empty strings are counted."""
    column = as_column(column)
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the distinct count of a sketch, independent of insertion order.

    An unmerged sketch's estimate depends on its update history. The self-union discards that history.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_aircraft_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position reports and estimate distinct aircraft and flights per airline."""
    reports = read_table(spark, data_dir, "position_reports").filter(
        is_present("airline_icao")
    )
    return reports.groupBy("airline_icao").agg(
        F.count("*").alias("reports"),
        distinct_estimate(distinct_sketch(null_if_missing("registration"))).alias(
            "approx_aircraft"
        ),
        distinct_estimate(distinct_sketch("flight_id")).alias("approx_flights"),
    )


def daily_aircraft_sketches(records: DataFrame) -> DataFrame:
    """Build a ``sketch`` of inbound and outbound aircraft per airport and day."""
    observations = records.filter(is_present("registration")).select(
        F.explode(F.array(*ROUTE_COLUMNS)).alias("airport_iata"),
        utc_day("captured_at").alias("captured_day"),
        "registration",
    )
    return (
        observations.filter(is_present("airport_iata"))
        .groupBy("airport_iata", "captured_day")
        .agg(distinct_sketch("registration").alias("sketch"))
    )


def estimate_weekly_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct aircraft per airport using only the daily sketches."""
    week_ends = F.explode(F.sequence("captured_day", F.date_add("captured_day", 6)))
    daily_estimate = F.when(
        F.col("week_end") == F.col("captured_day"), distinct_estimate("sketch")
    )
    return (
        sketches.withColumn("week_end", week_ends)
        .groupBy("airport_iata", "week_end")
        .agg(
            F.max(daily_estimate).alias("approx_day"),
            distinct_estimate(F.hll_union_agg("sketch")).alias("approx_week"),
        )
        .filter(F.col("approx_day").isNotNull())
        .withColumnRenamed("week_end", "captured_day")
    )


def approx_rolling_aircraft_by_airport(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches in ``aircraft_sketches`` and estimate each airport's aircraft per day and week."""
    sketches = daily_aircraft_sketches(read_table(spark, data_dir, "flight_records"))
    return estimate_weekly_aircraft(
        write_table(
            sketches, resolve_output_folder(spark, output_dir, "aircraft_sketches")
        )
    )


def approx_route_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 distance flown by active flights per continent, which are robust to bad positions."""
    quantiles = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
    flights = read_latest_flights(
        spark,
        data_dir,
        continent=continent_of(null_if_missing("origin_airport_timezone_name")),
        km=active_route_km(),
    )
    estimates = F.percentile_approx("km", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        flights.dropna(subset=["continent", "km"])
        .groupBy("continent")
        .agg(
            F.count("*").alias("flights"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.0009
) -> DataFrame:
    """Return report counts for routes with at least ``min_share`` of the position feed (about 0.1% by default).

    Route cardinality is bounded by the number of airports, so each task's partial counts are no larger than a
    sketch of this accuracy would be, and they merge in parallel. The counts are therefore computed exactly.
    """
    reports = read_table(spark, data_dir, "position_reports")
    counts = (
        reports.filter(is_present(ORIGIN) & is_present(DESTINATION))
        .groupBy(*ROUTE_COLUMNS)
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        *ROUTE_COLUMNS,
        total.alias("total_reports"),
        F.col("count").alias("approx_reports")
    ).filter(F.col("approx_reports") >= F.col("total_reports") * min_share)
