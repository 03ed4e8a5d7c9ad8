"""Airline and aircraft jobs: fleet profiles, punctuality, turnarounds, peak concurrency and daily rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.text import (
    continent_of,
    epoch_time,
    is_active,
    is_present,
    null_if_missing,
    manufacturer_of,
)
from skytally.functions.times import HOUR, floor_to, from_epoch, to_epoch, utc_day
from skytally.operators.ranking import most_frequent, with_rank
from skytally.operators.sequences import exact_percentiles
from skytally.plans.flights import (
    DESTINATION,
    LATE_THRESHOLD_SECONDS,
    ORIGIN,
    read_flights_with_previous_leg,
    read_latest_flights,
)
from skytally.sources.tables import read_table


def airline_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry details, flight counts, fleet size, airports served and top model per airline with flights.

    Each flight is exploded into (kind, value) rows, so a single count by airline, kind and value yields all
    the distinct counts and the most frequent model.
    """

    def build_attribute(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    def when_kind(kind: str, column: str = "value") -> Column:
        return F.when(F.col("kind") == kind, F.col(column))

    flights = read_latest_flights(
        spark,
        data_dir,
        "airline_icao",
        "on_ground",
        "registration",
        "aircraft_model",
        ORIGIN,
        DESTINATION,
    )
    attributes = F.array(
        build_attribute("flight", F.when(is_active(), "active")),
        build_attribute("aircraft", null_if_missing("registration")),
        build_attribute("model", null_if_missing("aircraft_model")),
        build_attribute("airport", null_if_missing(ORIGIN)),
        build_attribute("airport", null_if_missing(DESTINATION)),
    )
    profiles = (
        flights.filter(is_present("airline_icao"))
        .select("airline_icao", F.inline(attributes))
        .groupBy("airline_icao", "kind", "value")
        .count()
        .groupBy("airline_icao")
        .agg(
            F.sum(when_kind("flight", "count")).alias("flights"),
            F.sum(
                F.when(when_kind("flight") == "active", F.col("count")).otherwise(0)
            ).alias("active_flights"),
            F.count(when_kind("aircraft")).alias("aircraft"),
            F.count(when_kind("model")).alias("models"),
            F.count(when_kind("airport")).alias("airports"),
            most_frequent(when_kind("model"), "count").alias("top_model"),
        )
    )
    registry = read_table(spark, data_dir, "airlines")
    return profiles.join(registry, "airline_icao", "left").select(
        *registry.columns, *profiles.columns[1:]
    )


def manufacturer_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's share of flights by origin country, by origin continent and worldwide."""
    flights = read_latest_flights(
        spark,
        data_dir,
        aircraft_manufacturer=manufacturer_of(null_if_missing("aircraft_model")),
        continent=continent_of(null_if_missing("origin_airport_timezone_name")),
        country_code=null_if_missing("origin_airport_country_code"),
    )
    rollup_columns = ["aircraft_manufacturer", "continent", "country_code"]
    region_counts = (
        flights.dropna(subset=rollup_columns)
        .groupBy(*rollup_columns)
        .count()
        .rollup(*rollup_columns)
        .agg(F.sum("count").alias("flights"))
        .filter(F.col("aircraft_manufacturer").isNotNull())
    )
    level = (
        F.when(F.isnull("continent"), "world")
        .when(F.isnull("country_code"), "continent")
        .otherwise("country")
    )
    region_total = F.sum("flights").over(
        Window.partitionBy("continent", "country_code")
    )
    return region_counts.withColumn("share", F.col("flights") / region_total).select(
        level.alias("region_level"),
        F.coalesce("continent", F.lit("ALL")).alias("continent"),
        F.coalesce("country_code", F.lit("ALL")).alias("country_code"),
        "aircraft_manufacturer",
        "flights",
        "share",
    )


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's on-time share and its mean, exact median and 90th percentile arrival delay in seconds."""
    delay = epoch_time("time_details.real.arrival") - epoch_time(
        "time_details.scheduled.arrival"
    )
    flights = read_latest_flights(spark, data_dir, "airline_icao", delay=delay)
    delays = flights.filter(is_present("airline_icao") & F.col("delay").isNotNull())
    means = delays.groupBy("airline_icao").agg(
        F.avg("delay").alias("avg_delay"),
        F.avg((F.col("delay") <= LATE_THRESHOLD_SECONDS).cast("int")).alias(
            "on_time_share"
        ),
    )
    percentiles = exact_percentiles(
        delays, ["airline_icao"], "delay", {"median_delay": 0.5, "p90_delay": 0.9}
    )
    return means.join(percentiles, "airline_icao").select(
        "airline_icao",
        F.col("count").alias("flights"),
        "avg_delay",
        "median_delay",
        "p90_delay",
        "on_time_share",
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground time between each aircraft's consecutive flights and whether the connecting airports match."""
    return read_flights_with_previous_leg(spark, data_dir).select(
        "flight_id",
        "registration",
        F.col("previous.flight_id").alias("previous_flight_id"),
        (F.col("departure") - F.col("previous.arrival")).alias("ground_seconds"),
        (F.col("origin") == F.col("previous.destination")).alias("same_airport"),
    )


def airline_peak_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's peak number of concurrent airborne flights and when it was first reached.

    Each flight contributes +1 at its first airborne report and -1 one second after its last. The deltas are
    summed per second and accumulated within hourly partitions, which spreads a large airline over many tasks.
    """
    reports = read_table(spark, data_dir, "position_reports")
    airborne_intervals = (
        reports.filter((F.col("on_ground") == 0) & is_present("airline_icao"))
        .groupBy("airline_icao", "flight_id")
        .agg(
            to_epoch(F.min("seen_at")).alias("up"),
            (to_epoch(F.max("seen_at")) + 1).alias("down"),
        )
    )
    is_start = F.col("event") == "up"
    deltas = (
        airborne_intervals.unpivot(["airline_icao"], ["up", "down"], "event", "second")
        .groupBy("airline_icao", "second")
        .agg(
            F.count_if(is_start).alias("flights"),
            F.sum(F.when(is_start, 1).otherwise(-1)).alias("change"),
        )
        .withColumn("hour", floor_to("second", HOUR))
    )

    def build_peak_aggregates(count_column: str) -> list[Column]:
        return [
            F.sum("flights").alias("flights"),
            F.sum("change").alias("change"),
            F.max(count_column).alias("peak_airborne"),
            F.min_by("second", F.struct(-F.col(count_column), "second")).alias(
                "second"
            ),
        ]

    running_delta = F.sum("change").over(
        Window.partitionBy("airline_icao", "hour").orderBy("second")
    )
    hour_start_count = F.sum("change").over(
        Window.partitionBy("airline_icao").orderBy("hour")
    ) - F.col("change")
    return (
        deltas.withColumn("gained", running_delta)
        .groupBy("airline_icao", "hour")
        .agg(*build_peak_aggregates("gained"))
        .withColumn("airborne", hour_start_count + F.col("peak_airborne"))
        .groupBy("airline_icao")
        .agg(*build_peak_aggregates("airborne"))
        .select(
            "airline_icao",
            "flights",
            "peak_airborne",
            from_epoch("second").alias("peak_at"),
        )
    )


def airline_daily_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines daily by distinct active flights, with day-over-day changes in count and rank."""
    daily_counts = (
        read_table(spark, data_dir, "flight_records")
        .filter(is_active() & is_present("airline_icao"))
        .groupBy(utc_day("captured_at").alias("captured_day"), "airline_icao")
        .agg(F.count_distinct("flight_id").alias("count"))
    )
    airline_window = Window.partitionBy("airline_icao").orderBy("captured_day")

    def get_previous_day_value(column: str) -> Column:
        is_consecutive_day = (
            F.datediff("captured_day", F.lag("captured_day").over(airline_window)) == 1
        )
        return F.when(is_consecutive_day, F.lag(column).over(airline_window))

    return with_rank(daily_counts, ["captured_day"], "count").withColumns(
        {
            "count_change": F.col("count")
            - F.coalesce(get_previous_day_value("count"), F.lit(0)),
            "places_gained": get_previous_day_value("rank") - F.col("rank"),
        }
    )
