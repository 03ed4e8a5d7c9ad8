"""Traffic metrics computed from the latest record of each flight, excluding missing values.

In contrast, the standard reports in :mod:`skytally.plans.reports` count every row and treat 'N/A' as a value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import (
    continent_of,
    decimal_number,
    is_active,
    is_present,
    null_if_missing,
)
from skytally.operators.ranking import first_per_key, most_frequent, top_n_with_ties
from skytally.plans.flights import active_route_km, read_latest_flights
from skytally.plans.reports import (
    ORIGIN_CONTINENT,
    compute_airport_balance,
    leading_destinations,
    manufacturer_counts,
    model_counts,
)
from skytally.sources.tables import read_table

_ORIGIN_TIMEZONE = "origin_airport_timezone_name"
_DESTINATION_TIMEZONE = "destination_airport_timezone_name"


def top_regional_airline_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airlines with the most active intracontinental flights on each continent."""
    flights = read_latest_flights(
        spark,
        data_dir,
        "on_ground",
        "airline_icao",
        continent=continent_of(null_if_missing(_ORIGIN_TIMEZONE)),
        bound_for=continent_of(null_if_missing(_DESTINATION_TIMEZONE)),
    )
    regional_flights = flights.filter(
        is_active()
        & is_present("airline_icao")
        & (F.col("continent") == F.col("bound_for"))
    )
    counts = regional_flights.groupBy("continent", "airline_icao").count()
    return top_n_with_ties(counts, ["continent"], "count").drop("rank")


def avg_route_by_known_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance flown so far by active flights, per origin continent."""
    flights = read_latest_flights(
        spark,
        data_dir,
        continent=continent_of(null_if_missing(_ORIGIN_TIMEZONE)),
        route_distance=active_route_km(),
    )
    return (
        flights.dropna(subset=["continent", "route_distance"])
        .groupBy(F.col("continent").alias(ORIGIN_CONTINENT))
        .agg(
            F.count("*").alias("flights"),
            F.avg("route_distance").alias("avg_route_distance"),
        )
    )


def top_active_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufacturer with the most active flights, breaking ties by name in ascending order."""
    flights = read_latest_flights(spark, data_dir, "on_ground", "aircraft_model")
    counts = manufacturer_counts(
        flights.filter(is_active() & is_present("aircraft_model"))
    )
    return first_per_key(counts, [], [F.desc("count"), "aircraft_manufacturer"])


def top_model_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent aircraft models for each origin continent."""
    flights = read_latest_flights(
        spark,
        data_dir,
        "aircraft_model",
        continent_of(null_if_missing(_ORIGIN_TIMEZONE)).alias(ORIGIN_CONTINENT),
    )
    valid_flights = flights.filter(
        is_present("aircraft_model") & F.col(ORIGIN_CONTINENT).isNotNull()
    )
    return top_n_with_ties(
        model_counts(valid_flights, [ORIGIN_CONTINENT]), [ORIGIN_CONTINENT], "count"
    ).drop("rank")


def top_models_by_airline_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models by active flights for each airline registration country, including ties."""
    flights = read_latest_flights(
        spark, data_dir, "on_ground", "airline_icao", "aircraft_model"
    )
    active_flights = flights.filter(
        is_active() & is_present("airline_icao") & is_present("aircraft_model")
    )
    airlines = read_table(spark, data_dir, "airlines").filter(
        is_present("country_code")
    )
    counts = (
        model_counts(active_flights, ["airline_icao"])
        .join(airlines, "airline_icao")
        .groupBy(F.col("country_code").alias("airline_country_code"), "aircraft_model")
        .agg(F.sum("count").alias("count"))
    )
    return top_n_with_ties(counts, ["airline_country_code"], "count", ranks=3)


def top_destination_by_known_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination airports with the most flights on each continent."""
    flights = read_latest_flights(
        spark, data_dir, "destination_airport_name", _DESTINATION_TIMEZONE
    )
    valid_flights = flights.filter(
        is_present("destination_airport_name") & is_present(_DESTINATION_TIMEZONE)
    )
    return leading_destinations(valid_flights).drop("rank")


def airport_traffic_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound and outbound flights per airport, including airports with traffic in only one direction."""
    flights = read_latest_flights(
        spark, data_dir, "origin_airport_name", "destination_airport_name"
    )
    return compute_airport_balance(flights).filter(is_present("airport_name"))


def greatest_inout_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport with the largest absolute difference between inbound and outbound flight counts."""
    balance = airport_traffic_balance(spark, data_dir)
    return first_per_key(
        balance, [], [F.abs("flights_inout_difference").desc(), "airport_name"]
    )


def avg_speed_by_known_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean ground speed of active flights per origin continent, and count those reporting a speed."""
    flights = read_latest_flights(
        spark,
        data_dir,
        "on_ground",
        continent=continent_of(null_if_missing(_ORIGIN_TIMEZONE)),
        speed=decimal_number("ground_speed"),
    )
    return (
        flights.filter(is_active() & F.col("continent").isNotNull())
        .groupBy(F.col("continent").alias(ORIGIN_CONTINENT))
        .agg(
            F.count("*").alias("flights"),
            F.count("speed").alias("measured_flights"),
            F.avg("speed").alias("avg_ground_speed"),
        )
    )


def continent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dashboard row per origin continent: traffic, regional flights, top airline, distance and speed.

    All metrics except ``flights`` cover active flights only. Pre-aggregating by airline lets the top airline
    and the airline count be computed in the same scan as the totals.
    """
    flights = read_latest_flights(
        spark,
        data_dir,
        continent=continent_of(null_if_missing(_ORIGIN_TIMEZONE)),
        bound_for=F.when(
            is_active(), continent_of(null_if_missing(_DESTINATION_TIMEZONE))
        ),
        airline=F.when(is_active(), null_if_missing("airline_icao")),
        speed=F.when(is_active(), decimal_number("ground_speed")),
        km=active_route_km(),
    )
    per_airline = (
        flights.filter(F.col("continent").isNotNull())
        .groupBy("continent", "airline")
        .agg(
            F.count("*").alias("flights"),
            F.count("km").alias("active"),
            F.count_if(F.col("bound_for") == F.col("continent")).alias("regional"),
            F.sum("km").alias("km"),
            F.sum("speed").alias("speed"),
            F.count("speed").alias("speeds"),
        )
    )
    return per_airline.groupBy("continent").agg(
        F.sum("flights").alias("flights"),
        F.sum("active").alias("active_flights"),
        F.sum("regional").alias("regional_flights"),
        F.count("airline").alias("airlines"),
        most_frequent("airline", "active").alias("top_airline"),
        F.try_divide(F.sum("km"), F.sum("active")).alias("avg_route_distance"),
        F.try_divide(F.sum("speed"), F.sum("speeds")).alias("avg_ground_speed"),
    )
