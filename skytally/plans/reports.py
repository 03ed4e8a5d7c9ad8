"""The ten standard traffic reports, published as the CSV folders J1 to J8.

The reports aggregate their input as is: duplicates are counted, and 'N/A' is treated as a regular model, country
or airport, with continent 'N'. :mod:`skytally.plans.questions` computes the same metrics on deduplicated
flights and excludes missing values.

Each report function takes cleaned flights and ``by``, additional grouping columns, so that one pass can produce
a report for many days.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import (
    MISSING,
    continent_of,
    decimal_number,
    is_active,
    manufacturer_of,
)
from skytally.functions.trails import route_km
from skytally.operators.ranking import first_per_key, top_n_with_ties
from skytally.plans.cleaning import clean_flights
from skytally.sources.csv_files import read_csv, write_csv
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.tables import read_table

ORIGIN_CONTINENT = "origin_airport_continent"
DESTINATION_CONTINENT = "destination_airport_continent"

# Descriptive flight columns reported alongside the route distance.
ROUTE_DESCRIPTION_COLUMNS = (
    "airline_name",
    "aircraft_model",
    "origin_airport_name",
    "origin_airport_timezone_name",
    "destination_airport_name",
    "destination_airport_timezone_name",
    "on_ground",
    "ground_speed",
)
_REPORT_INPUT_COLUMNS = (
    "record_id",
    "flight_id",
    "captured_at",
    "airline_icao",
    "origin_airport_country_code",
    *ROUTE_DESCRIPTION_COLUMNS,
    "trail",
    "route_distance",
)


def origin_continent() -> Column:
    """Extract the origin continent from the airport's timezone name."""
    return continent_of("origin_airport_timezone_name").alias(ORIGIN_CONTINENT)


def destination_continent() -> Column:
    """Extract the destination continent from the airport's timezone name."""
    return continent_of("destination_airport_timezone_name").alias(
        DESTINATION_CONTINENT
    )


def leading_airline(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the airline with the most active rows, breaking ties by lowest ICAO code."""
    counts = _filter_active_with_airline(flights).groupBy(*by, "airline_icao").count()
    return first_per_key(counts, by, [F.desc("count"), "airline_icao"])


def continent_pair_counts(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count active rows per airline and origin/destination continent pair."""
    group_keys = [*by, origin_continent(), destination_continent(), "airline_icao"]
    return _filter_active_with_airline(flights).groupBy(*group_keys).count()


def get_active_routes(flights: DataFrame) -> DataFrame:
    """Return active rows, adding ``route_distance`` (km flown along the trail) if the column is missing."""
    active_flights = flights.filter(is_active())
    if "route_distance" in flights.columns:
        return active_flights
    return active_flights.withColumn(
        "route_distance", route_km("trail_lat", "trail_lng")
    )


def longest_route(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the active row with the longest route, breaking ties by lowest flight ID, then record ID."""
    tie_breakers = [
        name
        for name in ("flight_id", "record_id", "ground_speed")
        if name in flights.columns
    ]
    longest = first_per_key(
        get_active_routes(flights), by, [F.desc("route_distance"), *tie_breakers]
    )
    return longest.select(*by, *ROUTE_DESCRIPTION_COLUMNS, "route_distance")


def mean_routes(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the average route distance of active rows per origin continent."""
    avg_distance = F.avg("route_distance").alias("avg_route_distance")
    return get_active_routes(flights).groupBy(*by, origin_continent()).agg(avg_distance)


def manufacturer_counts(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per manufacturer."""
    return flights.groupBy(
        *by, manufacturer_of("aircraft_model").alias("aircraft_manufacturer")
    ).count()


def model_counts(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per aircraft model."""
    return flights.groupBy(*by, "aircraft_model").count()


def leading_models(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top three aircraft models per origin country, including ties."""
    group_keys = [*by, "origin_airport_country_code"]
    return top_n_with_ties(
        model_counts(flights, group_keys), group_keys, "count", ranks=3
    )


def leading_destinations(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent destination per continent, including ties."""
    counts = flights.groupBy(
        *by, destination_continent(), "destination_airport_name"
    ).count()
    return top_n_with_ties(counts, [*by, DESTINATION_CONTINENT], "count")


def compute_airport_balance(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute inbound and outbound row counts and their difference per airport name in a single pass."""
    endpoints = flights.unpivot(
        list(by),
        ["origin_airport_name", "destination_airport_name"],
        "end",
        "airport_name",
    )
    is_outbound = F.col("end") == "origin_airport_name"
    return (
        endpoints.groupBy(*by, "airport_name")
        .agg(
            F.count_if(~is_outbound).alias("inbound_flights"),
            F.count_if(is_outbound).alias("outbound_flights"),
        )
        .withColumn(
            "flights_inout_difference",
            F.col("outbound_flights") - F.col("inbound_flights"),
        )
    )


def two_way_airport_balance(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the traffic balance for airports with both inbound and outbound rows."""
    return compute_airport_balance(flights, by).filter(
        F.least("inbound_flights", "outbound_flights") > 0
    )


def mean_speeds(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the average ground speed of active rows per origin continent, ignoring non-numeric values."""
    avg_speed = F.avg(decimal_number("ground_speed")).alias("avg_ground_speed")
    return flights.filter(is_active()).groupBy(*by, origin_continent()).agg(avg_speed)


def _filter_active_with_airline(flights: DataFrame) -> DataFrame:
    return flights.filter(is_active() & (F.col("airline_icao") != MISSING))


@dataclass(frozen=True)
class Report:
    """A report definition: output folder, transformation, measure column and label columns."""

    folder: str
    answer: Callable[..., DataFrame]
    measure: str
    labels: Sequence[str]

    def publish(self, flights: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the report folder with one CSV file, sorted by measure descending, and read it back.

        Only the aggregated result (one row per airline, model or airport) is moved to a single partition.
        """
        result = self.answer(flights)
        path = join_path(output_dir, self.folder)
        write_csv(
            result.repartition(1).sortWithinPartitions(
                F.desc(self.measure), *self.labels
            ),
            path,
        )
        return read_csv(flights.sparkSession, path, result.schema)

    def label(self) -> Column:
        """Concatenate the label columns into a pipe-delimited string."""
        return F.concat_ws("|", *self.labels)

    def as_lines(self, result: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Project the result to the ``job``, ``label``, ``value`` schema shared by all reports."""
        return result.select(
            *by,
            F.lit(self.folder).alias("job"),
            self.label().alias("label"),
            F.col(self.measure).cast("double").alias("value"),
        )


BUSIEST_AIRLINE = Report("J1", leading_airline, "count", ["airline_icao"])
CONTINENT_PAIRS = Report(
    "J2",
    continent_pair_counts,
    "count",
    [ORIGIN_CONTINENT, DESTINATION_CONTINENT, "airline_icao"],
)
LONGEST_ROUTE = Report(
    "J3", longest_route, "route_distance", ROUTE_DESCRIPTION_COLUMNS[:6]
)
MEAN_ROUTES = Report("J4", mean_routes, "avg_route_distance", [ORIGIN_CONTINENT])
MANUFACTURERS = Report("J5.1", manufacturer_counts, "count", ["aircraft_manufacturer"])
MODELS = Report("J5.2", model_counts, "count", ["aircraft_model"])
TOP_MODELS = Report(
    "J6", leading_models, "count", ["origin_airport_country_code", "aircraft_model"]
)
TOP_DESTINATIONS = Report(
    "J7.1",
    leading_destinations,
    "count",
    [DESTINATION_CONTINENT, "destination_airport_name"],
)
AIRPORT_BALANCE = Report(
    "J7.2", two_way_airport_balance, "flights_inout_difference", ["airport_name"]
)
MEAN_SPEEDS = Report("J8", mean_speeds, "avg_ground_speed", [ORIGIN_CONTINENT])

REPORTS = (
    BUSIEST_AIRLINE,
    CONTINENT_PAIRS,
    LONGEST_ROUTE,
    MEAN_ROUTES,
    MANUFACTURERS,
    MODELS,
    TOP_MODELS,
    TOP_DESTINATIONS,
    AIRPORT_BALANCE,
    MEAN_SPEEDS,
)


def prepare_report_input(raw_records: DataFrame, null_text: str = MISSING) -> DataFrame:
    """Prune raw records to the columns the reports need and clean them.

    Nulls in ``on_ground`` are preserved: no report outputs them, and filling them would prevent predicate pushdown.
    """
    pruned_df = raw_records.drop(
        *(name for name in raw_records.columns if name not in _REPORT_INPUT_COLUMNS)
    )
    cast_df = pruned_df.withColumn("on_ground", F.col("on_ground").cast("string"))
    return clean_flights(cast_df, null_text, unchanged=["on_ground", "route_distance"])


def read_archived_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived records and prepare them as report input."""
    return prepare_report_input(read_table(spark, data_dir, "flight_records"))


def active_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance flown so far for each active record, longest first."""
    routes = get_active_routes(read_archived_flights(spark, data_dir))
    distances = routes.select("record_id", *ROUTE_DESCRIPTION_COLUMNS, "route_distance")
    # A global sort reads its input twice. Shuffling first means trails are scanned and distances computed only once.
    # The shuffle also spreads duplicates, so salting with the partition ID lets the sort split skewed keys.
    salted_df = distances.hint("rebalance").withColumn("salt", F.spark_partition_id())
    return salted_df.orderBy(F.desc("route_distance"), "record_id", "salt").drop("salt")


def busiest_airline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the airline with the most active flights in the world."""
    return _publish_report(BUSIEST_AIRLINE, spark, data_dir, output_dir)


def airline_flights_by_continent_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish active flight counts per airline and origin/destination continent pair."""
    return _publish_report(CONTINENT_PAIRS, spark, data_dir, output_dir)


def longest_active_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the active flight that has flown farthest."""
    return _publish_report(LONGEST_ROUTE, spark, data_dir, output_dir)


def avg_route_by_continent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the average route distance of active flights per origin continent."""
    return _publish_report(MEAN_ROUTES, spark, data_dir, output_dir)


def manufacturer_flight_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish flight counts per aircraft manufacturer."""
    return _publish_report(MANUFACTURERS, spark, data_dir, output_dir)


def model_flight_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish flight counts per aircraft model."""
    return _publish_report(MODELS, spark, data_dir, output_dir)


def top_models_by_origin_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three most frequent aircraft models per origin country, including ties."""
    return _publish_report(TOP_MODELS, spark, data_dir, output_dir)


def top_destination_by_continent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the most popular destination per continent, including ties."""
    return _publish_report(TOP_DESTINATIONS, spark, data_dir, output_dir)


def airport_inout_difference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish outbound minus inbound flights for each airport that has both."""
    return _publish_report(AIRPORT_BALANCE, spark, data_dir, output_dir)


def avg_speed_by_continent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the average ground speed of active flights per origin continent."""
    return _publish_report(MEAN_SPEEDS, spark, data_dir, output_dir)


def _publish_report(
    report: Report, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return report.publish(
        read_archived_flights(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
