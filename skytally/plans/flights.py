"""Base views of the input tables, shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName
from skytally.functions.geo import great_circle_km
from skytally.functions.text import epoch_time, is_active, is_present, null_if_missing
from skytally.functions.trails import route_km
from skytally.operators.ranking import first_per_key
from skytally.operators.sequences import with_range_blocks, with_previous
from skytally.sources.tables import read_table

ORIGIN = "origin_airport_iata"
DESTINATION = "destination_airport_iata"
ROUTE_COLUMNS = [ORIGIN, DESTINATION]
ROUTE_COORDINATE_COLUMNS = (
    "origin_lat",
    "origin_lng",
    "destination_lat",
    "destination_lng",
)

# A flight is late if it arrives more than this many seconds behind its schedule.
LATE_THRESHOLD_SECONDS = 900


def latest_capture_order() -> list[Column]:
    """Return the sort order that ranks a flight's latest record first."""
    return [F.desc("captured_at"), F.desc("record_id")]


def read_latest_flights(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName, **exprs: Column
) -> DataFrame:
    """Read ``flight_id``, ``captured_at`` and the given columns from the latest record of each flight.

    Columns are projected before deduplication, so a job that derives a value from the trail shuffles only that
    value instead of the whole array. The expressions are also evaluated on superseded records, so they must
    never raise an error.
    """
    records = read_table(spark, data_dir, "flight_records")
    projection = [
        "flight_id",
        "captured_at",
        *columns,
        *(column.alias(name) for name, column in exprs.items()),
    ]
    return first_per_key(
        records.select("record_id", *projection), ["flight_id"], latest_capture_order()
    ).drop("record_id")


def read_scheduled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights between distinct airports that have a scheduled ``departure`` and a later ``arrival``."""
    flights = read_latest_flights(
        spark,
        data_dir,
        *ROUTE_COLUMNS,
        departure=epoch_time("time_details.scheduled.departure"),
        arrival=epoch_time("time_details.scheduled.arrival"),
    )
    return flights.filter(
        has_distinct_airports() & (F.col("arrival") > F.col("departure"))
    )


def read_flights_with_previous_leg(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    """Read departed flights that have a previous leg with the same ``registration``, added as ``previous``.

    The result includes ``origin``, ``destination``, the actual ``departure`` and ``arrival``, and any ``exprs``.
    """
    flights = read_latest_flights(
        spark,
        data_dir,
        "registration",
        origin=null_if_missing(ORIGIN),
        destination=null_if_missing(DESTINATION),
        departure=epoch_time("time_details.real.departure"),
        arrival=epoch_time("time_details.real.arrival"),
        **exprs,
    )
    departed = flights.filter(
        is_present("registration") & F.col("departure").isNotNull()
    )
    keys = ["registration"]
    order = ["departure", "flight_id"]
    blocks = with_range_blocks(departed, keys, order)
    return with_previous(
        blocks,
        keys,
        order,
        "block",
        ["flight_id", "arrival", "destination"],
        F.isnotnull("previous"),
    )


def active_route_km() -> Column:
    """Compute the distance flown for airborne raw records; other records skip the computation and return null."""
    return F.when(is_active(), route_km())


def has_distinct_airports() -> Column:
    """Check whether a flight's origin and destination codes are both present and different."""
    return (
        is_present(ORIGIN)
        & is_present(DESTINATION)
        & (F.col(ORIGIN) != F.col(DESTINATION))
    )


def read_airports_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airports that have non-null coordinates."""
    return read_table(spark, data_dir, "airports").filter(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )


def with_airport_coordinates(
    df: DataFrame, airports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add origin and destination coordinates and ``direct_km``, the great-circle distance between them."""
    for endpoint, join_key in (("origin", ORIGIN), ("destination", DESTINATION)):
        coordinates = airports.select("airport_iata", "lat", "lng").toDF(
            join_key, f"{endpoint}_lat", f"{endpoint}_lng"
        )
        df = df.join(coordinates, join_key, how)
    return df.withColumn("direct_km", great_circle_km(*ROUTE_COORDINATE_COLUMNS))
