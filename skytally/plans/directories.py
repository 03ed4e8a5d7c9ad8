"""Aircraft and airport dimension tables, using the mode across flights to resolve missing and misspelled values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import evaluate_once
from skytally.functions.text import epoch_time, is_present, null_if_missing
from skytally.functions.trails import is_on_globe, track
from skytally.operators.ranking import most_frequent
from skytally.plans.flights import read_latest_flights
from skytally.sources.tables import read_table

# Maps each directory string column to its suffix after "origin_airport_" or "destination_airport_" in a record.
_AIRPORT_FIELDS = {
    "airport_name": "name",
    "country_code": "country_code",
    "timezone_name": "timezone_name",
}
# Grid resolution for inferred airport coordinates: 1/50 of a degree, about 2 km.
_CELLS_PER_DEGREE = 50


def aircraft_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's most frequent model and operator, and when it was first and last seen.

    ``model_agreement`` is the fraction of flights with a known model that match the selected one. The registry
    can be used to backfill the model for the flights counted in ``flights_without_model``.
    """
    flights = read_latest_flights(
        spark,
        data_dir,
        "registration",
        model=null_if_missing("aircraft_model"),
        airline=null_if_missing("airline_icao"),
    )
    value_counts = (
        flights.filter(is_present("registration"))
        .unpivot(
            ["registration", "captured_at"], ["model", "airline"], "field", "value"
        )
        .groupBy("registration", "field", "value")
        .agg(
            F.count("*").alias("votes"),
            F.min("captured_at").alias("first"),
            F.max("captured_at").alias("last"),
        )
    )
    flight_count = _value_for_field("model", "votes")
    known_model_count = F.when(F.isnotnull(_value_for_field("model")), F.col("votes"))
    return value_counts.groupBy("registration").agg(
        most_frequent(_value_for_field("model"), "votes").alias("aircraft_model"),
        most_frequent(_value_for_field("airline"), "votes").alias("airline_icao"),
        F.sum(flight_count).alias("flights"),
        (F.sum(flight_count) - F.zeroifnull(F.sum(known_model_count))).alias(
            "flights_without_model"
        ),
        (F.max(known_model_count) / F.sum(known_model_count)).alias("model_agreement"),
        F.min("first").alias("first_flight_at"),
        F.max("last").alias("last_flight_at"),
    )


def complete_airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the airport directory and add airports that are in use but not ``listed``.

    Existing values are preserved. A missing name, country or timezone takes the most frequent value across
    flights, and missing coordinates are inferred from where most trails start or end on the ground. The result
    is a drop-in replacement for ``airports``; the ``flights`` count helps identify misspelled codes.
    """
    value_counts = (
        _load_airport_observations(spark, data_dir)
        .groupBy("airport_iata", "field", "value", "cell")
        .count()
    )
    inferred = value_counts.groupBy("airport_iata").agg(
        *(
            most_frequent(_value_for_field(name), "count").alias(f"usual_{name}")
            for name in _AIRPORT_FIELDS
        ),
        most_frequent("cell", "count").alias("cell"),
        F.sum(_value_for_field("position", "count")).alias("flights"),
    )
    directory = read_table(spark, data_dir, "airports").withColumn(
        "listed", F.lit(True)
    )
    has_coordinates = F.isnotnull("lat") & F.isnotnull("lng")
    cell_centre = {
        axis: (F.col("cell")[axis] + 0.5) / _CELLS_PER_DEGREE for axis in ("lat", "lng")
    }
    return directory.join(inferred, "airport_iata", "full").select(
        "airport_iata",
        *(
            F.coalesce(null_if_missing(name), f"usual_{name}").alias(name)
            for name in _AIRPORT_FIELDS
        ),
        *(
            F.when(has_coordinates, F.col(axis)).otherwise(value).alias(axis)
            for axis, value in cell_centre.items()
        ),
        F.isnotnull("listed").alias("listed"),
        F.zeroifnull("flights").alias("flights"),
    )


def _load_airport_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each flight's origin and destination into a ``value`` per string ``field`` and a grid ``cell``."""

    def cell_on_ground(point: Column) -> Column:
        indices = (
            F.floor(point[axis] * _CELLS_PER_DEGREE).alias(axis)
            for axis in ("lat", "lng")
        )
        return F.when(point["alt"] <= 0, F.struct(*indices))

    def get_endpoint_cells(points: Column) -> Column:
        landing = F.when(
            F.isnotnull(epoch_time("time_details.real.arrival")),
            F.try_element_at(points, F.lit(-1)),
        )
        return F.struct(
            cell_on_ground(F.get(points, 0)).alias("origin"),
            cell_on_ground(landing).alias("destination"),
        )

    def build_observation(endpoint: str, field: str) -> Column:
        is_text = field in _AIRPORT_FIELDS
        return F.struct(
            F.col(f"{endpoint}_airport_iata").alias("airport_iata"),
            F.lit(field).alias("field"),
            (
                null_if_missing(f"{endpoint}_airport_{_AIRPORT_FIELDS[field]}")
                if is_text
                else F.lit(None)
            ).alias("value"),
            (F.lit(None) if is_text else F.col("cells")[endpoint]).alias("cell"),
        )

    endpoints = ("origin", "destination")
    flights = read_latest_flights(
        spark,
        data_dir,
        *(
            f"{end}_airport_{suffix}"
            for end in endpoints
            for suffix in ("iata", *_AIRPORT_FIELDS.values())
        ),
        cells=evaluate_once(
            track("lat", "lng", "alt", where=is_on_globe), get_endpoint_cells
        ),
    )
    observations = F.array(
        *(
            build_observation(end, field)
            for end in endpoints
            for field in (*_AIRPORT_FIELDS, "position")
        )
    )
    return flights.select(F.inline(observations)).filter(is_present("airport_iata"))


def _value_for_field(field: str, column: str = "value") -> Column:
    return F.when(F.col("field") == field, F.col(column))
