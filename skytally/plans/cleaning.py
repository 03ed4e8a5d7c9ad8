"""Cleaning jobs: convert raw nested records into the flat flight table used by the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from skytally.functions.text import MISSING
from skytally.operators.nested import cast_leaves, flatten_structs, quoted
from skytally.operators.ranking import deduplicate_by_key
from skytally.sources.folders import resolve_output_folder
from skytally.sources.schemas import TRAIL_POINT
from skytally.sources.tables import read_table, write_table

# Nested columns that describe the aircraft rather than the flight. They are dropped during cleaning.
AIRCRAFT_SECTIONS = ("aircraft_history", "aircraft_images")

_NON_TEXT_COLUMNS = ("record_id", "captured_at", "stored_at", "time_details", "trail")


def clean_flights(
    raw_records: DataFrame, null_text: str = MISSING, unchanged: Sequence[str] = ()
) -> DataFrame:
    """Flatten each raw record into one row and fill its nulls. Accepts any subset of the record columns.

    Scalar columns are cast to string, with nulls replaced by ``null_text``. Each leaf of ``time_details``
    becomes a long column named after its path, with 0 for missing or invalid values. The trail becomes one
    array per point field, each the length of the trail. Scalar columns in ``unchanged`` are passed through.
    """
    flights = raw_records.drop(*AIRCRAFT_SECTIONS)
    scalar_types = {
        name: dtype
        for name, dtype in flights.dtypes
        if name not in (*_NON_TEXT_COLUMNS, *unchanged)
    }
    flights = flights.fillna(
        null_text,
        [quoted(name) for name, dtype in scalar_types.items() if dtype == "string"],
    )
    if columns_to_cast := [
        name for name, dtype in scalar_types.items() if dtype != "string"
    ]:
        flights = cast_leaves(flights, StringType(), null_text, columns_to_cast)
    if "time_details" in raw_records.columns:
        flights = flatten_structs(flights, ["time_details"])
        time_columns = [
            name for name in flights.columns if name not in raw_records.columns
        ]
        flights = cast_leaves(flights, LongType(), 0, time_columns)
    if "trail" in raw_records.columns:
        trail_columns = {
            f"trail_{name}": F.coalesce(f"trail.{name}", F.array())
            for name in TRAIL_POINT.names
        }
        flights = flights.withColumns(trail_columns).drop("trail")
    return flights


def clean_flight_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_text: str = MISSING,
) -> DataFrame:
    """Clean the full archive and overwrite the ``clean_flights`` table.

    Pass ``null_text="None"`` for consumers that distinguish nulls from the source's own 'N/A'.
    """
    flights = clean_flights(read_table(spark, data_dir, "flight_records"), null_text)
    return write_table(
        flights, resolve_output_folder(spark, output_dir, "clean_flights")
    )


def flatten_nested_fields(
    spark: SparkSession, data_dir: str, prefix: str = "", separator: str = "__"
) -> DataFrame:
    """Flatten each record's ``time_details`` into columns named by path, keeping ``aircraft_history`` nested."""
    records = read_table(spark, data_dir, "flight_records")
    deduplicated = deduplicate_by_key(
        records.select("record_id", "time_details", "aircraft_history"), "record_id"
    )
    return flatten_structs(deduplicated, prefix=prefix, separator=separator)


def cast_nested_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's aircraft leaf fields to string and its time fields to long, preserving the nesting."""
    records = read_table(spark, data_dir, "flight_records")
    deduplicated = deduplicate_by_key(
        records.select("record_id", *AIRCRAFT_SECTIONS, "time_details"), "record_id"
    )
    with_string_leaves = cast_leaves(
        deduplicated, StringType(), MISSING, AIRCRAFT_SECTIONS
    )
    return cast_leaves(with_string_leaves, LongType(), 0, ["time_details"])
