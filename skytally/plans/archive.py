"""History jobs: append each run to the record archive and merge all sources into one logbook row per flight."""

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from skytally.functions.text import continent_of, null_if_missing
from skytally.functions.times import to_epoch, utc_day
from skytally.operators.ranking import deduplicate_by_key, most_frequent
from skytally.plans.extraction import enrich_flights, parse_valid_details
from skytally.plans.flights import DESTINATION, ORIGIN
from skytally.sources.folders import join_path, find_paths, resolve_output_folder, touch
from skytally.sources.schemas import FLIGHT_DETAILS, FLIGHT_RECORDS
from skytally.sources.tables import read_table, table_path, temporary_table, write_table

_ARCHIVE = StructType([*FLIGHT_RECORDS, StructField("captured_day", DateType())])
_CAPTURE = ["flight_id", "captured_at"]
# New record IDs are allocated from the start of a range of 2**36 IDs that the initial archive does not use.
_ID_RANGE_BITS = 36
_ID_LANES = 1024

_LOGGED = ["registration", "airline_icao", ORIGIN, DESTINATION, "aircraft_model"]
_SOURCES = {
    "in_records": ("flight_records", "captured_at"),
    "in_live": ("live_flights", "captured_at"),
    "in_feed": ("position_reports", "seen_at"),
}


def archive_current_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append the live flights and their details to the archive as raw records.

    The archive is ``archive/flight_records.parquet``, partitioned by capture date, so ``archive`` can be the
    input directory for other jobs. The first run initializes it from the input records. Runs are append-only
    and skip any (flight_id, captured_at) key that is already archived. All records for a key are written to the
    same file, so the next run can complete an interrupted one.
    """
    path = table_path(
        resolve_output_folder(spark, output_dir, "archive"), "flight_records"
    )
    if not find_paths(spark, path, "_next_id/*"):
        records = deduplicate_by_key(
            read_table(spark, data_dir, "flight_records"), "record_id"
        )
        _write_next_id_marker(
            spark,
            path,
            _first_free_id(
                write_table(_with_captured_day(records), path, ["captured_day"])
            ),
        )
    next_id = max(
        int(posixpath.basename(marker))
        for marker in find_paths(spark, path, "_next_id/*")
    )

    live_flights = _with_captured_day(read_table(spark, data_dir, "live_flights"))
    days = [
        row.captured_day
        for row in live_flights.select("captured_day").distinct().collect()
    ]
    archived_records = (
        spark.read.schema(_ARCHIVE)
        .parquet(path)
        .filter(F.col("captured_day").isin(days))
    )
    details = parse_valid_details(
        read_table(spark, data_dir, "detail_responses"), FLIGHT_DETAILS.names
    )
    unarchived_flights = live_flights.distinct().join(
        archived_records, _CAPTURE, "anti"
    )
    raw_records = enrich_flights(
        unarchived_flights, details.withColumn("stored_at", F.col("fetched_at"))
    )

    bucket = F.pmod(F.xxhash64(*live_flights.columns), F.lit(_ID_LANES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*live_flights.columns))
        .cast("bigint")
    )
    records_with_ids = raw_records.withColumns(
        {
            "record_id": next_id + (row_number - 1) * _ID_LANES + bucket,
            "stored_at": F.greatest("captured_at", "stored_at"),
        }
    )
    with temporary_table(
        records_with_ids.select(
            *(F.col(field.name).cast(field.dataType) for field in _ARCHIVE)
        )
    ) as new_records:
        if (max_id := new_records.agg(F.max("record_id")).first()[0]) is not None:
            _write_next_id_marker(spark, path, max_id + 1)
            writer = new_records.repartition(*_CAPTURE).write.option(
                "maxRecordsPerFile", 0
            )
            writer.parquet(path, mode="append", partitionBy="captured_day")
    return spark.read.schema(_ARCHIVE).parquet(path)


def _with_captured_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("captured_day", utc_day("captured_at"))


def _write_next_id_marker(spark: SparkSession, path: str, next_id: int) -> None:
    touch(spark, join_path(path, "_next_id", str(next_id)))


def _first_free_id(records: DataFrame) -> int:
    """Return the first ID of the highest free range that directly follows a used range.

    The result exceeds all existing IDs unless the highest possible range is already in use.
    """
    used_ranges = records.select(
        F.shiftright("record_id", _ID_RANGE_BITS).alias("range")
    ).distinct()
    free_ranges = used_ranges.select((F.col("range") + 1).alias("range")).subtract(
        used_ranges
    )
    max_free_range = (
        free_ranges.filter(F.col("range") < 2 ** (63 - _ID_RANGE_BITS))
        .agg(F.max("range"))
        .first()[0]
    )
    return (max_free_range or 0) << _ID_RANGE_BITS


def flight_logbook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``logbook`` table, with one row per flight in the archive, live list or position feed.

    Each field independently takes its latest known value, with ties broken by smallest value. ``disputed``
    lists the fields that had conflicting values.
    """

    def read_observations(source_flag: str, table: str, time_column: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        values = (
            (null_if_missing(name) if name in df.columns else F.lit(None)).alias(name)
            for name in _LOGGED
        )
        return df.select(
            "flight_id",
            F.lit(source_flag).alias("source"),
            F.col(time_column).alias("time"),
            *values,
        )

    def flag_conflict(name: str) -> Column:
        return F.when(F.min(name) != F.max(name), name)

    # Deduplicate observations with a hash aggregation first, since aggregating string values requires a sort.
    versions = (
        reduce(
            DataFrame.union,
            (
                read_observations(source_flag, *source)
                for source_flag, source in _SOURCES.items()
            ),
        )
        .groupBy("flight_id", "source", *_LOGGED)
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )
    flights = versions.groupBy("flight_id").agg(
        *(
            F.bool_or(F.col("source") == source_flag).alias(source_flag)
            for source_flag in _SOURCES
        ),
        F.min("first").alias("first_seen_at"),
        F.max("last").alias("last_seen_at"),
        *(most_frequent(name, to_epoch("last")).alias(name) for name in _LOGGED),
        F.array_compact(F.array(*map(flag_conflict, sorted(_LOGGED)))).alias(
            "disputed"
        ),
    )

    countries = read_table(spark, data_dir, "airlines").select(
        "airline_icao", null_if_missing("country_code")
    )
    continents = read_table(spark, data_dir, "airports").select(
        "airport_iata", continent_of(null_if_missing("timezone_name"))
    )
    for lookup_table, join_key, name in (
        (countries, "airline_icao", "airline_country_code"),
        (continents, ORIGIN, "origin_continent"),
        (continents, DESTINATION, "destination_continent"),
    ):
        flights = flights.join(
            lookup_table.toDF(join_key, name), join_key, "left"
        ).select(*flights.columns, name)
    return write_table(flights, resolve_output_folder(spark, output_dir, "logbook"))
