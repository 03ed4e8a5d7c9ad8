"""JSON Lines ingestion through a landing directory, and CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import utc_day
from skytally.functions.trails import route_km
from skytally.plans.flights import read_latest_flights
from skytally.sources.csv_files import read_csv, write_csv
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.json_objects import with_json_object
from skytally.sources.schemas import FLIGHT_RECORDS
from skytally.sources.tables import read_table, write_table

_EXPORT_TEXT_COLUMNS = (
    "airline_name",
    "aircraft_model",
    "origin_airport_name",
    "destination_airport_name",
    "status_text",
)


def write_landing_records(records: DataFrame, landing_dir: str) -> None:
    """Write raw records as JSON Lines partitioned by storage date, omitting null fields."""
    writer = records.withColumn("stored_day", utc_day("stored_at")).write.partitionBy(
        "stored_day"
    )
    writer.option("partitionOverwriteMode", "static").json(
        landing_dir, mode="overwrite", ignoreNullFields=True
    )


def load_records(spark: SparkSession, landing_dir: str, table_dir: str) -> DataFrame:
    """Load landed JSON Lines into a deduplicated table, with each record's occurrence count in ``copies``.

    Lines are parsed once with the declared schema, and unknown keys are ignored. Valid records are written to
    the ``status=loaded`` partition. Lines that are not a JSON object matching the schema, or that have no
    record ID, are quarantined unchanged in ``status=unreadable``.
    """
    lines = spark.read.text(landing_dir)
    partition_date = (
        F.col("stored_day") if "stored_day" in lines.columns else F.lit(None)
    )
    record_id = F.col("record.record_id")
    deduplicated = (
        with_json_object(lines, "value", FLIGHT_RECORDS, "record")
        .select(
            record_id.alias("id"),
            partition_date.cast("date").alias("stored_day"),
            F.when(record_id.isNull(), F.col("value")).alias("unreadable_line"),
            "record",
        )
        .groupBy("id", "stored_day", "unreadable_line")
        .agg(F.count("*").alias("copies"), F.first("record").alias("record"))
    )
    status = F.when(F.col("id").isNull(), "unreadable").otherwise("loaded")
    classified = deduplicated.select(
        "record.*", "stored_day", "copies", "unreadable_line", status.alias("status")
    )
    output_table = write_table(classified, table_dir, ["status"])
    return output_table.filter(F.col("status") == "loaded").drop(
        "unreadable_line", "status"
    )


def load_landed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive to ``landing`` as JSON Lines and load it into the ``loaded_records`` table.

    Returns the fields most likely to be corrupted by a text round trip: numeric-looking IDs, free text,
    timestamps and trails. The stored table contains all fields.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    landing_dir = join_path(output_dir, "landing")
    write_landing_records(read_table(spark, data_dir, "flight_records"), landing_dir)
    return load_records(
        spark, landing_dir, join_path(output_dir, "loaded_records")
    ).select(
        "record_id",
        "stored_day",
        "copies",
        "flight_id",
        "captured_at",
        "ground_speed",
        "status_text",
        "time_details",
        "trail",
    )


def export_flights_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all flights with their route distance to ``flights_csv``, partitioned by day, and read them back.

    Large partitions are split across multiple tasks and files, while small ones are written as a single file.
    A rerun overwrites the entire export.
    """
    path = resolve_output_folder(spark, output_dir, "flights_csv")
    flights = read_latest_flights(
        spark, data_dir, *_EXPORT_TEXT_COLUMNS, route_distance=route_km()
    ).select(
        "flight_id",
        utc_day("captured_at").alias("captured_day"),
        *_EXPORT_TEXT_COLUMNS,
        "route_distance"
    )
    write_csv(
        flights.hint("rebalance", "captured_day"), path, partition_by=["captured_day"]
    )
    return read_csv(spark, path, flights.schema)
