"""Time-based train/test split, so that models are evaluated on a held-out day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName
from skytally.functions.times import utc_day
from skytally.plans.flights import read_latest_flights
from skytally.sources.tables import read_table


def split_flights(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName, **named_columns: Column
) -> DataFrame:
    """Return ``read_latest_flights`` with an ``is_test`` flag for flights captured on the archive's last day."""
    last_day = (
        read_table(spark, data_dir, "flight_records")
        .agg(utc_day(F.max("captured_at")))
        .first()[0]
    )
    flights = read_latest_flights(spark, data_dir, *columns, **named_columns)
    return flights.withColumn(
        "is_test", utc_day("captured_at") == F.lit(last_day)
    ).drop("captured_at")
