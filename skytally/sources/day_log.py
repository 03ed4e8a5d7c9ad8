"""Append-only Parquet table with micro-batch writes and time-range lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.columns import all_of
from skytally.functions.times import from_epoch, utc_day
from skytally.sources.folders import find_paths
from skytally.sources.tables import empty_table, read_parts, overwrite_partitions


class DayPartitionedLog:
    """Log partitioned as ``day=<date>/batch=<id>`` by ``event_time``, an expression in epoch seconds.

    Writes are idempotent because a retried batch overwrites its own partitions. Lookups scan only the
    requested days, so their cost does not grow with the age of the log.
    """

    def __init__(self, path: str, event_time: Column):
        self._path = path
        self._time = event_time

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and return a DataFrame backed by the written files."""
        partitioned = rows.withColumns(
            {"day": _epoch_to_date(self._time), "batch": F.lit(batch_id)}
        )
        overwrite_partitions(partitioned, self._path, ["day", "batch"])
        spark = rows.sparkSession
        return read_parts(
            spark,
            self._path,
            find_paths(spark, self._path, f"day=*/batch={batch_id}"),
            rows.schema,
        )

    def append_new(
        self, batch_id: int, rows: DataFrame, dedup_keys: Sequence[str]
    ) -> DataFrame:
        """Deduplicate against earlier batches, then :meth:`append`. ``rows`` must already be distinct."""
        if batch_id > 0:
            time_ranges = rows.select(
                self._time.alias("since"), self._time.alias("until")
            )
            existing = self.earlier(batch_id, time_ranges, rows.schema)
            rows = rows.join(existing, list(dedup_keys), "left_anti").select(
                *rows.columns
            )
        return self.append(batch_id, rows)

    def earlier(
        self, batch_id: int, time_ranges: DataFrame, schema: StructType
    ) -> DataFrame:
        """Return rows from earlier batches within ``time_ranges`` (``since`` to ``until``, inclusive).

        Any other columns in ``time_ranges`` are used as join keys. Without join keys, the result may also
        include rows that fall between the ranges.
        """
        spark = time_ranges.sparkSession
        days = _collect_date_ranges(time_ranges) if batch_id > 0 else []
        if not days:
            return empty_table(spark, schema)
        folders = find_paths(
            spark,
            self._path,
            "day={" + ",".join(str(day.date) for day in days) + "}/batch=*",
        )
        partition_paths = [
            folder for folder in folders if int(folder.rpartition("=")[2]) < batch_id
        ]
        in_range = self._time.between(
            min(day.since for day in days), max(day.until for day in days)
        )
        existing = read_parts(spark, self._path, partition_paths, schema).filter(
            in_range
        )
        join_keys = [
            name for name in time_ranges.columns if name not in ("since", "until")
        ]
        if not join_keys:
            return existing
        time_ranges = time_ranges.withColumnsRenamed(
            {key: f"wanted_{key}" for key in join_keys}
        )
        keys_match = all_of(F.col(key) == F.col(f"wanted_{key}") for key in join_keys)
        return existing.join(
            time_ranges,
            keys_match & self._time.between(time_ranges["since"], time_ranges["until"]),
            "left_semi",
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows in the log."""
        return read_parts(
            spark, self._path, find_paths(spark, self._path, "day=*"), schema
        )


def _epoch_to_date(seconds: Column) -> Column:
    return utc_day(from_epoch(seconds))


def _collect_date_ranges(time_ranges: DataFrame) -> list:
    dates = F.explode(
        F.sequence(_epoch_to_date(F.col("since")), _epoch_to_date(F.col("until")))
    )
    by_date = time_ranges.withColumn("date", dates).groupBy("date")
    return by_date.agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    ).collect()
