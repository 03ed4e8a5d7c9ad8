"""Change detection and file pruning for incremental daily processing of the archive."""

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.times import utc_day
from skytally.sources.folders import count_paths
from skytally.sources.tables import read_parts, read_table, table_path

_INDEX_SCHEMA = (
    "file bigint, days array<struct<date: date, rows: bigint, checksum: bigint>>"
)


class DayManifest(NamedTuple):
    """A date with records, a fingerprint that changes when they change, and the files containing them."""

    date: datetime.date
    fingerprint: str
    files: tuple[int, ...]


def list_days(
    spark: SparkSession, data_dir: str, time_column: str, index_path: str
) -> list[DayManifest]:
    """Return a manifest for each day in the archive, oldest first.

    Row counts and checksums per file and day are persisted in an index at ``index_path``. Only new or modified
    files are scanned, and only two narrow columns are read. Deleted files are excluded.
    """

    def read_index() -> DataFrame:
        paths = [index_path] if count_paths(spark, index_path, "*.parquet") else []
        return read_parts(spark, index_path, paths, StructType.fromDDL(_INDEX_SCHEMA))

    listing = spark.read.load(
        table_path(data_dir, "flight_records"), "binaryFile", recursiveFileLookup=True
    )
    current = listing.select(_file_fingerprint().alias("file"))
    if new_files := [
        row.file for row in current.join(read_index(), "file", "anti").collect()
    ]:
        stats = (
            read_table(spark, data_dir, "flight_records")
            .filter(_file_fingerprint().isin(new_files))
            .groupBy(
                _file_fingerprint().alias("file"), utc_day(time_column).alias("date")
            )
            .agg(
                F.count("*").alias("rows"),
                F.sum(F.hash("record_id").cast("bigint")).alias("checksum"),
            )
            .groupBy("file")
            .agg(F.collect_list(F.struct("date", "rows", "checksum")).alias("days"))
        )
        current.filter(F.col("file").isin(new_files)).join(
            stats, "file", "left"
        ).write.parquet(index_path, "append")

    daily_stats = (
        read_index()
        .join(current, "file", "semi")
        .select("file", F.inline("days"))
        .groupBy("date")
        .agg(F.sum("rows"), F.sum("checksum"), F.collect_list("file"))
    )
    return [
        DayManifest(date, f"{date}_{row_count}_{checksum % 2**64:016x}", tuple(files))
        for date, row_count, checksum, files in sorted(daily_stats.collect())
    ]


def filter_by_days(
    records: DataFrame, time_column: str, days: Sequence[DayManifest]
) -> DataFrame:
    """Filter records to the given days, scanning only the files in their manifests."""
    dates = {day.date for day in days}
    timestamp = F.col(time_column)
    next_dates = {date + datetime.timedelta(days=1) for date in dates}
    range_filters = (
        (timestamp >= F.lit(start).cast("timestamp_ntz"))
        & (timestamp < F.lit(end).cast("timestamp_ntz"))
        for start, end in zip(sorted(dates - next_dates), sorted(next_dates - dates))
    )
    files = sorted({file for day in days for file in day.files})
    return records.filter(_file_fingerprint().isin(files) & reduce(or_, range_filters))


def _file_fingerprint() -> Column:
    """Hash the source file's path, size and modification time. Filtering on the hash lets Spark prune files."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
