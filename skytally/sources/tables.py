"""Utilities for reading input tables and writing Parquet tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from skytally.sources.folders import (
    join_path,
    count_paths,
    escape_glob,
    make_folder_cleanup,
    scratch_folder,
    create_session_folder,
)
from skytally.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table_name>.parquet`` using its declared schema.

    Files may be nested in subfolders. ``column=value`` folders supply partition columns; other names are ignored.
    """
    schema = TABLE_SCHEMAS[table_name]
    path = table_path(data_dir, table_name)
    reader = spark.read.schema(schema)
    if _is_partitioned(spark, path, schema):
        return reader.parquet(path).select(*schema.names)
    return reader.parquet(path, recursiveFileLookup=True)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    schema = TABLE_SCHEMAS[table_name]
    path = table_path(data_dir, table_name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_partitioned(spark, path, schema):
        return reader.parquet(path).select(*schema.names)
    # A non-glob source path must be a folder; a glob with one alternative also matches a single file.
    return reader.parquet(
        join_path(escape_glob(data_dir), f"{{{table_name}.parquet}}"),
        recursiveFileLookup=True,
    )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return join_path(data_dir, f"{table_name}.parquet")


def _is_partitioned(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Whether a table begins with ``column=value`` folders. Spark cannot find them below other folders."""
    if count_paths(spark, path, "*=*"):
        return True
    if count_paths(spark, path, "{*,*/*,*/*/*}/{" + ",".join(schema.names) + "}=*"):
        raise ValueError(
            f"{path} has column=value folders below other folders; their column would be read as null."
        )
    return False


def read_parts(
    spark: SparkSession,
    base_path: str,
    partition_paths: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Read the given partitions of a Parquet table without listing the others."""
    if not partition_paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*partition_paths)
        .select(*schema.names)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).filter("false")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame backed by the written files."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.select(*rows.columns) if partition_by else stored


def write_table_with_cleanup(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Callable[[], bool]:
    """Like :func:`write_table`, but return a callback that deletes the written table."""
    write_table(rows, path, partition_by)
    return make_folder_cleanup(rows.sparkSession, path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to avoid recomputation.

    The copy survives executor loss and gives Spark accurate size statistics for planning broadcast joins. It is
    deleted when the application exits.
    """
    return write_table(rows, create_session_folder(rows.sparkSession))


@contextmanager
def temporary_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the copy is deleted when the context exits and cannot be read afterwards."""
    with scratch_folder(rows.sparkSession) as folder:
        yield write_table(rows, folder, partition_by)


class IterationCheckpoint(ExitStack):
    """Checkpoint loop state to shared storage on each iteration so that it survives executor loss.

    Each checkpoint is deleted once the next is written, and the last one when the context exits.
    """

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint, which may be derived from the current one."""
        with self.pop_all():
            return self.enter_context(temporary_table(rows))

    def store_measured(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Like :meth:`store`, but also return the values of ``aggregates``, observed in the same job."""
        observation = Observation()
        metrics = [
            aggregate.alias(f"value_{index}")
            for index, aggregate in enumerate(aggregates)
        ]
        return self.store(rows.observe(observation, *metrics)), list(
            observation.get.values()
        )
