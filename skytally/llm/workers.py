"""Helpers for running the operators' NumPy code in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skytally.sources.folders import join_path, create_session_folder, write_file

Batches = Iterator[pa.RecordBatch]

_shipped_applications = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it is importable even if not installed there."""
    sc = spark.sparkContext
    if sc in _shipped_applications:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files("skytally"), "skytally"):
            archive.writestr(name, source)
    sc.addPyFile(
        write_file(
            spark,
            join_path(create_session_folder(spark), "skytally-workers.zip"),
            buffer.getvalue(),
        )
    )
    _shipped_applications.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
