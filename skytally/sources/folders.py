"""Path and working directory utilities for any file system Spark is configured to use."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return join_path(
        get_shared_folder(spark), "skytally", f"{prefix}-{uuid.uuid4().hex}"
    )


def create_session_folder(spark: SparkSession) -> str:
    """Create a scratch folder on shared storage that is deleted when the application exits."""
    folder = make_unique_path(spark, "scratch")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path on shared storage and delete it when the context exits."""
    folder = make_unique_path(spark, "scratch")
    cleanup = make_folder_cleanup(spark, folder)
    try:
        yield folder
    finally:
        cleanup()


def make_folder_cleanup(spark: SparkSession, owned_folder: str) -> Callable[[], bool]:
    """Return a callback that recursively deletes a folder. Use only for folders the caller creates."""
    file_system, path = _resolve_hadoop_path(spark, owned_folder)
    return lambda: file_system.delete(path, True)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, *segments: str
) -> str:
    """Return a job's output path under ``output_dir``, which defaults to a unique path on shared storage."""
    return join_path(output_dir or make_unique_path(spark, "output"), *segments)


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a local path or URI."""
    return posixpath.join(str(folder), *segments)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted paths under ``folder`` that match a glob, or an empty list if the folder does not exist."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def count_paths(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths :func:`find_paths` would return, without fetching each one from the JVM."""
    return len(_glob_status(spark, folder, pattern))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Creation is atomic, so the file can serve as a commit marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, glob = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return file_system.globStatus(glob) or ()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
