"""Keyed merge-on-read Parquet table with batched upserts and deletes."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.operators.ranking import first_per_key
from skytally.sources.folders import join_path, find_paths, touch
from skytally.sources.tables import read_parts, write_table_with_cleanup

# Retain superseded versions for this many batches so that in-progress reads can finish.
_BATCHES_OF_GRACE = 3


class MergedTable:
    """Table with one row per key, where each batch is applied atomically and exactly once.

    Each batch writes only its changed rows to a new version folder, followed by a commit marker. Readers take
    the latest row per key across committed versions, or aggregate the rows with ``combine`` if provided, so an
    interrupted batch leaves the table unchanged. Concurrent writers are not supported.

    Compaction is tiered: every ``compact_every``-th version compacts those written since the last compaction,
    and compacted versions are merged in the same way. Read and write amplification therefore grow only
    logarithmically with the number of batches. With ``compact_every=1``, every version is a full snapshot.
    A writer deletes only the superseded versions that it wrote itself.

    If the ``day`` expression is provided, each version is partitioned by it to allow partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 8,
        day: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._columns = StructType.fromDDL(schema).names
        self._partitions = {} if day is None else {"day": day}
        self._stored_schema = StructType.fromDDL(
            f"{schema}, removed boolean, version bigint, day date"
        )
        self._key = list(key)
        self._compact_every = compact_every
        self._combine = combine
        self._merged: list[str] | None = None
        self._removers: dict[int, Callable[[], object]] = {}

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first. A writer lists the commit markers only once."""
        if self._merged is not None:
            return self._merged
        return [
            posixpath.basename(marker).partition("_")[2]
            for marker in find_paths(self._spark, self._path, "_merged/*")
        ]

    def read(
        self, matching: DataFrame | None = None, days: Column | bool = True
    ) -> DataFrame:
        """Read the table as of the last committed batch.

        ``matching`` contains a subset of the key columns and filters the scanned rows with a semi join.
        ``days`` is a partition filter on ``day``. If it matches a row of a requested key, it must also match
        all later rows of that key.
        """
        versions = self._versions_in_use(len(self.batches()))
        stored = self._stored(versions).filter(F.lit(days))
        if matching is not None:
            stored = stored.join(matching, matching.columns, "left_semi")
        current = self._current(stored) if len(versions) > 1 else stored
        return current.filter(~F.col("removed")).select(*self._columns)

    def merge(
        self, batch: int | str, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key, and delete keys in ``replacing`` but not in ``rows``.

        Does nothing if the batch is already committed.
        """
        self._merged = self.batches()
        if str(batch) in self._merged:
            return
        version = len(self._merged) + 1
        partition_columns = [
            expr.alias(name) for name, expr in self._partitions.items()
        ]
        changes = rows.select(
            *self._columns, F.lit(False).alias("removed"), *partition_columns
        )
        output_columns = changes.columns
        if version > 1 and replacing is not None:
            tombstones = replacing.select(
                *self._key, F.lit(True).alias("removed"), *partition_columns
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        active_versions = self._versions_in_use(version)
        versions_to_compact = [
            v for v in self._versions_in_use(version - 1) if v not in active_versions
        ]
        if versions_to_compact:
            changes = changes.withColumn("version", F.lit(version))
            changes = self._current(
                self._stored(versions_to_compact).unionByName(
                    changes, allowMissingColumns=True
                )
            )
        if active_versions == [version]:
            changes = changes.filter(~F.col("removed"))
        self._removers[version] = write_table_with_cleanup(
            changes.select(*output_columns),
            self._folder(version),
            list(self._partitions),
        )
        touch(self._spark, join_path(self._path, "_merged", f"{version:010d}_{batch}"))
        self._merged.append(str(batch))
        self._remove_superseded(version)

    def _remove_superseded(self, version: int) -> None:
        retained_versions = range(max(version - _BATCHES_OF_GRACE, 1), version + 1)
        for expired_version in set(self._removers).difference(
            *map(self._versions_in_use, retained_versions)
        ):
            self._removers.pop(expired_version)()

    def _versions_in_use(self, version: int) -> list[int]:
        """Return the versions that make up the table as of ``version``, newest first."""
        versions = []
        while version:
            versions.append(version)
            span = version if self._compact_every == 1 else 1
            while span < version and version % (span * self._compact_every) == 0:
                span *= self._compact_every
            version -= span
        return versions

    def _folder(self, version: int) -> str:
        return join_path(self._path, f"version={version}")

    def _stored(self, versions: Sequence[int]) -> DataFrame:
        return read_parts(
            self._spark,
            self._path,
            list(map(self._folder, versions)),
            self._stored_schema,
        )

    def _current(self, stored: DataFrame) -> DataFrame:
        if self._combine:
            return self._combine(stored).withColumn("removed", F.lit(False))
        return first_per_key(stored, self._key, [F.desc("version"), "removed"])
