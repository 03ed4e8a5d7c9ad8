"""Joins that are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import HOUR, floor_to
from skytally.operators.sequences import with_previous
from skytally.sources.tables import materialize

# In an as-of join, keys with more versions than this are bucketed into time slots.
_VERSIONS_PER_SLOT = 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, keeping Spark's skew join optimization applicable.

    Adaptive execution splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A lookup just aggregated by the same keys violates
    the first condition, and a subsequent aggregation violates the second. Adding the keys' hash as an extra
    join key gives the join its own partitioning.
    """
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Left join each event to the latest version of its key where ``since <= at``.

    Both timestamps are epoch seconds, and ``versions`` must have one row per key and timestamp. Each version is
    valid until the next, which makes this a regular join that Spark can broadcast or split on skew. Keys with
    many versions are bucketed into time slots, so an event is compared only with versions that overlap its slot.
    """
    versions = materialize(versions)
    hot_key_stats = materialize(
        versions.groupBy(key)
        .agg(
            F.count("*").alias("versions"),
            F.min(since).alias("first"),
            F.max(since).alias("last"),
        )
        .filter(F.col("versions") > _VERSIONS_PER_SLOT)
        .select(key, F.struct("versions", "first", "last").alias("_history"))
    )

    def get_slot(timestamp: Column) -> Column:
        first, last, n_versions = (
            F.col(f"_history.{field}") for field in ("first", "last", "versions")
        )
        slot_width = F.ceil((last - first) * _VERSIONS_PER_SLOT / n_versions)
        return F.coalesce(
            F.floor((F.least(timestamp, last) - first) / slot_width), F.lit(0)
        )

    with_sort_keys = versions.withColumns(
        {"_age": -F.col(since), "_hour": floor_to(-F.col(since), HOUR)}
    )
    validity_intervals = (
        with_previous(with_sort_keys, [key], ["_age"], "_hour", [since])
        .withColumn("_until", F.col("previous")[since])
        .join(hot_key_stats, key, "left")
        .withColumn(
            "_version_slot",
            F.explode(F.sequence(get_slot(F.col(since)), get_slot(F.col("_until")))),
        )
        .drop("_age", "_hour", "previous", "_history")
        .withColumnRenamed(key, "_version_key")
    )
    join_condition = (
        (F.col(key) == F.col("_version_key"))
        & (F.col("_slot") == F.col("_version_slot"))
        & (F.col(at) >= F.col(since))
        & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    )
    return (
        events.join(hot_key_stats, key, "left")
        .withColumn("_slot", get_slot(F.col(at)))
        .join(validity_intervals, join_condition, "left")
        .drop("_history", "_slot", "_version_key", "_version_slot", "_until")
    )
