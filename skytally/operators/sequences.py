"""Order-dependent operations that scale to skewed keys.

A standard window sorts all rows for a key in one task. These operators split the sort range into blocks, such
as hours. Each block is sorted independently, and only its first and last rows are used to link it to the others.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale resolution: values whose relative difference exceeds about 1 / this number fall in different blocks.
_BLOCKS_PER_LOG_UNIT = 1000


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row.

    ``order`` must be unique within a key, and the ``block`` column must be non-decreasing in that order. ``keep``
    is an optional filter that may reference ``previous``. Most non-matching rows are dropped before the
    cross-block window.
    """
    keep = F.lit(True) if keep is None else keep
    block_window = Window.partitionBy(*keys, block).orderBy(*order)
    previous_row = F.lag(F.struct(*columns))
    # Null for each block's first and last rows, so a key's boundary rows share a partition in the second window.
    interior_block = F.when(F.isnotnull("previous"), F.col("_next_block"))
    cross_block_window = Window.partitionBy(*keys, "_inside").orderBy(*order)
    return (
        rows.withColumns(
            {
                "previous": previous_row.over(block_window),
                "_next_block": F.lead(block).over(block_window),
            }
        )
        .withColumn("_inside", interior_block)
        .filter(F.isnull("_inside") | keep)
        .withColumn(
            "previous", F.coalesce("previous", previous_row.over(cross_block_window))
        )
        .filter(keep)
        .drop("_next_block", "_inside")
    )


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column for :func:`with_previous` when time-based blocks could be arbitrarily large.

    Requires a shuffle to range-partition the rows into blocks of roughly equal size.
    """
    return rows.repartitionByRange(*keys, *order).withColumn(
        "block", F.spark_partition_id()
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return each key's non-null ``count`` and an exact, interpolated percentile for each named fraction.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This first counts the values in
    narrow blocks, then sorts only the blocks that contain a target position. Keys must not be null.
    """
    numeric_value = F.col(value_column).cast("double")
    block = F.floor(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _BLOCKS_PER_LOG_UNIT
    )
    value_counts = (
        rows.filter(numeric_value.isNotNull())
        .groupBy(*keys, block.alias("_block"), numeric_value.alias("_value"))
        .agg(F.count("*").alias("_size"))
    )
    positions = {
        name: (F.col("count") - 1) * fraction for name, fraction in fractions.items()
    }

    def contains_position(pos: Column) -> Column:
        return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_size"))

    key_window = Window.partitionBy(*keys)
    target_positions = F.array(
        *(round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil))
    )
    target_blocks = (
        value_counts.groupBy(*keys, "_block")
        .agg(F.sum("_size").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(key_window.orderBy("_block")) - F.col("_size"),
        )
        .withColumn("count", F.sum("_size").over(key_window))
        .filter(F.exists(target_positions, contains_position))
        .drop("_size")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*keys, "_block").orderBy("_value")
    )
    value_offset = F.col("_before") + running_count - F.col("_size")
    indexed_values = value_counts.join(target_blocks, [*keys, "_block"]).withColumn(
        "_before", value_offset
    )

    def interpolate(pos: Column) -> Column:
        low, high = (
            F.max(F.when(contains_position(round_fn(pos)), F.col("_value")))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * (pos - F.floor(pos))

    return indexed_values.groupBy(*keys, "count").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )
