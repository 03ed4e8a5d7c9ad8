"""Deduplication, ranking and most-frequent-value helpers for grouped data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order, or the first row overall if ``keys`` is empty.

    Spark applies the limit both before and after the shuffle. Each task emits at most one row per key, so
    even a heavily skewed key shuffles only a few rows.
    """
    if not keys:
        return df.orderBy(*order).limit(1)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def latest_numeric_per_key(
    df: DataFrame, keys: Sequence[str], serial: str
) -> DataFrame:
    """Return the row with the highest ``serial`` per key, assuming rows with the same serial are identical.

    Intended for DataFrames whose non-key columns are all numeric. Spark can then use hash aggregation and
    avoid the two sorts in :func:`first_per_key`.
    """
    value_columns = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.max_by(name, serial).alias(name) for name in value_columns)
    )


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical."""
    return first_per_key(df, keys, keys)


def with_rank(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Add ``rank`` by descending ``metric`` within each group, with gaps after ties. Intended for aggregated data."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(metric)))
    return df.withColumn("rank", rank.cast("bigint"))


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], metric: str, ranks: int = 1
) -> DataFrame:
    """Return each group's rows with ``rank`` up to ``ranks``, including ties. Intended for aggregated data."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(metric)))
    # Filter before casting so Spark can discard lower-ranked rows before the shuffle.
    top_rows = df.withColumn("rank", rank).filter(F.col("rank") <= ranks)
    return top_rows.withColumn("rank", F.col("rank").cast("bigint"))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate pre-counted values to the non-null one with the highest count, breaking ties by smallest value."""
    value = as_column(value)
    return F.min_by(
        value, F.when(value.isNotNull(), F.struct(-as_column(count), value))
    )
