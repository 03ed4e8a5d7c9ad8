"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_group_row_number(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add consecutive zero-based row numbers per group as ``output_col``, ordered by ``bucket_col``, ``order_cols``.

    Each bucket is sorted independently and offset by the row count of the preceding buckets, so only a group's
    bucket counts are shuffled to a single partition. The group and bucket columns must not be null. The input is
    scanned twice.
    """
    preceding_buckets = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_counts = df.groupBy(group_col, bucket_col).agg(
        F.count("*").alias(output_col)
    )
    bucket_offsets = bucket_counts.withColumn(
        output_col, F.zeroifnull(F.sum(output_col).over(preceding_buckets))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(group_col, bucket_col).orderBy(*order_cols)
        )
        - 1
    )
    return (
        df.drop(output_col)
        .join(bucket_offsets, [group_col, bucket_col])
        .withColumn(output_col, F.col(output_col) + index_in_bucket)
    )
