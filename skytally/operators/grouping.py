"""Run several aggregations on a single shuffle, without sending all rows of a hot key to one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Below this row count (roughly 1 MB), a separate task and output file are not worth the overhead.
_MIN_ROWS_PER_TASK = 20_000


def summarize_per_key(
    df: DataFrame,
    key: str,
    summarize: Callable[[DataFrame], DataFrame],
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``summarize(df)`` on a shared shuffle. All of its aggregations must include ``key`` in their grouping.

    Spark would otherwise shuffle for each set of grouping columns, so the input is repartitioned once by ``key``.
    Each task then runs several aggregations at once, so twice the session's shuffle partition count is used.

    Eagerly runs a job to measure partition sizes. ``weight`` is the number of rows that ``summarize`` generates
    from an input row and must not be null. Partitions over twice the mean size use Spark's regular shuffles instead,
    which partially aggregate and distribute a hot key's rows before the final aggregation.
    """
    n_partitions = 2 * _shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(F.hash(key), F.lit(n_partitions))
    partition_sizes = dict(df.groupBy(partition_id).agg(F.sum(F.lit(weight))).collect())
    total_size = sum(partition_sizes.values())
    skewed_partitions = [
        index
        for index, size in partition_sizes.items()
        if size > 2 * total_size / n_partitions
    ]
    is_skewed = partition_id.isin(skewed_partitions)
    n_tasks = min(n_partitions, 1 + total_size // _MIN_ROWS_PER_TASK)
    summaries = summarize(df.filter(~is_skewed).repartition(n_tasks, key))
    return (
        summaries.unionByName(summarize(df.filter(is_skewed)))
        if skewed_partitions
        else summaries
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count, before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
