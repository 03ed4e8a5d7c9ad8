"""Tests that compare the skew-resistant operators with brute-force results."""

import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.functions.geo import great_circle_km
from skytally.operators.grouping import summarize_per_key
from skytally.operators.joins import join_as_of, join_lookup
from skytally.operators.proximity import join_neighbours, spatial_axes
from skytally.operators.ranking import top_n_with_ties
from skytally.operators.sequences import (
    exact_percentiles,
    with_range_blocks,
    with_previous,
)
from tests.support import assert_same_rows, distance_km, collect_sorted_tuples


def test_top_n_keeps_ties(spark):
    counts_df = spark.createDataFrame(
        [("g", n) for n in (5, 4, 3, 3, 2)], "key string, n int"
    )
    assert collect_sorted_tuples(
        top_n_with_ties(counts_df, ["key"], "n", ranks=3), "n", "rank"
    ) == [(3, 3), (3, 3), (4, 2), (5, 1)]


@pytest.mark.parametrize("hot", [7, None])
def test_summarize_per_key_handles_hot_null_and_regular_keys(spark, hot):
    def count_distinct_times(df):
        return df.distinct().groupBy("key").count()

    rows = [(key, t % 3) for key in [None, *range(400)] for t in range(10)] + [
        (hot, t % 50) for t in range(1000)
    ]
    counts_df = summarize_per_key(
        spark.createDataFrame(rows, "key int, t int"), "key", count_distinct_times
    )
    assert_same_rows(
        collect_sorted_tuples(counts_df),
        list(Counter(key for key, _ in set(rows)).items()),
    )


@pytest.mark.parametrize("every, weight", [(5, 1), (500, 125)])
def test_hot_key_with_20_percent_of_weight_spans_multiple_partitions(
    spark, every, weight
):
    def count_partitions(df):
        return (
            df.select("key", F.spark_partition_id()).distinct().groupBy("key").count()
        )

    is_hot = F.col("id") % every == 0
    skewed_df = spark.range(8000, numPartitions=4).withColumn(
        "key", F.when(is_hot, -1).otherwise(F.col("id") % 999)
    )
    partition_counts = dict(
        collect_sorted_tuples(
            summarize_per_key(
                skewed_df, "key", count_partitions, F.when(is_hot, weight).otherwise(1)
            )
        )
    )
    assert partition_counts.pop(-1) == 4
    assert Counter(partition_counts.values())[1] > 0.9 * len(partition_counts)


def test_summarize_per_key_scales_partitions_with_input_size_and_session_config(spark):
    session = spark.newSession()

    def get_num_partitions(num_rows):
        counts_df = summarize_per_key(
            session.range(num_rows), "id", lambda df: df.groupBy("id").count()
        )
        return counts_df.rdd.getNumPartitions()

    session.conf.set("spark.sql.shuffle.partitions", "4")
    assert [get_num_partitions(num_rows) for num_rows in (1000, 50_000, 1_000_000)] == [
        1,
        3,
        8,
    ]
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "10")
    assert get_num_partitions(1_000_000) == 20


def test_previous_row_is_found_across_blocks_and_gaps(spark):
    rng = random.Random(1)
    series = {
        key: sorted(rng.sample(range(-2000, 2000), size))
        for key, size in enumerate([1, 2, 30, 600])
    }
    df = spark.createDataFrame(
        [(key, t) for key, times in series.items() for t in times], "key int, t int"
    )
    add_previous = partial(
        with_previous,
        df.withColumn("block", F.floor(F.col("t") / 50)),
        ["key"],
        ["t"],
        "block",
        ["t"],
    )
    expected = [
        (key, t, prev_t)
        for key, times in series.items()
        for t, prev_t in zip(times, [None, *times])
    ]
    assert collect_sorted_tuples(add_previous(), "key", "t", "previous.t") == expected
    expected_gaps = [
        (key, t, prev_t)
        for key, t, prev_t in expected
        if prev_t is not None and t - prev_t > 9
    ]
    assert (
        collect_sorted_tuples(
            add_previous(keep=F.col("t") - F.col("previous.t") > 9),
            "key",
            "t",
            "previous.t",
        )
        == expected_gaps
    )


def test_range_blocks_split_hot_key_with_identical_timestamps(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = (
        spark.range(8000)
        .withColumns({"key": F.lit("hot"), "t": F.lit(0)})
        .repartition(5)
    )
    blocks_df = with_range_blocks(skewed_df, ["key"], ["t", "id"])
    actual = collect_sorted_tuples(
        with_previous(blocks_df, ["key"], ["t", "id"], "block", ["id"]),
        "id",
        "previous.id",
        "block",
    )
    assert [row[:2] for row in actual] == list(enumerate([None, *range(7999)]))
    assert max(Counter(row[2] for row in actual).values()) < 2000


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "two": [-1.0, 1e12],
        "ties": [float(rng.randrange(-2, 3)) for _ in range(101)],
        "narrow": [1000 + rng.random() for _ in range(500)],
        "wide": [rng.gauss(0, 1e4) for _ in range(500)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual_df = exact_percentiles(
        spark.createDataFrame(rows, "key string, v double"), ["key"], "v", quantiles
    )
    expected = [
        (key, len(v), *np.quantile(v, list(quantiles.values())).tolist())
        for key, v in groups.items()
    ]
    assert_same_rows(collect_sorted_tuples(actual_df), expected)


def test_as_of_join_with_short_long_and_skewed_histories(spark):
    rng = random.Random(3)
    histories = {
        "none": [],
        "short": [100, 5000],
        "long": rng.sample(range(10_000), 700),
        "dense": list(range(3000, 3100)),
        "lopsided": [-(10**9), *range(500, 560)],
    }
    events = [
        (key, t)
        for key, times in histories.items()
        for t in [*rng.sample(range(-50, 11_000), 200), *times]
    ]
    joined_df = join_as_of(
        spark.createDataFrame(events, "key string, t long"),
        spark.createDataFrame(
            [(key, t) for key, times in histories.items() for t in times],
            "key string, since long",
        ),
        key="key",
        at="t",
        since="since",
    )
    expected = [
        (key, t, max((s for s in histories[key] if s <= t), default=None))
        for key, t in events
    ]
    assert_same_rows(collect_sorted_tuples(joined_df, "key", "t", "since"), expected)


@pytest.mark.parametrize("rows_per_slice", [7, 40])
def test_join_neighbours_handles_dense_cells_pole_and_antimeridian(
    spark, rows_per_slice
):
    rng = random.Random(4)
    coords = [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(120)]
    coords += [
        (rng.uniform(-0.1, 0.1), (rng.uniform(-0.1, 0.1)) % 360 - 180)
        for _ in range(120)
    ]
    coords += [(rng.uniform(45, 45.02), rng.uniform(45, 45.1)) for _ in range(150)]
    points_df = spark.createDataFrame(
        [(i, *coord) for i, coord in enumerate(coords)],
        "id int, lat double, lng double",
    )
    is_within_radius = (
        great_circle_km("own.lat", "own.lng", "other.lat", "other.lng") <= 5
    )
    pairs_df = join_neighbours(
        points_df, spatial_axes("lat", "lng", 5, 12), is_within_radius, rows_per_slice
    )
    expected = [
        (i, j)
        for i, a in enumerate(coords)
        for j, b in enumerate(coords)
        if distance_km(*a, *b) <= 5
    ]
    assert collect_sorted_tuples(pairs_df, "own.id", "other.id") == expected


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    weighted_sum = F.sum(F.col("id") * F.col("count"))
    result_df = (
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(weighted_sum)
    )
    ids_by_key = defaultdict(list)
    for row_id in range(60_000):
        ids_by_key[0 if row_id % 10 else row_id].append(row_id)
    assert dict(result_df.collect()) == {
        key: sum(ids) * len(ids) for key, ids in ids_by_key.items()
    }
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
