"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.catalog import JOBS
from skytally.plans.reports import (
    read_archived_flights,
    leading_airline,
    longest_route,
    mean_routes,
)
from skytally.sources.schemas import FLIGHT_RECORDS
from tests.support import (
    get_physical_plan,
    record,
    make_report,
    collect_sorted_tuples,
    write_tables,
)


def get_scanned_fields(df):
    """Return the names of all fields read by the plan's scans, including nested fields."""
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(df)))
        )
    )


def get_shuffled_columns(df):
    """Return the input column names of each shuffle, in execution order."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_avoid_cartesian_products_and_row_at_a_time_udfs(
    spark, awkward, monkeypatch, name
):
    """Check the plans of the job's result and of every DataFrame it writes, including each iteration."""
    df_class, plans = type(spark.range(0)), []
    get_original_writer = df_class.write.fget

    def recording_writer(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return get_original_writer(df)

    monkeypatch.setattr(df_class, "write", property(recording_writer))
    plans.append(get_physical_plan(JOBS[name](spark, awkward)))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|Coalesce 1", " ".join(plans)
    )


def test_cleaning_does_not_block_predicate_pushdown(spark, awkward):
    report_df = leading_airline(read_archived_flights(spark, awkward))
    assert get_scanned_fields(report_df) == {"airline_icao", "on_ground"}
    assert re.search(r"PushedFilters: .*\(on_ground,0\)", get_physical_plan(report_df))


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_route_distance_prunes_trail_schema_to_coordinates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    required_fields = {
        "on_ground",
        "origin_airport_timezone_name",
        "trail",
        "lat",
        "lng",
    }
    assert (
        get_scanned_fields(mean_routes(read_archived_flights(spark, data_dir)))
        == required_fields
    )
    avg_routes_df = JOBS["avg_route_by_known_continent"](spark, data_dir)
    assert get_scanned_fields(avg_routes_df) == required_fields | {
        "flight_id",
        "captured_at",
        "record_id",
    }


def test_longest_route_avoids_shuffle_on_large_archive(spark, awkward):
    longest_df = longest_route(read_archived_flights(spark, awkward))
    assert "TakeOrderedAndProject" in get_physical_plan(longest_df)
    assert get_shuffled_columns(longest_df) == []


def test_avg_route_shuffles_distance_instead_of_trail_on_large_archive(spark, awkward):
    avg_routes_df = JOBS["avg_route_by_known_continent"](spark, awkward)
    assert get_shuffled_columns(avg_routes_df)[0] == {
        "flight_id",
        "captured_at",
        "record_id",
        "continent",
        "route_distance",
    }
    assert "row_number(), 1, Partial" in get_physical_plan(avg_routes_df)


def test_merge_trails_shuffles_captures_once_without_exploding_points(spark, tmp_path):
    records = [
        record(record_id, trail=[{"ts": 0, "lat": 0.0, "lng": 0.0}])
        for record_id in range(1000)
    ]
    merged_df = JOBS["merge_flight_trails"](
        spark, write_tables(tmp_path, flight_records=records)
    )
    required_fields = {"flight_id", "captured_at", "record_id", "ts", "lat", "lng"}
    assert get_shuffled_columns(merged_df) == [required_fields]
    assert get_scanned_fields(merged_df) == required_fields | {"trail"}


def test_assemble_trails_shuffles_once_without_hash_aggregate(spark, tmp_path):
    reports = [make_report(i, f"f{i // 2}", i) for i in range(2000)]
    trails_df = JOBS["assemble_trails"](
        spark, write_tables(tmp_path, position_reports=reports)
    )
    assert get_shuffled_columns(trails_df) == [
        {"flight_id", "ts", "report_id", "alt", "hd", "lat", "lng", "spd"}
    ]
    assert not re.search(r"\bHashAggregate", get_physical_plan(trails_df))


def test_results_and_plan_do_not_depend_on_row_group_count(spark, tmp_path):
    extreme_ts_trail = [{"alt": 0.0, "ts": ts} for ts in (-(2**62) - 9, 0, 2**62 + 9)]
    records = [
        record(1, "f", trail=extreme_ts_trail),
        record(2, "f", 60, trail=[{"alt": 0.0, "ts": ts} for ts in (30, 0)]),
    ]
    table = pa.Table.from_pylist(records * 8, to_arrow_schema(FLIGHT_RECORDS))
    results = []
    for rows_per_group in (16, 1):
        pq.write_table(
            table, tmp_path / "flight_records.parquet", row_group_size=rows_per_group
        )
        phases_df = JOBS["flight_phase_durations"](spark, str(tmp_path))
        results.append(
            (get_shuffled_columns(phases_df), collect_sorted_tuples(phases_df))
        )
    assert results == 2 * [
        (
            [{"flight_id", "captured_at", "record_id", "phases"}],
            [("f", 30, 0, 0, 0, 0.0)],
        )
    ]


def test_global_route_sort_spreads_duplicates_across_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        record(record_id, on_ground="0") for record_id in [0] * 4000 + list(range(4000))
    ]
    routes_df = JOBS["active_route_distances"](
        spark, write_tables(tmp_path, flight_records=records)
    )
    partition_sizes = Counter(collect_sorted_tuples(routes_df, F.spark_partition_id()))
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 2000
