"""Streaming jobs produce the same tables regardless of input batching, ordering or failures."""

import random
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.errors import StreamingQueryException

from skytally.catalog import JOBS
from skytally.sources import day_log, merged_table
from skytally.streaming.results import read_result
from tests.awkward import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    append_input_file,
    corrupt_files,
    make_report,
    get_reference_sql,
    fail_on_calls,
    collect_sorted_tuples,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
JOBS_WITH_LOOKUPS = [
    "stream_active_flights_by_airline",
    "stream_route_distance",
    "stream_takeoffs_and_landings",
    "stream_tracking_sessions",
]
TIME_COLUMNS = {
    "flight_records": "stored_at",
    "live_flights": "captured_at",
    "detail_responses": "fetched_at",
    "position_reports": "seen_at",
}


def split_into_files(rows, time_column, num_files):
    """Split rows into time-ordered files, assigning about 20% to a random file to simulate out-of-order data."""
    rng = random.Random(5)
    parts = [[] for _ in range(num_files)]
    for index, row in enumerate(sorted(rows, key=lambda row: row[time_column])):
        parts[
            (
                rng.randrange(num_files)
                if rng.random() < 0.2
                else index * num_files // len(rows)
            )
        ].append(row)
    return parts


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_batching_out_of_order_data_failures_and_replays(
    spark, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables(seed=4)
    parts_by_table = {
        table: split_into_files(tables[table], time_column, 4)
        for table, time_column in TIME_COLUMNS.items()
    }
    data_dir = write_tables(
        tmp_path / "in",
        **tables | {table: parts[0] for table, parts in parts_by_table.items()},
    )
    output_dir = tmp_path / "out"

    def run_job():
        return JOBS[name](spark, data_dir, str(output_dir), files_per_batch=1)

    assert_matches_sql(run_job(), data_dir, get_reference_sql(JOBS[name]))
    for table, parts in parts_by_table.items():
        for part in (parts[3], parts[1], parts[2]):
            append_input_file(data_dir, table, part)

    fail_on_calls(monkeypatch, merged_table, "touch", 1, 3)
    fail_on_calls(monkeypatch, day_log, "read_parts", 2)
    fail_before_commit(monkeypatch, JOBS[name], batch=2)
    failure_count = 0
    while True:
        try:
            result_df = run_job()
            break
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
            failure_count += 1
    assert failure_count >= 2
    assert_matches_sql(result_df, data_dir, get_reference_sql(JOBS[name]))

    for late_reports_dir in output_dir.glob("*/late_reports"):
        late_reports_df = spark.read.parquet(str(late_reports_dir)).drop("day", "batch")
        late_reports_sql = "SELECT DISTINCT * FROM position_reports WHERE received_at > seen_at + INTERVAL 30 MINUTE"
        assert_matches_sql(late_reports_df, data_dir, late_reports_sql)


def fail_before_commit(monkeypatch, job, batch):
    """Inject one failure after the given micro-batch's output is fully written but before Spark commits the batch."""
    original_run_batches = job.__globals__["run_batches"]
    batches_to_fail = {batch}

    def patched_run_batches(folder, poll_seconds, results, *others):
        def process_then_fail(batch_df, batch_id):
            results.process(batch_df, batch_id)
            if batch_id in batches_to_fail:
                batches_to_fail.clear()
                raise Stopped

        original_run_batches(
            folder, poll_seconds, results._replace(process=process_then_fail), *others
        )

    monkeypatch.setattr(f"{job.__module__}.run_batches", patched_run_batches)


def run_in_two_batches(spark, tmp_path, job_name, first_batch, second_batch, **tables):
    data_dir = write_tables(tmp_path / "in", position_reports=first_batch, **tables)
    first_result = collect_sorted_tuples(
        JOBS[job_name](spark, data_dir, str(tmp_path / "out"))
    )
    append_input_file(data_dir, "position_reports", second_batch)
    return first_result, collect_sorted_tuples(
        JOBS[job_name](spark, data_dir, str(tmp_path / "out"))
    )


def test_out_of_order_report_merges_two_sessions(spark, tmp_path):
    first, middle, last = (
        make_report(n, f"f{n}", 1200 * n, registration="R", on_ground=0)
        for n in range(3)
    )
    before, after = run_in_two_batches(
        spark, tmp_path, "stream_tracking_sessions", [first, last], [middle]
    )
    assert len(before) == 2
    assert after == [("R", at(0), at(2400), 3, 3, 3)]


def test_airline_is_removed_from_leaderboard_when_its_last_flight_lands(
    spark, tmp_path
):
    airborne, landed, stale = (
        make_report(n, "f", seen_offset, airline_icao="AAA", on_ground=on_ground)
        for n, seen_offset, on_ground in [(1, 10, 0), (2, 20, 1), (3, 15, 0)]
    )
    leaderboards = run_in_two_batches(
        spark, tmp_path, "stream_active_flights_by_airline", [airborne], [landed, stale]
    )
    assert leaderboards == ([("AAA", 1, 1)], [])


def test_corrected_report_retracts_takeoff_event(spark, tmp_path):
    ground_report, false_takeoff, correction = (
        make_report(n, "f", seen_offset, on_ground=on_ground)
        for n, seen_offset, on_ground in [(1, 0, 1), (2, 60, 0), (3, 60, 1)]
    )
    events = run_in_two_batches(
        spark,
        tmp_path,
        "stream_takeoffs_and_landings",
        [ground_report, false_takeoff],
        [correction],
    )
    assert events == ([("f", at(60), "takeoff", None)], [])


def test_top_destination_is_replaced_when_outranked(spark, tmp_path):
    airports = [{"airport_iata": code, "timezone_name": "Asia/X"} for code in "AB"]
    report_to_a, *reports_to_b = (
        make_report(n, f"f{n}", n, destination_airport_iata=code)
        for n, code in enumerate("ABB")
    )
    top_destinations = run_in_two_batches(
        spark,
        tmp_path,
        "stream_top_destinations",
        [report_to_a],
        reports_to_b,
        airports=airports,
    )
    assert top_destinations == ([(at(0), "Asia", "A", 1)], [(at(0), "Asia", "B", 2)])
    assert (
        collect_sorted_tuples(
            read_result(spark, str(tmp_path / "out"), "destinations/leaders")
        )
        == top_destinations[1]
    )


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_history_lookup_reads_only_day_partitions_of_flights_in_batch(
    spark, tmp_path, name
):
    def make_report_on_day(report_id, day, seconds, on_ground):
        fields = {
            "registration": "R",
            "airline_icao": "AAA",
            "lat": 0.0,
            "lng": report_id / 10,
            "on_ground": on_ground,
        }
        return make_report(report_id, f"f{day}", day * 86400 + seconds, **fields)

    history = [
        make_report_on_day(2 * day + step, day, 86000 + 60 * step, 1 - step)
        for day in range(30)
        for step in (0, 1)
    ]
    data_dir = write_tables(tmp_path / "in", position_reports=history)
    output_dir = tmp_path / "out"
    JOBS[name](spark, data_dir, str(output_dir))
    partition_files = output_dir.glob("**/day=*/**/*.parquet")
    old_file_contents = {
        file: file.read_bytes()
        for file in partition_files
        if "day=2025-04-07" not in file.parts
    }
    corrupt_files(old_file_contents)
    append_input_file(
        data_dir, "position_reports", [make_report_on_day(99, 29, 86500, 1)]
    )
    result_df = JOBS[name](spark, data_dir, str(output_dir))
    for file, content in old_file_contents.items():
        file.write_bytes(content)
    assert_matches_sql(result_df, data_dir, get_reference_sql(JOBS[name]))


def test_polling_job_processes_new_files_until_queries_are_stopped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", position_reports=[make_report(1, "f", 0, on_ground=1)]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS["stream_takeoffs_and_landings"],
            spark,
            data_dir,
            str(tmp_path),
            poll_seconds=1,
        )
        try:
            while len(spark.streams.active) < 2 and not future.done():
                wait([future], timeout=0.1)
            for rows in (
                [make_report(2, "f", 60, on_ground=0)],
                [make_report(3, "f", 120, delay=9000, on_ground=1)],
            ):
                append_input_file(data_dir, "position_reports", rows)
                for query in spark.streams.active:
                    query.processAllAvailable()
            events_while_running = collect_sorted_tuples(
                read_result(spark, str(tmp_path), "movements/events")
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert (
        collect_sorted_tuples(future.result())
        == events_while_running
        == [("f", at(60), "takeoff", None)]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "movements" / "late_reports")), "report_id"
    ) == [(3,)]


def test_history_lookup_is_keyed_by_continent_and_hour_not_continent_alone(
    spark, awkward, monkeypatch
):
    lookup_keys = []
    original_earlier = day_log.DayPartitionedLog.earlier

    def spy_earlier(log, batch_id, periods, schema):
        lookup_keys.append(set(periods.columns) - {"since", "until"})
        return original_earlier(log, batch_id, periods, schema)

    monkeypatch.setattr(day_log.DayPartitionedLog, "earlier", spy_earlier)
    JOBS["stream_top_destinations"](spark, awkward)
    assert {"continent", "hour"} in lookup_keys and {"continent"} not in lookup_keys
