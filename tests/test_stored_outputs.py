"""Tests for batch job output files, reruns and recovery from partial failures."""

import csv
import logging
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from skytally.catalog import JOBS
from skytally.plans import backfill
from skytally.plans.backfill_sql import BACKFILL_DAILY_REPORTS
from skytally.plans.current_flights import current_flights_table, build_daily_updates
from skytally.plans.current_flights_sql import UPSERT_CURRENT_FLIGHTS
from skytally.plans.days import list_days, filter_by_days
from skytally.plans.interchange import load_records
from skytally.sources import merged_table
from skytally.sources.tables import read_table
from tests.awkward import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    append_input_file,
    corrupt_files,
    get_physical_plan,
    record,
    get_reference_sql,
    fail_on_calls,
    collect_sorted_tuples,
    write_tables,
)

REPORT_FOLDERS = ["J1", "J2", "J3", "J4", "J5.1", "J5.2", "J6", "J7.1", "J7.2", "J8"]


def read_csv_rows(folder):
    (csv_path,) = folder.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_snapshot_run_writes_logs_and_overwrites_one_csv_per_report(
    spark, awkward, empty, tmp_path, caplog
):
    (tmp_path / "unrelated.txt").write_text("kept")
    with caplog.at_level(logging.INFO, "skytally"):
        reports_df = JOBS["snapshot_etl_run"](spark, awkward, str(tmp_path))
    csv_row_counts = {
        name: len(read_csv_rows(tmp_path / name)) - 1 for name in REPORT_FOLDERS
    }
    assert dict(reports_df.groupBy("job").count().collect()) == csv_row_counts
    assert "started" in caplog.messages[0] and "finished" in caplog.messages[-1]
    assert (
        sorted(message.rpartition("/")[2] for message in caplog.messages[1:-1])
        == REPORT_FOLDERS
    )

    assert JOBS["snapshot_etl_run"](spark, empty, str(tmp_path)).count() == 0
    assert read_csv_rows(tmp_path / "J1") == [["airline_icao", "count"]]
    assert all(len(read_csv_rows(tmp_path / name)) == 1 for name in REPORT_FOLDERS)
    assert (tmp_path / "unrelated.txt").read_text() == "kept"


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("airline_flights_by_continent_pair", "J2"),
        ("manufacturer_flight_counts", "J5.1"),
        ("model_flight_counts", "J5.2"),
        ("airport_inout_difference", "J7.2"),
    ],
)
def test_report_and_csv_are_sorted_by_measure_descending(
    spark, sample, tmp_path, name, folder
):
    rows = JOBS[name](spark, sample, str(tmp_path)).collect()
    assert [row[-1] for row in rows] == sorted((row[-1] for row in rows), reverse=True)
    assert read_csv_rows(tmp_path / folder)[1:] == [list(map(str, row)) for row in rows]


def test_active_routes_are_sorted_by_distance_descending(spark, sample):
    distances = [
        row.route_distance
        for row in JOBS["active_route_distances"](spark, sample).collect()
    ]
    assert distances == sorted(distances, reverse=True)


def test_custom_null_text_is_distinct_from_source_placeholder(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", flight_records=[record(1, airline_icao="N/A"), record(2)]
    )
    JOBS["clean_flight_records"](spark, data_dir, str(tmp_path), null_text="None")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "clean_flights")), "airline_icao"
    ) == [("N/A",), ("None",)]


@pytest.mark.parametrize("name", ["clean_flight_records", "stream_clean_records"])
def test_jobs_read_input_partitioned_by_day(spark, tmp_path, name):
    unpartitioned_dir = write_tables(
        tmp_path / "plain",
        flight_records=[record(day, captured=day * 86400) for day in range(3)],
    )
    writer = (
        read_table(spark, unpartitioned_dir, "flight_records")
        .withColumn("day", F.col("record_id"))
        .write.partitionBy("day")
    )
    writer.parquet(str(tmp_path / "by_day" / "flight_records.parquet"))
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path / "by_day")),
        unpartitioned_dir,
        get_reference_sql(JOBS[name]),
    )


def test_quarantined_responses_keep_status_and_body(spark, awkward, tmp_path):
    parsed_df = JOBS["parse_detail_responses"](spark, awkward, str(tmp_path))
    responses_df = read_table(spark, awkward, "detail_responses")
    failed_df = responses_df.join(
        parsed_df.filter("outcome != 'usable'"), "response_id", "semi"
    )
    quarantined_df = spark.read.parquet(
        *(
            f"{tmp_path}/parsed_responses/outcome={outcome}"
            for outcome in ("empty", "unusable")
        )
    )
    assert collect_sorted_tuples(
        quarantined_df, *failed_df.columns
    ) == collect_sorted_tuples(failed_df)


def test_validation_either_accepts_or_quarantines_each_record_unchanged(
    spark, awkward, tmp_path
):
    violations_df = JOBS["validate_flight_records"](spark, awkward, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / f"validated_records/verdict={verdict}"))
        for verdict in ("accepted", "quarantined")
    )
    records_df = read_table(spark, awkward, "flight_records").distinct()
    assert collect_sorted_tuples(
        accepted_df.unionByName(quarantined_df), *records_df.columns
    ) == collect_sorted_tuples(records_df)
    assert collect_sorted_tuples(quarantined_df, "record_id") == collect_sorted_tuples(
        violations_df.select("record_id").distinct()
    )


def test_malformed_lines_are_quarantined(spark, tmp_path):
    # The malformed lines are synthetic.
    valid_line = '{"record_id": 1, "flight_id": "1e3", "new_key": [1], "trail": [{"lat": 5}, null]}'
    malformed_lines = [
        '{"record_id": 2, "flight_id": "cut',
        "plain text",
        '{"flight_id": "no id"}',
        '{"record_id": 3, "trail": 7}',
    ]
    partition_dir = tmp_path / "landing" / "stored_day=2025-03-09"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_text(
        "\n".join([malformed_lines[0], valid_line, *malformed_lines[1:]])
    )
    (partition_dir / "b.json").write_text(valid_line)
    loaded_df = load_records(spark, str(tmp_path / "landing"), str(tmp_path / "table"))
    expected = [("1e3", date(2025, 3, 9), 2, [5.0, None])]
    assert (
        collect_sorted_tuples(
            loaded_df, "flight_id", "stored_day", "copies", "trail.lat"
        )
        == expected
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "table" / "status=unreadable"))
    assert collect_sorted_tuples(quarantined_df, "unreadable_line") == sorted(
        (line,) for line in malformed_lines
    )


def test_export_removes_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, settings, tmp_path
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for day in (0, 1):
        data_dir = write_tables(
            tmp_path / f"in{day}", flight_records=[record(day, captured=day * 86400)]
        )
        assert JOBS["export_flights_csv"](spark, data_dir, str(tmp_path)).count() == 1
    assert [
        folder.name for folder in (tmp_path / "flights_csv").glob("captured_day=*")
    ] == ["captured_day=2025-03-10"]


def test_upsert_resumes_after_failure_and_reprocesses_day_with_new_records(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_tables(seed=2))
    output_dir = str(tmp_path / "out")
    table = current_flights_table(spark, f"{output_dir}/current_flights")
    fail_on_calls(monkeypatch, merged_table, "touch", 3)
    with pytest.raises(Stopped):
        JOBS["upsert_current_flights"](spark, data_dir, output_dir)
    committed_batches = table.batches()
    committed_records_sql = f"(SELECT * FROM flight_records WHERE stored_at::DATE <= '{committed_batches[1][:10]}')"
    assert len(committed_batches) == 2
    partial_upsert_sql = UPSERT_CURRENT_FLIGHTS.replace(
        "flight_records", committed_records_sql
    )
    assert_matches_sql(
        table.read().drop("records_by_day"), data_dir, partial_upsert_sql
    )

    assert_matches_sql(
        JOBS["upsert_current_flights"](spark, data_dir, output_dir),
        data_dir,
        UPSERT_CURRENT_FLIGHTS,
    )
    all_batches = table.batches()
    assert all_batches[:2] == committed_batches and all_batches == sorted(
        set(all_batches)
    )

    append_input_file(
        data_dir, "flight_records", [record(9001, "0", captured=-10 * 86400, stored=60)]
    )
    assert_matches_sql(
        JOBS["upsert_current_flights"](spark, data_dir, output_dir),
        data_dir,
        UPSERT_CURRENT_FLIGHTS,
    )
    assert len(table.batches()) == len(all_batches) + 1


def test_daily_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    table = current_flights_table(spark, str(tmp_path))
    updates_df = build_daily_updates(read_table(spark, awkward, "flight_records"))
    days = sorted({row.stored_day for row in updates_df.collect()}, reverse=True)
    for batch_id, day in enumerate(days + days[2:4]):
        table.merge(str(batch_id), updates_df.filter(F.col("stored_day") == day))
    assert_matches_sql(
        table.read().drop("records_by_day"), awkward, UPSERT_CURRENT_FLIGHTS
    )


def test_incremental_read_scans_only_new_files_and_changed_days(spark, tmp_path):
    for record_id, day in enumerate([0, 1, 2, 3]):
        append_input_file(
            tmp_path,
            "flight_records",
            [record(record_id, captured=day * 86400)] if day < 3 else [],
        )
    index_path = str(tmp_path / "index")
    days = list_days(spark, str(tmp_path), "captured_at", index_path)
    corrupt_files(sorted(tmp_path.glob("flight_records.parquet/*"))[1:])
    assert list_days(spark, str(tmp_path), "captured_at", index_path) == days

    append_input_file(tmp_path, "flight_records", [record(9, captured=60)])
    changed_day, *unchanged_days = list_days(
        spark, str(tmp_path), "captured_at", index_path
    )
    assert changed_day != days[0] and unchanged_days == days[1:]
    records_df = filter_by_days(
        read_table(spark, str(tmp_path), "flight_records"), "captured_at", [changed_day]
    )
    assert collect_sorted_tuples(records_df, "record_id") == [(0,), (9,)]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(captured_at,2025-03-09",
        get_physical_plan(records_df),
    )


def test_upsert_batch_does_not_read_target_table(spark, tmp_path):
    append_input_file(tmp_path, "flight_records", [record(1, "f")])
    JOBS["upsert_current_flights"](spark, str(tmp_path), str(tmp_path))
    corrupt_files(
        [
            *tmp_path.glob("current_flights/*/*.parquet"),
            *tmp_path.glob("flight_records.parquet/*"),
        ]
    )
    append_input_file(tmp_path, "flight_records", [record(2, "f", captured=86400)])
    JOBS["upsert_current_flights"](spark, str(tmp_path), str(tmp_path))
    assert (
        len(current_flights_table(spark, str(tmp_path / "current_flights")).batches())
        == 2
    )


def assert_backfill_matches_sql(spark, data_dir, output_dir):
    assert_matches_sql(
        backfill.backfill_daily_reports(spark, data_dir, str(output_dir)),
        data_dir,
        BACKFILL_DAILY_REPORTS,
    )


def test_backfill_skips_completed_days_unless_they_have_late_records(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_tables(seed=3))

    def list_files_by_day():
        return {
            day_dir.name[-10:]: set(day_dir.rglob("*.parquet"))
            for day_dir in tmp_path.glob("daily_reports/report_day=*")
        }

    fail_on_calls(monkeypatch, backfill, "touch", 4, 5, 6)
    with pytest.raises(Stopped):
        backfill.backfill_daily_reports(spark, data_dir, str(tmp_path), days_per_pass=3)
    files_after_failure = list_files_by_day()
    assert_backfill_matches_sql(spark, data_dir, tmp_path)
    files_after_retry = list_files_by_day()
    assert (
        sorted(
            day
            for day in files_after_retry
            if files_after_retry[day] == files_after_failure.get(day)
        )
        == sorted(files_after_retry)[:3]
    )

    append_input_file(
        data_dir,
        "flight_records",
        [record(9001, captured=60, stored=3 * 86400, aircraft_model="Late 1")],
    )
    assert_backfill_matches_sql(spark, data_dir, tmp_path)
    assert [
        day
        for day, files in list_files_by_day().items()
        if files != files_after_retry[day]
    ] == ["2025-03-09"]


def test_backfill_removes_stale_reports_for_corrected_day(spark, tmp_path):
    for record_id, on_ground in enumerate("01"):
        records = [record(record_id, on_ground=on_ground, airline_icao="A")]
        data_dir = write_tables(tmp_path / on_ground, flight_records=records)
        assert_backfill_matches_sql(spark, data_dir, tmp_path)
