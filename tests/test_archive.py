"""Tests for exactly-once archiving of runs and for the flight logbook."""

import pytest

from skytally.catalog import JOBS
from skytally.plans import archive
from skytally.plans.extraction_sql import PARSED_RESPONSES
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    listed,
    record,
    make_report,
    make_response,
    fail_on_calls,
    collect_sorted_tuples,
    write_tables,
)

CAPTURES_SQL = f"""
    SELECT flight_id, captured_at, stored_at, altitude, status_text, trail FROM (SELECT DISTINCT * FROM flight_records)
    UNION ALL
    SELECT flight_id, captured_at, greatest(captured_at, fetched_at), altitude::VARCHAR, status_text, trail
    FROM (SELECT DISTINCT * FROM live_flights) ANTI JOIN flight_records USING (flight_id, captured_at) JOIN (
        SELECT * FROM {PARSED_RESPONSES} WHERE usable
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY fetched_at DESC, response_id DESC) = 1
    ) USING (flight_id)
"""


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_archive_contains_existing_and_new_records_with_unique_ids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    archive_df = JOBS["archive_current_run"](spark, data_dir)
    actual_df = archive_df.select(
        "flight_id", "captured_at", "stored_at", "altitude", "status_text", "trail"
    )
    assert_matches_sql(actual_df, data_dir, CAPTURES_SQL)
    assert archive_df.select("record_id").distinct().count() == archive_df.count()


def test_archiving_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path, monkeypatch
):
    body = {"aircraft_history": [], "aircraft_images": [{"width": 7}]}
    entries = [
        listed("a", 86400, altitude=feet, on_ground=0, airline_icao="AAA")
        for feet in (1, 1, 2)
    ]
    first_run = write_tables(
        tmp_path / "first",
        flight_records=[record(2**63 - 1, "a"), record(5, "b"), record(5, "b")],
        live_flights=[listed("a"), *entries, listed("unanswered", 86400)],
        detail_responses=[make_response(1, "a", 86500, body)],
    )
    second_run = write_tables(
        tmp_path / "second",
        live_flights=[listed("c", 172800)],
        detail_responses=[make_response(1, "c")],
    )

    fail_on_calls(monkeypatch, archive, "touch", 1, 3)
    for _ in range(2):
        with pytest.raises(Stopped):
            JOBS["archive_current_run"](spark, first_run, str(tmp_path))
    oldest_partition_files = set(tmp_path.glob("archive/*/captured_day=2025-03-09/*"))
    for run in (first_run, second_run, first_run):
        archive_df = JOBS["archive_current_run"](spark, run, str(tmp_path))
    assert collect_sorted_tuples(
        archive_df,
        "flight_id",
        "stored_at",
        "altitude",
        "aircraft_history",
        "aircraft_images.width",
    ) == [
        ("a", at(0), None, None, None),
        ("a", at(86500), "1", [], [7]),
        ("a", at(86500), "2", [], [7]),
        ("b", at(0), None, None, None),
        ("c", at(172800), None, None, None),
    ]
    assert (
        len(set(collect_sorted_tuples(archive_df, "record_id")) - {(5,), (2**63 - 1,)})
        == 3
    )
    assert (
        set(tmp_path.glob("archive/*/captured_day=2025-03-09/*"))
        == oldest_partition_files
    )
    assert collect_sorted_tuples(
        JOBS["busiest_airline"](spark, str(tmp_path / "archive"))
    ) == [("AAA", 2)]


def test_logbook_uses_latest_known_value_per_field(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flight_records=[
            record(
                1, "f", registration="OLD", airline_icao="AAA", aircraft_model="Acme 1"
            )
        ],
        position_reports=[
            make_report(n, "f", 60, registration=name, airline_icao="N/A")
            for n, name in enumerate("ZB")
        ],
        airlines=[{"airline_icao": "AAA", "country_code": "XX"}],
    )
    assert collect_sorted_tuples(JOBS["flight_logbook"](spark, data_dir)) == [
        (
            "f",
            True,
            False,
            True,
            at(0),
            at(60),
            "B",
            "AAA",
            None,
            None,
            "Acme 1",
            ["registration"],
            "XX",
            None,
            None,
        )
    ]
