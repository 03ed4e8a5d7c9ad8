"""Tests for fetching flight details: per-flight deduplication, retries and compatibility with extraction."""

import json
import uuid
from collections import Counter

from skytally.plans.extraction import extract_live_flights, failed_enrichments
from skytally.sources.detail_calls import fetch_details
from skytally.sources.tables import read_table
from tests.support import at, collect_sorted_tuples, write_tables


def make_fake_source(failures_by_flight):
    """Build a fake tracker API that returns each flight's listed statuses, then succeeds. None simulates a timeout."""

    def connect():
        session_id = uuid.uuid4().hex
        pending = {
            flight: iter(statuses) for flight, statuses in failures_by_flight.items()
        }

        def fetch(flight_id):
            status = next(pending.get(flight_id, iter(())), 200)
            if status is None:
                raise TimeoutError
            return status, (
                json.dumps({"status_text": session_id}) if status == 200 else "refused"
            )

        return fetch

    return connect


def test_fetch_details_retries_reuses_sessions_and_resumes(spark, tmp_path):
    failures_by_flight = {"slow": [None, 429], "down": [502] * 3, "paid": [402]}
    ok_ids = [f"f{number}" for number in range(250)]
    live_flights = [
        {"flight_id": flight, "captured_at": at(0)}
        for flight in [*failures_by_flight, *ok_ids, *["f0"] * 100]
    ]
    data_dir = write_tables(tmp_path, live_flights=live_flights)
    path = f"{data_dir}/detail_responses.parquet"

    fetch_details(
        read_table(spark, data_dir, "live_flights"),
        make_fake_source(failures_by_flight),
        path,
        2,
        pause_seconds=0,
    )
    call_counts = Counter(
        flight
        for (flight,) in collect_sorted_tuples(
            read_table(spark, data_dir, "detail_responses"), "flight_id"
        )
    )
    assert call_counts == dict.fromkeys(ok_ids, 1) | {"slow": 3, "down": 3, "paid": 1}
    attempts_df = read_table(spark, data_dir, "detail_responses").filter(
        "flight_id = 'slow'"
    )
    assert [
        status
        for _, status in collect_sorted_tuples(
            attempts_df, "response_id", "http_status"
        )
    ] == [None, 429, 200]
    assert (
        extract_live_flights(spark, data_dir).select("status_text").distinct().count()
        == 2
    )
    failed_df = failed_enrichments(spark, data_dir)
    assert collect_sorted_tuples(failed_df, "flight_id", "reason") == [
        ("down", "bad_answer"),
        ("paid", "payment_required"),
    ]

    fetch_details(failed_df, make_fake_source({}), path)
    assert extract_live_flights(spark, data_dir).count() == len(live_flights)
