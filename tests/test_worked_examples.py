"""Test the operations, monitoring and directory jobs on small inputs with hand-calculated expected results."""

import pytest

from skytally.catalog import JOBS
from tests.support import (
    KM_PER_DEGREE,
    at,
    make_leg,
    make_report,
    collect_rows,
    make_time_details,
    collect_sorted_tuples,
    write_tables,
)


def test_diversions_exclude_reformatted_or_reverted_destinations(spark, tmp_path):
    destinations_by_flight = {
        "respelled": ["BBB", " bbb", "None"],
        "restored": ["BBB", "CCC", "BBB"],
    }
    destinations_by_flight["back"] = ["BBB", "AAA", "AAA", None]
    captures = [
        (flight_id, offset, code)
        for flight_id, codes in destinations_by_flight.items()
        for offset, code in enumerate(codes)
    ]
    records = [
        make_leg(n, "AAA", code, flight_id=flight_id, captured=offset)
        for n, (flight_id, offset, code) in enumerate(captures)
    ]
    diversions_df = JOBS["flight_diversions"](
        spark, write_tables(tmp_path, flight_records=records)
    )
    assert collect_sorted_tuples(diversions_df) == [
        ("back", "BBB", "AAA", at(1), True, None)
    ]


def test_connection_window_has_inclusive_bounds_and_spans_midnight(spark, tmp_path):
    arrivals = [
        make_leg(n, "AAA", "HUB", time_details=make_time_details((-200, -10)))
        for n in range(2)
    ]
    departures = [
        make_leg(
            layover_minutes,
            "HUB",
            "BBB",
            time_details=make_time_details((layover_minutes - 10, 900)),
        )
        for layover_minutes in (29, 30, 240, 241)
    ]
    connections_df = JOBS["airport_connections"](
        spark, write_tables(tmp_path, flight_records=arrivals + departures)
    )
    assert collect_sorted_tuples(connections_df) == [
        ("AAA", 0, 2, 0, 0),
        ("BBB", 4, 0, 0, 0),
        ("HUB", 2, 4, 4, 2),
    ]


def test_propagated_delay_counts_only_delay_forced_by_turnaround(spark, tmp_path):
    aircraft_fields = {"registration": "R", "airline_icao": "AAA"}
    records = [
        make_leg(
            1,
            "A",
            "B",
            time_details=make_time_details((0, 60), (0, 110)),
            **aircraft_fields
        ),
        make_leg(
            2,
            "B",
            "C",
            time_details=make_time_details((100, 160), (150, 210)),
            **aircraft_fields
        ),
        make_leg(
            3,
            "C",
            "A",
            time_details=make_time_details((400, 460), (430, 490)),
            **aircraft_fields
        ),
    ]
    airline_delays_df = JOBS["delay_propagation"](
        spark, write_tables(tmp_path, flight_records=records)
    )
    assert collect_sorted_tuples(airline_delays_df) == [
        ("AAA", 2, 2, 1, 80 * 60, 40 * 60, 0.5)
    ]


def test_coverage_gaps_exclude_time_on_ground(spark, tmp_path):
    observations = [(0, 1), (5000, 0), (6200, 0), (7401, 0)]
    reports = [
        make_report(n, "f", seen_offset, lat=0.0, lng=float(n), on_ground=on_ground)
        for n, (seen_offset, on_ground) in enumerate(observations)
    ]
    gaps_df = JOBS["coverage_gaps"](
        spark, write_tables(tmp_path, position_reports=reports)
    )
    assert collect_sorted_tuples(gaps_df) == [
        ("f", at(6200), 0.0, 2.0, 1201, pytest.approx(KM_PER_DEGREE))
    ]


def test_airport_directory_preserves_existing_values_and_fills_missing_by_majority_vote(
    spark, tmp_path
):
    def make_departure(record_id, timezone_name, lat):
        trail = [
            {"ts": 2, "lat": 9.0, "lng": 9.0, "alt": 9000.0},
            {"ts": 1, "lat": lat, "lng": -20.005, "alt": 0.0},
        ]
        return make_leg(
            record_id,
            "AAA",
            None,
            origin_airport_name="Other",
            origin_airport_timezone_name=timezone_name,
            trail=trail,
        )

    records = [
        make_departure(1, "Asia/X", 10.001),
        make_departure(2, "Asia/X", 10.002),
        make_departure(3, "ASIA/X", 0.0),
    ]
    airports = [
        {"airport_iata": "AAA", "airport_name": "Listed", "timezone_name": "N/A"}
    ]
    data_dir = write_tables(tmp_path, flight_records=records, airports=airports)
    (airport,) = collect_rows(JOBS["complete_airport_directory"](spark, data_dir))
    assert (airport["airport_name"], airport["timezone_name"]) == ("Listed", "Asia/X")
    assert (airport["lat"], airport["lng"]) == pytest.approx((10.01, -20.01))
