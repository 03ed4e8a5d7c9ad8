"""Test the trail, timing and position jobs on small inputs with hand-calculated expected results."""

import pytest

from skytally.catalog import JOBS
from tests.support import KM_PER_DEGREE as KM
from tests.support import (
    START_TS,
    assert_same_rows,
    at,
    make_leg,
    record,
    make_report,
    make_time_details,
    collect_sorted_tuples,
    write_tables,
)

AIRPORTS = [
    {"airport_iata": "A", "lat": 0.0, "lng": 179.9, "timezone_name": "Pacific/A"},
    {"airport_iata": "B", "lat": 0.0, "lng": -178.1},
]


def make_equator_trail(*points):
    """Build a trail along the equator from (hour, longitude) pairs."""
    return [{"ts": 3600 * hour, "lat": 0.0, "lng": float(lng)} for hour, lng in points]


def make_turning_record(record_id, headings, interval_seconds=120):
    return record(
        record_id,
        trail=[
            {"ts": interval_seconds * step, "hd": float(heading)}
            for step, heading in enumerate(headings)
        ],
    )


def make_airborne_report(
    report_id, flight_id, seen_offset, lng=0.0, alt=30000.0, **overrides
):
    defaults = {
        "lat": 0.0,
        "lng": lng,
        "alt": alt,
        "on_ground": 0,
        "airline_icao": "AAA",
        "origin_airport_iata": "A",
    }
    return make_report(report_id, flight_id, seen_offset, **defaults | overrides)


SHUTTLE_LEGS = [
    make_leg(
        record_id,
        *route,
        time_details=make_time_details(scheduled, actual),
        registration="R",
        airline_icao="AAA",
        trail=trail,
    )
    for record_id, route, scheduled, actual, trail in [
        (1, "AB", (0, 50), (0, 45), make_equator_trail((1, 3), (0, 0))),
        (2, "BA", (60, 110), (70, 125), None),
        (3, "AB", (130, 180), (150, 200), make_equator_trail((1, 5), (0, 0))),
    ]
]

# Job name -> (input flight records and/or position reports, expected rows).
CASES = {
    "trail_segments": (
        [record(1, trail=make_equator_trail((3, -178), (1, -179), (1, 50), (0, 179)))],
        [
            ("f1", 1, 0, 3600, 2 * KM, 2 * KM, 2 * KM),
            ("f1", 2, 3600, 10800, KM, KM / 2, 3 * KM),
        ],
    ),
    "merge_flight_trails": (
        [
            record(1, "f", 0, trail=make_equator_trail((1, 9), (0, 0))),
            record(2, "f", 60, trail=make_equator_trail((2, 3), (1, 1))),
        ],
        [("f", 2, [7200, 3600, 0], [0.0, 0.0, 0.0], [3.0, 1.0, 0.0], 3 * KM)],
    ),
    "route_distance_without_spikes": (
        [
            record(
                1, trail=make_equator_trail((4, 60), (3, 3), (2, 2), (1, 90), (0, 0))
            ),
            record(2),
        ],
        [("f1", 5, 1, 236 * KM, 60 * KM), ("f2", 0, 0, 0.0, 0.0)],
    ),
    "holding_patterns": (
        [
            make_turning_record(1, [10, 0, 270, 180, 90, 0, 5]),
            make_turning_record(2, [0, 120, 240, 359]),
            make_turning_record(3, [0, 120, 240, 0], 121),
        ],
        [("f1", 0, 600, -370.0, None)],
    ),
    "airline_punctuality": (SHUTTLE_LEGS, [("AAA", 3, 600.0, 900.0, 1140.0, 2 / 3)]),
    "aircraft_turnarounds": (
        SHUTTLE_LEGS,
        [("f2", "R", "f1", 1500, True), ("f3", "R", "f2", 1500, True)],
    ),
    "aircraft_registry": (
        [
            *SHUTTLE_LEGS,
            record(
                4,
                captured=9,
                registration="R",
                aircraft_model="Acme 1",
                airline_icao="BBB",
            ),
        ],
        [("R", "Acme 1", "AAA", 4, 3, 1.0, at(0), at(9))],
    ),
    "missed_flights": (
        [
            record(1),
            record(
                2,
                registration="R",
                aircraft_history=[{"flight_id": "f1"}, {"flight_id": "lost"}],
            ),
        ],
        [("lost", "R", None, None, None, 2)],
    ),
    "feed_delay_profile": (
        [
            make_airborne_report(1, "f", 0),
            make_airborne_report(2, "f", 9, delay=1800),
            *[make_airborne_report(3, "f", 9, delay=1900)] * 2,
        ],
        [(at(0), 3, 1, 1800.0, 1898.0, 1900)],
    ),
    "route_detour_ratio": (SHUTTLE_LEGS, [("A", "B", 2, 4 * KM, 2 * KM, 2.0)]),
    "airport_hourly_balance": (
        SHUTTLE_LEGS,
        [
            ("A", at(0), 1, 0, 1),
            ("A", at(7200), 1, 1, 1),
            ("B", at(0), 0, 1, -1),
            ("B", at(3600), 1, 0, 0),
            ("B", at(10800), 0, 1, -1),
        ],
    ),
    "infer_missing_origin": (
        [
            record(1, trail=make_equator_trail((1, -178.1), (0, -179.9))),
            record(2, trail=make_equator_trail((0, -179.8))),
            *SHUTTLE_LEGS[2:],
        ],
        [("f1", "A", "Pacific/A", 0.2 * KM), ("f2", None, None, None)],
    ),
    "assemble_trails": (
        [
            make_airborne_report(3, "f", 0, 1.0, None),
            make_airborne_report(1, "f", 0, 9.0),
            make_airborne_report(2, "f", 60, 2.0),
        ],
        [
            (
                "f",
                2,
                [30000.0, None],
                [None] * 2,
                [0.0] * 2,
                [2.0, 1.0],
                [None] * 2,
                [START_TS + 60, START_TS],
            )
        ],
    ),
    "close_encounters": (
        [
            make_airborne_report(1, "a", 0, 179.99),
            make_airborne_report(2, "b", 15, -179.99),
            make_airborne_report(3, "late", 31, -179.99),
            make_airborne_report(4, "high", 0, 179.99, 31000.0),
            make_airborne_report(5, "far", 0, 179.94),
        ],
        [("a", 1, 0.02 * KM, at(0)), ("b", 1, 0.02 * KM, at(15))],
    ),
    "airline_peak_airborne": (
        [
            make_airborne_report(1, "a", 0),
            make_airborne_report(2, "a", 60),
            make_airborne_report(3, "b", 60),
            make_airborne_report(4, "c", 61),
        ],
        [("AAA", 3, 2, at(60))],
    ),
    "hourly_active_flights": (
        [
            make_airborne_report(1, "early", 2700),
            make_airborne_report(2, "a", 3600),
            make_airborne_report(3, "b", 2701),
            make_airborne_report(4, "b", 3000, on_ground=1),
        ],
        [(at(3600), 2, 1, "AAA", 1)],
    ),
    "traffic_density_grid": (
        [
            *[make_airborne_report(1, "f", 0, 180.0, lat=90.0)] * 2,
            make_airborne_report(2, "f", 9, -179.5, 0.0, lat=89.5),
            make_airborne_report(3, "f", 0, 181.0),
        ],
        [(89, -180, 2, 1, 15000.0, None)],
    ),
    "reports_with_known_details": (
        [
            record(1, "f", 10, aircraft_model="Old"),
            record(2, "f", 10),
            make_airborne_report(1, "f", 9),
            make_airborne_report(2, "f", 25),
        ],
        [(1, "f", at(9), None, None, None, None), (2, "f", at(25), 2, None, None, 15)],
    ),
    "stream_speed_by_continent": (
        [
            make_airborne_report(1, "f", 0, spd=100.0),
            make_airborne_report(2, "f", 900, spd=300.0),
            make_airborne_report(3, "f", 0, spd=9.0, delay=1801),
        ],
        [
            (at(-2700), "Pacific", 1, 100.0),
            *((at(start), "Pacific", 2, 200.0) for start in (-1800, -900, 0)),
            (at(900), "Pacific", 1, 300.0),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    input_rows, expected = CASES[name]
    records, reports = (
        [row for row in input_rows if id_column in row]
        for id_column in ("record_id", "report_id")
    )
    data_dir = write_tables(
        tmp_path, flight_records=records, position_reports=reports, airports=AIRPORTS
    )
    assert_same_rows(collect_sorted_tuples(JOBS[name](spark, data_dir)), expected)


@pytest.mark.parametrize("copies", [1, 1000])
def test_merge_flight_trails_handles_edge_cases_with_and_without_skew(
    spark, tmp_path, copies
):
    # The malformed points and null IDs are synthetic test data.
    malformed_points = [
        None,
        {"lat": 0.0, "lng": 5.0},
        {"ts": 0, "lng": 5.0},
        {"ts": 3600, "lat": float("nan"), "lng": 5.0},
    ]
    edge_case_records = [
        record(1, "mixed", 60, trail=make_equator_trail((1, 9), (0, 0), (0, 9))),
        record(2, "mixed", 60, trail=make_equator_trail((1, 1))),
        record(3, "mixed", 120, trail=malformed_points),
        record(4, "mixed", trail=make_equator_trail((2, 3), (1, 8)))
        | {"captured_at": None},
        record(5, "bare"),
        record(6, "bare", trail=[]),
        record(7, "bare", trail=malformed_points),
        record(7, "bare", 60),
        record(7, "shares an id"),
        record(None, "unnumbered", trail=make_equator_trail((0, 4))),
        record(8, trail=make_equator_trail((1, 1), (0, 0))) | {"flight_id": None},
    ]
    normal_records = [
        record(record_id, trail=make_equator_trail((0, 0)))
        for record_id in range(100, 1100)
    ]
    merged_df = JOBS["merge_flight_trails"](
        spark,
        write_tables(
            tmp_path, flight_records=edge_case_records * copies + normal_records
        ),
    )
    expected = [
        ("mixed", 4, [7200, 3600, 0], [0.0] * 3, [3.0, 1.0, 0.0], 3 * KM),
        ("bare", 3, [], [], [], 0.0),
        ("shares an id", 1, [], [], [], 0.0),
        ("unnumbered", 0, [0], [0.0], [4.0], 0.0),
        (None, 1, [], [], [], 0.0),
        *((row["flight_id"], 1, [0], [0.0], [0.0], 0.0) for row in normal_records),
    ]
    assert_same_rows(collect_sorted_tuples(merged_df), expected)


@pytest.mark.parametrize("copies", [1, 1000])
def test_assemble_trails_handles_edge_cases_with_and_without_skew(
    spark, tmp_path, copies
):
    def make_expected_row(flight_id, timestamps, alts, lngs):
        nulls = [None] * len(timestamps)
        return flight_id, len(timestamps), alts, nulls, nulls, lngs, nulls, timestamps

    # The null IDs and timestamps are synthetic test data.
    edge_case_reports = [
        make_report(2, "mixed", 0, lng=2.0),
        make_report(1, "mixed", 0.5, alt=100.0, lng=1.0),
        make_report(None, "mixed", 0, alt=900.0, lng=9.0),
        make_report(2, "mixed", 60, alt=300.0),
        make_report(4, "mixed", 0, lng=4.0) | {"seen_at": None},
        make_report(3, "mixed", 0, lng=3.0) | {"seen_at": None},
        make_report(2, "shares an id", 0),
        make_report(None, "unnumbered", 0, alt=500.0, lng=5.0),
        make_report(6, None, 0, lng=6.0),
        make_report(7, None, 60, lng=7.0),
    ]
    normal_reports = [
        make_report(report_id, f"f{report_id}", 0, lng=0.0)
        for report_id in range(100, 1100)
    ]
    trails_df = JOBS["assemble_trails"](
        spark,
        write_tables(
            tmp_path, position_reports=edge_case_reports * copies + normal_reports
        ),
    )
    expected = [
        make_expected_row(
            "mixed",
            [START_TS + 60, START_TS, None],
            [300.0, None, None],
            [None, 2.0, 4.0],
        ),
        make_expected_row("shares an id", [START_TS], [None], [None]),
        make_expected_row("unnumbered", [START_TS], [None], [None]),
        make_expected_row(None, [START_TS + 60, START_TS], [None, None], [7.0, 6.0]),
        *(
            make_expected_row(row["flight_id"], [START_TS], [None], [0.0])
            for row in normal_reports
        ),
    ]
    assert_same_rows(collect_sorted_tuples(trails_df), expected)
