"""Tests for the report, per-flight and snapshot jobs against hand-computed results on a small dataset."""

import pytest

from skytally.catalog import JOBS
from tests.support import KM_PER_DEGREE as KM
from tests.support import (
    START,
    assert_same_rows,
    at,
    listed,
    record,
    make_response,
    collect_sorted_tuples,
    write_tables,
)

AIRPORT_DETAILS = {
    "Oslo": ("OSL", "Europe/Oslo", "NO"),
    "Rome": ("ROM", "Europe/Rome", "IT"),
    "Lima": ("LIM", "America/Peru/Lima", "PE"),
}


def flight(
    record_id,
    flight_id,
    airline,
    model,
    origin,
    destination,
    on_ground,
    speed,
    degrees,
    captured=0,
):
    """Build a record whose trail spans `degrees` along the equator, with a middle point missing its longitude."""
    trail = (
        [{"lat": 0.0, "lng": float(degrees)}, {"lat": 50.0}, {"lat": 0.0, "lng": 0.0}]
        if degrees
        else None
    )
    fields = {
        "airline_icao": airline,
        "aircraft_model": model,
        "on_ground": on_ground,
        "ground_speed": speed,
    }
    for prefix, name in (("origin", origin), ("destination", destination)):
        airport_fields = zip(
            ("name", "iata", "timezone_name", "country_code"),
            (name, *AIRPORT_DETAILS.get(name, ())),
        )
        fields |= {
            f"{prefix}_airport_{field}": value for field, value in airport_fields
        }
    return record(
        record_id, flight_id, captured, trail=trail, registration=flight_id, **fields
    )


# Flight "a" has a duplicate record, and flight "d" has landed since its first capture.
RECORDS = [
    flight(1, "a", "BBB", "Acme 1", "Oslo", "Rome", "0", " 400 ", 2),
    flight(1, "a", "BBB", "Acme 1", "Oslo", "Rome", "0", " 400 ", 2),
    flight(2, "b", "AAA", "Acme 2", "Rome", "Oslo", "0", "410 kt", 5),
    flight(3, "c", "AAA", "Bolt", "Oslo", "Lima", "0", "1e2", 5),
    flight(4, "d", "CCC", "Bolt", "Oslo", "Lima", "0", "-20", 1),
    flight(5, "d", "CCC", "Bolt", "Oslo", "Lima", "1", "0", 9, captured=60),
    flight(6, "e", "N/A", None, None, "Lima", "0", "NaN", 0),
]

EXPECTED = {
    "busiest_airline": [("AAA", 2)],
    "airline_flights_by_continent_pair": [
        ("Europe", "Europe", "BBB", 2),
        ("Europe", "Europe", "AAA", 1),
        ("Europe", "America", "AAA", 1),
        ("Europe", "America", "CCC", 1),
    ],
    "longest_active_route": [
        (
            "N/A",
            "Acme 2",
            "Rome",
            "Europe/Rome",
            "Oslo",
            "Europe/Oslo",
            "0",
            "410 kt",
            5 * KM,
        )
    ],
    "avg_route_by_continent": [("Europe", 3 * KM), ("N", 0.0)],
    "manufacturer_flight_counts": [("Acme", 3), ("Bolt", 3), ("N/A", 1)],
    "model_flight_counts": [("Bolt", 3), ("Acme 1", 2), ("Acme 2", 1), ("N/A", 1)],
    "top_models_by_origin_country": [
        ("NO", "Bolt", 3, 1),
        ("NO", "Acme 1", 2, 2),
        ("IT", "Acme 2", 1, 1),
        ("N/A", "N/A", 1, 1),
    ],
    "top_destination_by_continent": [
        ("Europe", "Rome", 2, 1),
        ("America", "Lima", 4, 1),
    ],
    "airport_inout_difference": [("Oslo", 1, 5, 4), ("Rome", 2, 1, -1)],
    "avg_speed_by_continent": [("Europe", 220.0), ("N", None)],
    "top_regional_airline_by_continent": [("Europe", "AAA", 1), ("Europe", "BBB", 1)],
    "top_active_manufacturer": [("Acme", 2)],
    "top_model_by_continent": [("Europe", "Bolt", 2)],
    "top_models_by_airline_country": [("XX", "Acme 2", 1, 1), ("XX", "Bolt", 1, 1)],
    "top_destination_by_known_continent": [
        ("Europe", "Oslo", 1),
        ("Europe", "Rome", 1),
        ("America", "Lima", 3),
    ],
    "airport_traffic_balance": [
        ("Oslo", 1, 3, 2),
        ("Rome", 1, 1, 0),
        ("Lima", 3, 0, -3),
    ],
    "greatest_inout_gap": [("Lima", 3, 0, -3)],
    "avg_speed_by_known_continent": [("Europe", 3, 2, 250.0)],
    "continent_scorecard": [("Europe", 4, 3, 2, 2, "AAA", 4 * KM, 250.0)],
    "airline_fleet_profile": [
        ("AAA", "Air A", "XX", 2, 2, 2, 2, 3, "Acme 2"),
        ("BBB", None, None, 1, 1, 1, 1, 2, "Acme 1"),
        ("CCC", None, None, 1, 0, 1, 1, 2, "Bolt"),
    ],
    "manufacturer_share_by_region": [
        ("country", "Europe", "IT", "Acme", 1, 1.0),
        ("country", "Europe", "NO", "Acme", 1, 1 / 3),
        ("country", "Europe", "NO", "Bolt", 2, 2 / 3),
        *(
            ("continent", "Europe", "ALL", manufacturer, 2, 0.5)
            for manufacturer in ("Acme", "Bolt")
        ),
        *(
            ("world", "ALL", "ALL", manufacturer, 2, 0.5)
            for manufacturer in ("Acme", "Bolt")
        ),
    ],
    "airline_daily_rank_change": [
        (START.date(), "AAA", 2, 1, 2, None),
        (START.date(), "BBB", 1, 2, 1, None),
        (START.date(), "CCC", 1, 2, 1, None),
    ],
    "snapshot_changes": [
        ("a", "air", "ground", "landed"),
        ("b", "air", "unknown", "unclear"),
        ("c", "air", None, "vanished"),
        ("d", "ground", "air", "took_off"),
        ("e", "air", "air", "unchanged"),
        ("x", None, "air", "new"),
    ],
    "stream_enrich_flights": [
        ("a", at(0), None, None, None, None),
        ("b", at(0), None, None, None, None),
        ("d", at(0), 2, 1800, "N/A", "Early"),
        ("e", at(0), 5, 0, "N/A", "N/A"),
        ("x", at(0), None, None, None, None),
    ],
    "detail_call_health": [
        (at(0), 3, 1, 0, 1, 0, 0, 1, 1 / 3),
        (at(1800), 2, 2, 0, 0, 0, 0, 0, 1.0),
    ],
    "route_competition": [
        ("LIM", "OSL", 2, 2, "AAA", 0.5, 0.5),
        ("OSL", "ROM", 2, 2, "AAA", 0.5, 0.5),
    ],
    "failed_enrichments": [
        ("a", 1, 1, 402, "payment_required"),
        ("b", 1, 0, None, "not_fetched"),
        ("x", 1, 0, None, "not_fetched"),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    states = [("a", 1), ("b", None), ("d", 1), ("d", 0), ("e", 0), ("x", 0)]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        flight_records=RECORDS,
        airlines=[
            {"airline_icao": "AAA", "airline_name": "Air A", "country_code": "XX"}
        ],
        live_flights=[
            listed(flight_id, on_ground=state) for flight_id, state in states
        ],
        detail_responses=[
            make_response(1, "d", 5, "[{}]"),
            make_response(2, "d", 1800, {"aircraft_model": "Early"}, status=500),
            make_response(3, "d", 1801, {"aircraft_model": "N/A"}),
            make_response(4, "a", 5, "Payment needed", status=402),
            make_response(5, "e"),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_results(spark, tables, name):
    assert_same_rows(collect_sorted_tuples(JOBS[name](spark, tables)), EXPECTED[name])


def test_none_placeholder_forms_separate_airline_and_model_groups(
    spark, tables, tmp_path
):
    reconciliation_df = JOBS["reconcile_null_spelling"](spark, tables, str(tmp_path))
    assert collect_sorted_tuples(
        reconciliation_df.filter("job IN ('J1', 'J5.2', 'J8')")
    ) == [
        ("J1", "None", None, 2.0, "none_only"),
        ("J5.2", "N/A", 3.0, 2.0, "both"),
        ("J5.2", "None", None, 1.0, "none_only"),
        ("J8", "N", None, None, "na_only"),
        ("J8", "None", None, None, "none_only"),
    ]
    assert len(list(tmp_path.glob("null_as_*/J*/*.csv"))) == 20
    flights_df = JOBS["extract_live_flights"](spark, tables, null_text="None")
    assert set(collect_sorted_tuples(flights_df, "altitude", "aircraft_model")) == {
        ("None", "N/A"),
        ("None", "None"),
    }


def test_preview_prints_each_report_with_its_name_and_columns(spark, tables, capsys):
    previews_df = JOBS["preview_reports"](spark, tables, rows=1)
    stdout = capsys.readouterr().out
    assert collect_sorted_tuples(previews_df.filter("job IN ('J1', 'J3', 'J4')")) == [
        ("J3", 1, "|".join(["N/A"] * 6), 0.0, True),
        ("J4", 1, "N", 0.0, False),
    ]
    assert (
        sum(line.startswith("J") for line in stdout.splitlines()) == 10
        and "|airline_icao|count|" in stdout
    )
    JOBS["snapshot_etl_run"](spark, tables, preview_rows=1)
    assert capsys.readouterr().out == stdout


def test_nested_fields_are_flattened_cast_loaded_and_profiled(spark, tmp_path):
    time_details = {"scheduled": {"departure": " 5 ", "arrival": "12.7"}}
    nested_record = record(
        1,
        "1e3",
        time_details=time_details,
        aircraft_images=[{"width": 7}, None],
        ground_speed=" ",
        trail=[],
    )
    data_dir = write_tables(tmp_path, flight_records=[nested_record, nested_record])
    expected = {
        "flatten_nested_fields": (1, " 5 ", "12.7", None, None, None),
        "cast_nested_leaves": (1, None, [("N/A", "7"), None], ((5, 0), None)),
        "load_landed_records": (
            1,
            START.date(),
            2,
            "1e3",
            at(0),
            " ",
            None,
            ((" 5 ", "12.7"), None),
            [],
        ),
    }
    for name, row in expected.items():
        assert collect_sorted_tuples(JOBS[name](spark, data_dir)) == [row]
    assert set(
        collect_sorted_tuples(JOBS["missing_value_profile"](spark, data_dir))
    ) >= {
        ("flight_id", 2, 0, 0, 0, 0, 2, 1),
        ("callsign", 2, 2, 0, 0, 0, 0, 0),
        ("ground_speed", 2, 0, 0, 0, 2, 0, 0),
    }
