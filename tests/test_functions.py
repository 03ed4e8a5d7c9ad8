"""Unit tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skytally.functions.geo import bearing, great_circle_km, wrap_degrees
from skytally.functions.text import (
    continent_of,
    decimal_number,
    epoch_time,
    manufacturer_of,
    whole_number,
)
from skytally.functions.times import ceil_to, floor_to, from_epoch, to_epoch
from skytally.functions.trails import cruise, route_km, track
from skytally.sources.schemas import FLIGHT_RECORDS
from tests.support import KM_PER_DEGREE

TRAIL_SCHEMA = FLIGHT_RECORDS["trail"].simpleString()


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            continent_of,
            {
                "N/A": "N",
                "UTC": "UTC",
                "": "",
                None: None,
                "America/Argentina/Ushuaia": "America",
            },
        ),
        (
            manufacturer_of,
            {
                "Acme 1": "Acme",
                " Acme": "",
                "Van Wing 3": "Van",
                "Solo": "Solo",
                "a\tb": "a\tb",
            },
        ),
        (whole_number, {" 5 ": 5, "+7": 7, "-007": -7, str(-(2**63)): -(2**63)}),
        (
            whole_number,
            dict.fromkeys(
                ["12.7", "", None, "1e3", "\t5", "5\n", "1_000", "- 1", str(2**63)]
            ),
        ),
        (
            decimal_number,
            {" 410 ": 410.0, "-1": -1.0, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01},
        ),
        (
            decimal_number,
            dict.fromkeys(
                ["410 kt", "NaN", "Infinity", "1e999", "7d", "0x1p3", ".", "", None]
            ),
        ),
        (
            epoch_time,
            {
                " 1741478400 ": 1741478400,
                "0": None,
                "1741478400000": None,
                "+741478400": None,
            },
        ),
    ],
)
def test_string_parsing(spark, function, cases):
    assert evaluate(
        spark, function("text"), "text string", [(text,) for text in cases]
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("lats", "lngs", "degrees"),
    [
        (None, None, 0),
        ([], [], 0),
        ([10.0], [20.0], 0),
        ([0.0, None, 0.0], [0.0, 50.0, 10.0], 10),
        ([0.0, 0.0, 0.0], [0.0, 10.0], 10),
        ([0.0, 0.0], [179.0, -179.0], 2),
        ([0.0, 0.0], [0.0, 180.0], 180),
        ([89.0, 91.0], [0.0, 0.0], 2),
    ],
)
def test_route_length(spark, lats, lngs, degrees):
    (km,) = evaluate(
        spark,
        route_km("lats", "lngs"),
        "lats array<double>, lngs array<double>",
        [(lats, lngs)],
    )
    assert km == pytest.approx(degrees * KM_PER_DEGREE)


def test_distance_is_numerically_stable_for_antipodal_and_coincident_points(spark):
    lat = F.col("id") / 100
    antipodal_km = great_circle_km(lat, F.lit(10.0), -lat, F.lit(-170.0))
    coincident_km = great_circle_km(lat, F.lit(10.0), 180 - lat, F.lit(-170.0))
    extremes = (
        spark.range(9000)
        .agg(F.min(antipodal_km), F.max(antipodal_km), F.max(coincident_km))
        .first()
    )
    assert tuple(extremes) == pytest.approx(
        (math.pi * 6371, math.pi * 6371, 0), abs=1e-3
    )


def test_distance_is_null_for_null_coordinate(spark):
    distance = great_circle_km("lat", F.lit(0.0), F.lit(0.0), F.lit(0.0))
    assert evaluate(spark, distance, "lat double", [(None,)]) == [None]


def test_angle_wrapping_and_bearing(spark):
    angles = [(180.0,), (-180.0,), (0.1,), (725.0,), (-190.0,)]
    assert evaluate(spark, wrap_degrees(F.col("a")), "a double", angles) == [
        -180,
        -180,
        0.1,
        5,
        170,
    ]
    bearing_col = bearing(F.lit(0.0), F.lit(179.0), "lat", "lng")
    targets = [(5.0, 179.0), (0.0, -179.0), (0.0, 170.0)]
    assert evaluate(
        spark, bearing_col, "lat double, lng double", targets
    ) == pytest.approx([0, 90, -90])


def test_time_functions_ignore_session_timezone_and_support_negative_epochs(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    timestamps = [(dst_gap_time,), (datetime(1969, 12, 31, 23, 59, 59),)]
    seconds = to_epoch("t")
    values = F.struct(
        seconds, floor_to(seconds, 3600), ceil_to(seconds, 1800), from_epoch(seconds)
    )
    assert [
        tuple(row) for row in evaluate(spark, values, "t timestamp_ntz", timestamps)
    ] == [
        (1741487400, 1741485600, 1741487400, timestamps[0][0]),
        (-1, -3600, 0, timestamps[1][0]),
    ]


def test_track_is_sorted_and_keeps_first_complete_point_per_timestamp(spark):
    trail = [{"ts": 9, "lat": None}, {"ts": 9, "lat": 2.0}, None, {"ts": 9, "lat": 1.0}]
    trail += [{"lat": 3.0}, {"ts": 4, "lat": 4.0}]
    assert evaluate(spark, track("lat")["lat"], TRAIL_SCHEMA, [(trail,), (None,)]) == [
        [4.0, 2.0],
        [],
    ]


def test_cruise_requires_two_points_near_max_altitude(spark):
    climbing = [
        {"ts": ts, "alt": 1000.0 * ts, "spd": 100.0 * ts} for ts in (1, 2, 3, 3)
    ]
    cruising = [
        *climbing,
        {"ts": 4, "alt": 2900.0, "spd": 310.0},
        {"ts": 5, "alt": 3000.0, "spd": 999.0},
    ]
    assert evaluate(
        spark, cruise(), TRAIL_SCHEMA, [(climbing,), (cruising,), (None,)]
    ) == [None, (3000.0, 310.0), None]
