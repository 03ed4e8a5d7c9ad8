"""Tests that approximate jobs stay within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from skytally.catalog import JOBS
from skytally.plans.flights_sql import (
    LATEST_FLIGHTS,
    LATEST_ROUTES,
    HAS_VALID_COORDINATES,
    ORIGIN_CONTINENT,
    track,
)
from tests.support import (
    make_leg,
    make_report,
    query_rows,
    collect_sorted_tuples,
    unit_vector,
    write_tables,
)

DATASET_FIXTURES = ["large_sample", "awkward", "crowd"]


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write a dataset with enough distinct values under one key that sketches are no longer exact."""
    common_fields = {
        "airline_icao": "AAA",
        "on_ground": "0",
        "origin_airport_timezone_name": "Asia/X",
    }
    records = [
        make_leg(
            n, "A", "B", captured=n * 11, registration=f"R{n % 50_000}", **common_fields
        )
        | {
            "trail": [
                {"lat": 0.0, "lng": 0.0},
                {"lat": 0.0, "lng": n * 7919 % 80_000 / 1000},
            ]
        }
        for n in range(80_000)
    ]
    reports = [
        make_report(n, f"f{n}", 0, airline_icao="AAA", registration=f"R{n % 50_000}")
        for n in range(80_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        flight_records=records,
        position_reports=reports,
    )


def assert_estimates_are_close(estimates_df, data_dir, exact_sql):
    """Assert that the last two columns (distinct counts) are within 5% or 2 of exact and the others match."""
    expected = sorted(tuple(row.values()) for row in query_rows(data_dir, exact_sql))
    actual = collect_sorted_tuples(estimates_df)
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    for row, expected_row in zip(actual, expected):
        assert row[-2:] == pytest.approx(expected_row[-2:], rel=0.05, abs=2)
        assert [count == 0 for count in row[-2:]] == [
            count == 0 for count in expected_row[-2:]
        ]


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_aircraft_by_airline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT airline_icao, count(*), count(DISTINCT nullif(registration, 'N/A')), count(DISTINCT flight_id)
        FROM position_reports WHERE airline_icao <> 'N/A' GROUP BY ALL
    """
    assert_estimates_are_close(
        JOBS["approx_aircraft_by_airline"](spark, data_dir), data_dir, exact_sql
    )


@pytest.mark.parametrize(
    "name", ["approx_aircraft_by_airline", "approx_rolling_aircraft_by_airport"]
)
def test_estimates_ignore_duplicates_and_row_order(spark, tmp_path, name):
    def compute_estimates(data_dir, ids):
        records = [make_leg(n, "A", "B", registration=f"R{n}") for n in ids]
        reports = [
            make_report(n, f"f{n}", 0, airline_icao="AAA", registration=f"R{n}")
            for n in ids
        ]
        result_df = JOBS[name](
            spark,
            write_tables(data_dir, flight_records=records, position_reports=reports),
        )
        return collect_sorted_tuples(result_df.drop("reports"))

    ids = list(range(5000))
    assert compute_estimates(tmp_path / "copied", ids[::-3] + ids) == compute_estimates(
        tmp_path / "plain", ids
    )


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_rolling_aircraft_counts_use_stored_sketches(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        WITH seen AS (
            SELECT unnest([origin_airport_iata, destination_airport_iata]) AS code, captured_at::DATE AS day,
                registration
            FROM flight_records WHERE registration <> 'N/A'
        )
        SELECT a.code, a.day, count(DISTINCT registration) FILTER (b.day = a.day), count(DISTINCT registration)
        FROM (SELECT DISTINCT code, day FROM seen WHERE code <> 'N/A') a
        JOIN seen b ON a.code = b.code AND b.day BETWEEN a.day - 6 AND a.day GROUP BY 1, 2
    """
    estimates_df = JOBS["approx_rolling_aircraft_by_airport"](
        spark, data_dir, str(tmp_path)
    )
    assert all("aircraft_sketches" in path for path in estimates_df.inputFiles())
    assert_estimates_are_close(estimates_df, data_dir, exact_sql)


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT {ORIGIN_CONTINENT}, list(route_distance ORDER BY route_distance) FROM {LATEST_ROUTES}
        WHERE on_ground = '0' AND origin_airport_timezone_name <> 'N/A' GROUP BY ALL
    """
    distances = dict(row.values() for row in query_rows(data_dir, exact_sql))
    actual = collect_sorted_tuples(
        JOBS["approx_route_distance_quantiles"](spark, data_dir)
    )
    assert [row[:2] for row in actual] == sorted(
        (name, len(values)) for name, values in distances.items()
    )
    for continent, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((p - 0.005) * n), 1)
            high = min(math.ceil((p + 0.005) * n) + 1, n)
            assert (
                distances[continent][low - 1] - 1e-6
                <= estimate
                <= distances[continent][high - 1] + 1e-6
            )


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_frequent_routes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT origin_airport_iata AS a, destination_airport_iata AS b, count(*) AS n FROM position_reports
        WHERE a <> 'N/A' AND b <> 'N/A' GROUP BY ALL
    """
    counts = {(row["a"], row["b"]): row["n"] for row in query_rows(data_dir, exact_sql)}
    total = sum(counts.values())
    actual = collect_sorted_tuples(JOBS["approx_frequent_routes"](spark, data_dir))
    assert {route for route, n in counts.items() if n >= 0.001 * total} <= {
        row[:2] for row in actual
    }
    assert all(
        row[2:] == (total, counts[row[:2]]) and row[3] >= 0.0008 * total
        for row in actual
    )


def km_to_arc(point, start, end):
    """Return the distance to the arc in km by projecting onto its plane, a different method from the library's."""
    candidates = [start, end]
    if np.linalg.norm(np.cross(start, end)) > 1e-12:
        weights = np.linalg.lstsq(np.column_stack([start, end]), point, rcond=None)[0]
        projection = weights[0] * start + weights[1] * end
        if weights.min() > 0:
            candidates.append(projection / np.linalg.norm(projection))
    return min(
        2 * 6371 * math.asin(min(np.linalg.norm(point - candidate) / 2, 1))
        for candidate in candidates
    )


def douglas_peucker_size(points):
    if len(points) < 3:
        return len(points)
    errors = [km_to_arc(point, points[0], points[-1]) for point in points[1:-1]]
    split = 1 + int(np.argmax(errors))
    if max(errors) <= 2:
        return 2
    return (
        douglas_peucker_size(points[: split + 1])
        + douglas_peucker_size(points[split:])
        - 1
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_simplified_trails_preserve_shape_with_few_points(
    spark, request, settings, tables
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    data_dir = request.getfixturevalue(tables)
    tracks = defaultdict(dict)
    for row in query_rows(
        data_dir, f"SELECT * FROM {track(HAS_VALID_COORDINATES)} ORDER BY ts"
    ):
        tracks[row["flight_id"]][row["ts"]] = np.array(
            unit_vector(row["lat"], row["lng"])
        )
    actual = collect_sorted_tuples(JOBS["simplify_trails"](spark, data_dir))
    assert [row[0] for row in actual] == sorted(
        row["flight_id"] for row in query_rows(data_dir, f"FROM {LATEST_FLIGHTS}")
    )

    for flight_id, point_count, retained_ts in actual:
        positions, timestamps = tracks[flight_id], list(tracks[flight_id])
        assert point_count == len(timestamps) and retained_ts == sorted(
            set(retained_ts) & set(timestamps)
        )
        assert retained_ts[:1] == timestamps[:1] and retained_ts[-1:] == timestamps[-1:]
        for start, end in zip(retained_ts, retained_ts[1:]):
            for dropped_ts in timestamps[
                timestamps.index(start) + 1 : timestamps.index(end)
            ]:
                assert (
                    km_to_arc(positions[dropped_ts], positions[start], positions[end])
                    <= 2 + 1e-6
                )
    reference_size = sum(
        douglas_peucker_size(list(positions.values())) for positions in tracks.values()
    )
    assert sum(len(row[2]) for row in actual) <= 1.01 * reference_size
