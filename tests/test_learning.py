"""Tests that models beat their baselines on the held-out day, avoid label leakage and detect synthetic patterns."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skytally.catalog import JOBS
from skytally.plans.flights_sql import (
    LATEST_FLIGHTS,
    MANUFACTURER,
    HAS_VALID_COORDINATES,
    HAS_DISTINCT_AIRPORTS,
    parse_epoch_time,
    km,
    points,
)
from tests.support import (
    KM_PER_DEGREE,
    START_TS,
    assert_matches_sql,
    assert_same_rows,
    append_input_file,
    make_leg,
    read_metrics,
    collect_rows,
    query_rows,
    query_arrow_table,
    collect_sorted_tuples,
    write_tables,
)

PREDICTORS = [
    "predict_flight_duration",
    "predict_late_arrival",
    "predict_destination",
    "infer_missing_manufacturer",
]

FLIGHTS = f"""(
    SELECT flight_id, captured_at::DATE = (SELECT max(captured_at)::DATE FROM flight_records) AS is_test, on_ground,
        coalesce(airline_icao, 'N/A') AS airline, nullif(origin_airport_iata, 'N/A') AS origin,
        nullif(destination_airport_iata, 'N/A') AS actual_destination,
        CASE WHEN aircraft_model <> 'N/A' THEN {MANUFACTURER} END AS actual_manufacturer,
        {km("o.lat", "o.lng", "d.lat", "d.lng")} AS km,
        {parse_epoch_time("real.arrival")} - {parse_epoch_time("real.departure")} AS seconds,
        CASE WHEN seconds > 0 THEN seconds END AS actual_seconds,
        {parse_epoch_time("real.arrival")} - {parse_epoch_time("scheduled.arrival")} > 900 AS arrived_late,
        CASE WHEN {parse_epoch_time("scheduled.arrival")} IS NOT NULL
            THEN {parse_epoch_time("real.departure")} - {parse_epoch_time("scheduled.departure")} > 900 END AS left_late
    FROM {LATEST_FLIGHTS} LEFT JOIN airports o ON o.airport_iata = origin_airport_iata
        LEFT JOIN airports d ON d.airport_iata = destination_airport_iata
)"""

# Expected rows for each job, excluding the prediction columns.
REFERENCE_QUERIES = {
    "predict_flight_duration": f"SELECT flight_id, actual_seconds FROM {FLIGHTS} WHERE is_test AND km IS NOT NULL",
    "predict_late_arrival": f"SELECT flight_id, arrived_late FROM {FLIGHTS} WHERE is_test AND left_late IS NOT NULL",
    "predict_destination": f"""
        SELECT flight_id, actual_destination FROM {FLIGHTS} WHERE is_test AND origin IS NOT NULL AND on_ground = '0'
    """,
    "infer_missing_manufacturer": f"""
        SELECT flight_id, actual_manufacturer FROM {FLIGHTS} WHERE is_test OR actual_manufacturer IS NULL
    """,
    "predict_arrival_time": f"""
        SELECT flight_id, destination_airport_iata, max(ts) AS position_ts
        FROM {points(LATEST_FLIGHTS, f"alt > 0 AND spd IS NOT NULL AND {HAS_VALID_COORDINATES}")} JOIN {LATEST_FLIGHTS} USING (flight_id)
        WHERE on_ground = '0' AND {parse_epoch_time("real.arrival")} IS NULL
            AND destination_airport_iata IN (SELECT airport_iata FROM airports WHERE lat + lng IS NOT NULL)
            AND flight_id IN (SELECT flight_id FROM {FLIGHTS} WHERE is_test)
        GROUP BY ALL
    """,
    "cluster_flight_profiles": f"""
        SELECT flight_id, max(alt) AS max_alt, max(spd) AS max_spd, max(ts) - min(ts) AS airborne_seconds
        FROM {points(LATEST_FLIGHTS, "alt > 0 AND spd IS NOT NULL")} GROUP BY flight_id HAVING count(*) > 1
    """,
    "route_corridors": f"""
        SELECT flight_id, origin_airport_iata, destination_airport_iata FROM {LATEST_FLIGHTS}
        WHERE {HAS_DISTINCT_AIRPORTS} AND {parse_epoch_time("real.arrival")} IS NOT NULL
    """,
    "unusual_trajectories": f"SELECT flight_id FROM {LATEST_FLIGHTS}",
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_every_eligible_flight_has_a_prediction(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = JOBS[name](spark, data_dir)
    reference_columns = query_arrow_table(
        data_dir, REFERENCE_QUERIES[name]
    ).column_names
    assert_matches_sql(
        result_df.select(*reference_columns), data_dir, REFERENCE_QUERIES[name]
    )
    predictions = [row[-1] for row in result_df.collect()]
    assert None not in predictions and all(
        math.isfinite(value) for value in predictions if isinstance(value, float)
    )


def held_out(spark, data_dir, output_dir, job_name, condition):
    """Return the training and test flights matching the condition, adding the job's ``prediction`` to test flights."""
    predictions = {
        row[0]: row[2]
        for row in JOBS[job_name](spark, data_dir, str(output_dir)).collect()
    }
    flights = query_rows(data_dir, f"FROM {FLIGHTS} WHERE {condition}")
    test = [
        flight | {"prediction": predictions[flight["flight_id"]]}
        for flight in flights
        if flight["is_test"]
    ]
    assert len(test) >= 100
    return [flight for flight in flights if not flight["is_test"]], test


def column_to_array(rows, column):
    return np.array([row[column] for row in rows], dtype=float)


def get_majority_labels(rows, keys, label):
    label_counts = defaultdict(Counter)
    for row in rows:
        label_counts[tuple(row[key] for key in keys)][row[label]] += 1
    return {
        key: min(counts, key=lambda value: (-counts[value], value))
        for key, counts in label_counts.items()
    }


@pytest.fixture(params=["sample", "large_sample"])
def realistic(request):
    return request.getfixturevalue(request.param)


def test_duration_model_beats_linear_regression_on_distance(spark, realistic, tmp_path):
    training, test = held_out(
        spark, realistic, tmp_path, "predict_flight_duration", "km + actual_seconds > 0"
    )
    coefficients = np.polyfit(
        column_to_array(training, "km"), column_to_array(training, "actual_seconds"), 1
    )
    model_mae = np.abs(
        column_to_array(test, "prediction") - column_to_array(test, "actual_seconds")
    ).mean()
    baseline_mae = np.abs(
        np.polyval(coefficients, column_to_array(test, "km"))
        - column_to_array(test, "actual_seconds")
    ).mean()
    metrics = read_metrics(tmp_path / "flight_duration")
    assert model_mae < 0.6 * baseline_mae
    assert metrics["mean_absolute_error"] == pytest.approx(model_mae)
    assert metrics["baseline_mean_absolute_error"] == pytest.approx(baseline_mae)


def compute_late_arrival_errors(spark, data_dir, output_dir):
    condition = "left_late IS NOT NULL AND arrived_late IS NOT NULL"
    training, test = held_out(
        spark, data_dir, output_dir, "predict_late_arrival", condition
    )
    predictions = {
        "mean_squared_error": column_to_array(test, "prediction"),
        "constant_mean_squared_error": column_to_array(training, "arrived_late").mean(),
        "departure_rule_mean_squared_error": column_to_array(test, "left_late"),
    }
    return {
        metric: ((predicted - column_to_array(test, "arrived_late")) ** 2).mean()
        for metric, predicted in predictions.items()
    }


def test_late_arrival_error_is_within_bounds_and_reported(spark, realistic, tmp_path):
    errors = compute_late_arrival_errors(spark, realistic, tmp_path)
    model_mse, constant_mse, rule_mse = errors.values()
    assert model_mse <= constant_mse and model_mse <= rule_mse + 0.05
    assert {
        metric: read_metrics(tmp_path / "late_arrival")[metric] for metric in errors
    } == pytest.approx(errors)


XFAIL_BASELINE_WINS = pytest.mark.xfail(
    strict=True,
    reason="on these 104 flights the rule errs on 6%, against 10% over all days",
)


@pytest.mark.parametrize(
    "tables", [pytest.param("sample", marks=XFAIL_BASELINE_WINS), "large_sample"]
)
def test_late_arrival_model_beats_constant_and_departure_rule_baselines(
    spark, request, tmp_path, tables
):
    errors = compute_late_arrival_errors(
        spark, request.getfixturevalue(tables), tmp_path
    )
    assert min(errors, key=errors.get) == "mean_squared_error"


@pytest.mark.parametrize(
    ("name", "subject", "keys", "condition"),
    [
        (
            "predict_destination",
            "destination",
            ["origin", "airline"],
            "origin IS NOT NULL AND (NOT is_test OR on_ground = '0')",
        ),
        ("infer_missing_manufacturer", "manufacturer", ["airline"], "true"),
    ],
)
def test_classifiers_beat_majority_baseline(
    spark, realistic, tmp_path, name, subject, keys, condition
):
    label = f"actual_{subject}"
    training, test = held_out(
        spark, realistic, tmp_path, name, f"{label} IS NOT NULL AND {condition}"
    )
    majority_labels = get_majority_labels(training, keys, label)
    fallback = (
        get_majority_labels(training, [], label)[()]
        if subject == "manufacturer"
        else None
    )
    accuracy = np.mean([row["prediction"] == row[label] for row in test])
    baseline = np.mean(
        [
            majority_labels.get(tuple(row[key] for key in keys), fallback) == row[label]
            for row in test
        ]
    )
    assert accuracy > baseline + 0.05
    assert {row["prediction"] for row in test} <= {row[label] for row in training}
    expected = {
        "test_flights": len(test),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert read_metrics(tmp_path / subject) == pytest.approx(expected)


@pytest.mark.parametrize("name", PREDICTORS)
def test_held_out_labels_do_not_leak_into_predictions(spark, sample, tmp_path, name):
    records = query_rows(sample, "FROM flight_records")
    last_day = max(row["captured_at"] for row in records).date()
    for row in (row for row in records if row["captured_at"].date() == last_day):
        row |= {
            "status_text": "changed",
            "registration": "changed",
            "aircraft_history": None,
        }
        if name == "predict_destination":
            row |= {
                "destination_airport_iata": "ZZZ",
                "destination_airport_name": "changed",
            }
        elif name == "infer_missing_manufacturer":
            row["aircraft_model"] = "Changed 1"
        elif actual_times := (row["time_details"] or {}).get("real"):
            actual_times["arrival"], row["trail"] = "1999999999", None
    modified_dir = write_tables(
        tmp_path, flight_records=records, airports=query_rows(sample, "FROM airports")
    )
    before, after = (
        [(row[0], row[2]) for row in JOBS[name](spark, data_dir).collect()]
        for data_dir in (sample, modified_dir)
    )
    assert_same_rows(after, before)


AIRPORTS = [
    {"airport_iata": "A", "lat": 0.0, "lng": 175.0},
    {"airport_iata": "B", "lat": 0.0, "lng": -175.0},
]


def make_completed_flight(
    record_id, bulge_km=0.0, half_cycles=1, alt=35000.0, spd=450.0, steps=20, **fields
):
    """Build a completed flight from A to B, heading east along the equator across the antimeridian."""
    trail = [
        {
            "lat": -bulge_km
            * math.sin(math.pi * half_cycles * step / 20)
            / KM_PER_DEGREE,
            "lng": (355 + step / 2) % 360 - 180,
            "alt": alt * min(step, 20 - step, 3) / 3,
            "spd": spd,
            "ts": START_TS + 240 * step,
        }
        for step in range(steps, -1, -1)
    ]
    times = {"departure": str(START_TS), "arrival": str(START_TS + 4800)}
    details = {
        "trail": trail,
        "time_details": {"scheduled": times, "real": times},
        "aircraft_model": "Acme 1",
    }
    return make_leg(record_id, "A", "B", on_ground="0", **details | fields)


@pytest.mark.parametrize(
    ("name", "unlearned", "from_one_flight"),
    [
        (name, *expected)
        for name, expected in zip(
            PREDICTORS, [(None, 4800), (0, 0), (None, "B"), (None, "Acme")]
        )
    ],
)
def test_predictors_handle_empty_and_single_row_training_sets(
    spark, tmp_path, name, unlearned, from_one_flight
):
    data_dir = write_tables(
        tmp_path, flight_records=[make_completed_flight(1)], airports=AIRPORTS
    )
    assert [row[2] for row in JOBS[name](spark, data_dir).collect()] == [unlearned]
    append_input_file(
        data_dir, "flight_records", [make_completed_flight(2, captured=-1)]
    )
    assert [row[2] for row in JOBS[name](spark, data_dir).collect()] == [
        pytest.approx(from_one_flight)
    ]


def write_timed_flights(folder, count, duration_fn, departs_late=lambda n: False):
    """Write flights along the equator, each scheduled for one hour. Odd-numbered flights fall on the held-out day."""
    airports = [
        {"airport_iata": str(degrees), "lat": 0.0, "lng": float(degrees)}
        for degrees in range(40)
    ]
    rng, records = random.Random(3), []
    for n in range(count):
        origin, destination = rng.sample(range(40), 2)
        departure = START_TS + 1200 * departs_late(n)
        arrival = departure + round(
            duration_fn(n, abs(origin - destination) * KM_PER_DEGREE)
        )
        times = {
            "scheduled": {"departure": str(START_TS), "arrival": str(START_TS + 3600)},
            "real": {"departure": str(departure), "arrival": str(arrival)},
        }
        features = {
            "airline_icao": f"A{n // 2 % 701}",
            "aircraft_model": f"Acme {n % 7}",
        }
        records.append(
            make_leg(
                n,
                str(origin),
                str(destination),
                captured=n % 2 * 86400,
                time_details=times,
                **features,
            )
        )
    return write_tables(folder / "in", flight_records=records, airports=airports)


def test_duration_model_is_no_worse_than_baseline_on_linear_data(spark, tmp_path):
    rng = random.Random(4)
    data_dir = write_timed_flights(
        tmp_path, 2000, lambda _, km: 1800 + 4.3 * km + rng.gauss(0, 300)
    )
    JOBS["predict_flight_duration"](spark, data_dir, str(tmp_path))
    metrics = read_metrics(tmp_path / "flight_duration")
    assert metrics["mean_absolute_error"] <= metrics["baseline_mean_absolute_error"]


def test_duration_model_learns_rare_airline_effect_at_high_cardinality(spark, tmp_path):
    slow_ids = range(1400, 14_018, 1402)
    data_dir = write_timed_flights(
        tmp_path, 14_018, lambda n, km: 1800 + (6 if n - n % 2 in slow_ids else 4) * km
    )
    rows_by_flight = {
        row[0]: row
        for row in JOBS["predict_flight_duration"](
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    assert (
        spark.read.parquet(str(tmp_path / "flight_duration/model/airline")).count()
        == 701
    )
    for _, actual, predicted in (rows_by_flight[f"f{n + 1}"] for n in slow_ids):
        assert predicted == pytest.approx(actual, rel=0.12)


def test_single_class_training_overwrites_saved_model_with_constant(spark, tmp_path):
    for late_rate, seconds in ((1.0, 9000), (0.0, 1800)):
        data_dir = write_timed_flights(
            tmp_path / str(late_rate), 300, lambda *_: seconds, lambda n: n % 5 == 0
        )
        predictions_df = JOBS["predict_late_arrival"](spark, data_dir, str(tmp_path))
        assert set(collect_sorted_tuples(predictions_df, "late_probability")) == {
            (late_rate,)
        }
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "late_arrival/model/coefficients"))
        ) == [([late_rate], [])]


def test_arrival_time_model_beats_distance_over_speed_on_truncated_trails(
    spark, realistic, tmp_path
):
    records = query_rows(
        realistic,
        f"SELECT *, {parse_epoch_time('real.arrival')} AS arrival FROM {LATEST_FLIGHTS} ORDER BY flight_id",
    )
    last_day = max(row["captured_at"] for row in records).date()
    rng = random.Random(9)
    landed_flights = {
        row["flight_id"]: row
        for row in records
        if row["captured_at"].date() == last_day and row["arrival"] and row["trail"]
    }
    for row in landed_flights.values():
        row |= {
            "on_ground": "0",
            "time_details": None,
            "trail": row["trail"][rng.randrange(len(row["trail"])) :],
        }
    truncated_dir = write_tables(
        tmp_path,
        flight_records=records,
        airports=query_rows(realistic, "FROM airports"),
    )

    errors = []
    for flight_id, _, ts, remaining_km, predicted in JOBS["predict_arrival_time"](
        spark, truncated_dir
    ).collect():
        if flight := landed_flights.get(flight_id):
            knots = max(
                point["spd"] or 0
                for point in flight["trail"]
                if point and point["ts"] == ts
            )
            baseline = ts + remaining_km / (max(knots, 60) * 1.852) * 3600
            errors.append(
                (abs(predicted - flight["arrival"]), abs(baseline - flight["arrival"]))
            )
    model_error, baseline_error = np.median(errors, axis=0)
    assert len(errors) >= 50
    assert model_error < 0.6 * baseline_error


def test_clusters_are_compact_converged_and_stored_in_original_units(
    spark, realistic, tmp_path
):
    rows = collect_sorted_tuples(
        JOBS["cluster_flight_profiles"](spark, realistic, str(tmp_path))
    )
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [np.flatnonzero(labels == label) for label in range(5)]

    def compute_inertia(groups):
        return sum(
            ((scaled[group] - scaled[group].mean(axis=0)) ** 2).sum()
            for group in groups
        )

    assert set(labels) == set(range(5))
    centroids = np.array([scaled[group].mean(axis=0) for group in clusters])
    assert (
        np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert all(
        compute_inertia(clusters)
        <= compute_inertia(np.array_split(np.argsort(feature, kind="stable"), 5))
        for feature in scaled.T
    )
    expected_centroids = [
        (label, len(group), *features[group].mean(axis=0).tolist())
        for label, group in enumerate(clusters)
    ]
    assert_same_rows(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "profile_centres"))),
        expected_centroids,
    )


def test_clusters_are_independent_of_file_layout(spark, sample, tmp_path):
    records = query_rows(sample, "FROM flight_records ORDER BY hash(record_id)")
    for part in range(3):
        append_input_file(tmp_path, "flight_records", records[part::3])
    job = JOBS["cluster_flight_profiles"]
    assert collect_sorted_tuples(job(spark, str(tmp_path))) == collect_sorted_tuples(
        job(spark, sample)
    )


def test_detects_synthetic_corridors_despite_outliers_and_bad_positions(
    spark, tmp_path
):
    rng = random.Random(7)
    shapes = [(60, 1)] * 30 + [(-70, 1)] * 20 + [(70, 2)] * 12 + [(-300, 1)]
    records = [
        make_completed_flight(n, bulge_km + rng.uniform(-7, 7), half_cycles)
        for n, (bulge_km, half_cycles) in enumerate(shapes)
    ]
    records[0]["trail"][7] |= {"lat": 0.0, "lng": 0.0}
    outliers = [
        make_completed_flight(100 + n, bulge_km)
        for n, bulge_km in enumerate(range(-45, 45, 20))
    ]
    data_dir = write_tables(
        tmp_path,
        flight_records=[*records, *outliers, make_completed_flight(200, trail=None)],
        airports=AIRPORTS,
    )
    rows_by_flight = {
        row["flight_id"]: row
        for row in collect_rows(JOBS["route_corridors"](spark, data_dir))
    }
    assert [rows_by_flight[f"f{n}"]["corridor"] for n in range(62)] == [1] * 30 + [
        2
    ] * 20 + [3] * 12
    assert [
        rows_by_flight[flight]["corridor_bulge_km"] for flight in ("f0", "f30")
    ] == pytest.approx([60, -70], abs=10)
    assert [
        rows_by_flight[flight]["is_usual"] for flight in ("f0", "f30", "f50", "f62")
    ] == [True, True, True, False]
    assert (rows_by_flight["f200"]["corridor"], rows_by_flight["f200"]["traced"]) == (
        1,
        False,
    )


def test_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(8)
    normal_flights = [
        make_completed_flight(
            n, rng.uniform(20, 80), alt=rng.choice([34e3, 36e3]), spd=rng.gauss(450, 12)
        )
        for n in range(60)
    ]
    normal_flights[0]["trail"][7] |= {"lat": 0.0, "lng": 0.0}
    slow_model_flights = [
        make_completed_flight(
            60 + n, 50, alt=9000.0, spd=180.0, aircraft_model="Putter 2"
        )
        for n in range(12)
    ]
    partial_flights = [
        make_completed_flight(80, 50, steps=2),
        make_completed_flight(81, 50, steps=8),
        make_completed_flight(82, trail=None),
    ]
    anomalies = [
        make_completed_flight(90, 400),
        make_completed_flight(91, 50, alt=15000.0),
        make_completed_flight(92, 50, spd=250.0),
    ]
    anomalies.append(make_completed_flight(93, 50))
    anomalies[-1]["trail"][8:13] = make_completed_flight(93, -400)["trail"][8:13]
    data_dir = write_tables(
        tmp_path,
        flight_records=normal_flights
        + slow_model_flights
        + partial_flights
        + anomalies,
        airports=AIRPORTS,
    )
    flagged_df = JOBS["unusual_trajectories"](spark, data_dir).filter("is_unusual")
    reasons = dict(collect_sorted_tuples(flagged_df, "flight_id", "reason"))
    assert reasons == {"f90": "path", "f91": "altitude", "f92": "speed", "f93": "path"}


def test_bad_position_on_short_trail_is_not_flagged_and_rare_flights_use_fallback_peers(
    spark, tmp_path
):
    short_flights = [
        make_completed_flight(20 + steps, 50, steps=steps) for steps in (1, 2, 3)
    ]
    for flight in short_flights:
        flight["trail"][0] |= {"lat": 40.0, "lng": 10.0}
    rare_flights = [
        make_completed_flight(n, aircraft_model=model) | {"origin_airport_iata": "C"}
        for n, model in [(30, "Acme"), (31, "Odd")]
    ]
    normal_flights = [make_completed_flight(n, 50) for n in range(12)]
    data_dir = write_tables(
        tmp_path,
        flight_records=normal_flights + short_flights + rare_flights,
        airports=AIRPORTS,
    )
    rows_by_flight = {
        row["flight_id"]: row
        for row in collect_rows(JOBS["unusual_trajectories"](spark, data_dir))
    }
    assert not any(row["is_unusual"] for row in rows_by_flight.values())
    for flight, peer_group in (
        ("f0", "route_model"),
        ("f30", "manufacturer"),
        ("f31", "all"),
    ):
        for metric in ("altitude", "speed"):
            assert (
                rows_by_flight[flight][f"{metric}_score"],
                rows_by_flight[flight][f"{metric}_peers"],
            ) == (0, peer_group)


def test_corridor_with_at_most_one_flight_is_stored_with_null_is_usual(spark, tmp_path):
    records = [
        make_completed_flight(1, 50),
        make_completed_flight(2) | {"origin_airport_iata": "C"},
    ]
    data_dir = write_tables(tmp_path / "in", flight_records=records, airports=AIRPORTS)
    result_df = JOBS["route_corridors"](spark, data_dir, str(tmp_path))
    for df in (result_df, spark.read.parquet(str(tmp_path / "corridors"))):
        actual = collect_sorted_tuples(
            df, "origin_airport_iata", "corridor", "corridor_flights", "is_usual"
        )
        assert actual == [("A", 1, 1, None), ("C", 1, 0, None)]
