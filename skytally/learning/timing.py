"""Flight duration and late arrival prediction.

Both jobs train on all but the last day, save the model to ``<job>/model``, score the last day with the saved
model, and write model and baseline test errors to ``<job>/metrics``.
"""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import clamp
from skytally.functions.geo import eastward_fraction
from skytally.functions.text import (
    epoch_time,
    null_if_missing,
    manufacturer_of,
    fill_missing,
)
from skytally.functions.times import HOUR
from skytally.learning.holdout import split_flights
from skytally.operators.joins import join_lookup
from skytally.operators.ranking import most_frequent
from skytally.plans.flights import (
    DESTINATION,
    LATE_THRESHOLD_SECONDS,
    ORIGIN,
    ROUTE_COLUMNS,
    ROUTE_COORDINATE_COLUMNS,
    read_airports_with_coordinates,
    with_airport_coordinates,
)
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.metrics import report_metrics
from skytally.sources.tables import materialize, temporary_table, write_table

# Taxi, climb and approach overhead, expressed as an approximate equivalent cruise distance.
_OVERHEAD_KM = 300.0
# Features with a per-category pace effect. Each is fitted on the residuals of the preceding ones.
_CATEGORICAL_FEATURES = ("manufacturer", "model", "airline")
# Slower aircraft fly shorter routes, so distance and pace effects are fitted alternately.
_BACKFITTING_PASSES = 3
# Shrinkage prior for pace effects, as a pseudo-count of flights with zero effect.
_PRIOR_FLIGHTS = 1.0
# Durations with a larger absolute log residual are treated as corrupt.
_PLAUSIBLE_ERROR = 0.7
# Likelihood-ratio test critical value (chi-squared, 4 degrees of freedom, p = 0.001).
_DEVIANCE_THRESHOLD = 18.5


def predict_flight_duration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted and actual duration in seconds for each flight on the last day.

    The baseline is a linear regression on the distance between airports. The model applies multiplicative
    corrections for cruise length, wind, and the pace of each manufacturer, aircraft model and airline. The
    correction weight is tuned on a 20% validation split of the training flights. Unless the corrections give a
    significant improvement there, only the baseline is used.
    """
    folder = resolve_output_folder(spark, output_dir, "flight_duration")
    with temporary_table(_duration_features(spark, data_dir)) as flights:
        training = flights.filter(
            ~F.col("is_test") & F.col("actual_seconds").isNotNull()
        )
        _train_durations(training, join_path(folder, "model"))
        predictions = materialize(
            _score_durations(flights.filter("is_test"), join_path(folder, "model"))
        )
        n_training = training.count()
    actual = F.col("actual_seconds")
    metrics = predictions.agg(
        F.count(actual).alias("test_flights"),
        F.avg(F.abs(F.col("predicted_seconds") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("on_line") - actual)).alias("baseline_mean_absolute_error"),
    )
    report_metrics(
        spark, folder, training_flights=n_training, **metrics.first().asDict()
    )
    return predictions.select("flight_id", "actual_seconds", "predicted_seconds")


def _train_durations(training: DataFrame, folder: str) -> None:
    """Fit the duration model and write a pace table per categorical feature, plus ``coefficients``.

    The coefficients are ``line`` (baseline), ``shape`` (numeric feature weights) and ``trust`` (correction weight).
    """
    actual = F.col("actual_seconds")
    intercept = F.coalesce(F.regr_intercept(actual, "direct_km"), F.avg(actual))
    baseline_coefs = list(
        training.agg(intercept, F.zeroifnull(F.regr_slope(actual, "direct_km"))).first()
    )
    training = _with_linear_baseline(training, baseline_coefs).withColumn(
        "is_held_out", F.xxhash64("flight_id") % 5 == 0
    )

    residual = F.log(actual / F.col("base")) - F.col("correction")
    in_cruise = F.col("in_cruise")
    pace = F.sum(in_cruise * clamp(residual, -_PLAUSIBLE_ERROR, _PLAUSIBLE_ERROR)) / (
        F.sum(in_cruise**2) + _PRIOR_FLIGHTS
    )
    coefs = [0.0] * len(_shape_features())
    inliers = training.withColumn("correction", F.lit(0.0))
    for _ in range(_BACKFITTING_PASSES):
        coefs = np.add(
            coefs,
            _least_squares(
                inliers.filter("NOT is_held_out"), _shape_features(), residual
            ),
        ).tolist()
        fitted = training.withColumn(
            "correction", _weighted_sum(_shape_features(), coefs)
        )
        for feature in _CATEGORICAL_FEATURES:
            pace_effects = (
                fitted.filter("NOT is_held_out")
                .groupBy(feature)
                .agg(pace.alias("pace"))
            )
            fitted = _with_pace_correction(
                fitted, write_table(pace_effects, join_path(folder, feature)), feature
            )
        inliers = fitted.filter(F.abs(residual) < _PLAUSIBLE_ERROR)

    weight_grid = [0.0, 0.25, 0.5, 0.75, 1.0]
    gains = [
        F.abs(F.col("base") - actual) - F.abs(_corrected_duration(weight) - actual)
        for weight in weight_grid
    ]
    lower_bounds = (
        F.zeroifnull(
            F.avg(gain) - 2 * F.try_divide(F.stddev(gain), F.sqrt(F.count("*")))
        )
        for gain in gains
    )
    weight = weight_grid[
        np.argmax(fitted.filter("is_held_out").agg(*lower_bounds).first())
    ]
    _write_coefficients(
        training.sparkSession, folder, line=baseline_coefs, shape=coefs, trust=[weight]
    )


def _score_durations(flights: DataFrame, folder: str) -> DataFrame:
    """Add ``on_line`` (baseline) and ``predicted_seconds`` from the saved model; null if it had no training data."""
    read_parquet = flights.sparkSession.read.parquet
    coefs = read_parquet(join_path(folder, "coefficients")).first()
    flights = _with_linear_baseline(flights, coefs.line).withColumn(
        "correction", _weighted_sum(_shape_features(), coefs.shape)
    )
    for feature in _CATEGORICAL_FEATURES:
        flights = _with_pace_correction(
            flights, read_parquet(join_path(folder, feature)), feature
        )
    return flights.withColumn(
        "predicted_seconds",
        F.when(F.isnotnull("on_line"), _corrected_duration(*coefs.trust)),
    )


def _with_linear_baseline(flights: DataFrame, coefs: list[float | None]) -> DataFrame:
    baseline = _weighted_sum([F.lit(1.0), F.col("direct_km")], coefs)
    return flights.withColumns(
        {"on_line": baseline, "base": F.greatest(baseline, F.lit(1.0))}
    )


def _shape_features() -> list[Column]:
    return [
        F.lit(1.0),
        F.log("base"),
        F.col("log_distance"),
        F.col("in_cruise"),
        F.col("tail_wind"),
    ]


def _with_pace_correction(
    flights: DataFrame, pace_effects: DataFrame, join_key: str
) -> DataFrame:
    correction = F.col("correction") + F.col("in_cruise") * F.zeroifnull("pace")
    return (
        join_lookup(flights, pace_effects, [join_key], "left")
        .withColumn("correction", correction)
        .drop("pace")
    )


def _corrected_duration(correction_weight: float) -> Column:
    return F.col("base") * F.exp(correction_weight * clamp("correction", -20.0, 20.0))


def _weighted_sum(features: list[Column], weights: list[float | None]) -> Column:
    return sum(feature * F.lit(weight) for feature, weight in zip(features, weights))


def _least_squares(
    df: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Return regression weights with a small ridge penalty, aggregating the normal equations in one pass."""
    sums = df.agg(
        *(F.zeroifnull(F.sum(a * b)) for a in features for b in (*features, target))
    ).first()
    system = np.reshape(sums, (len(features), -1))
    return np.linalg.solve(
        system[:, :-1] + 1e-3 * np.eye(len(features)), system[:, -1]
    ).tolist()


def _write_coefficients(
    spark: SparkSession, folder: str, **coefs: list[float | None]
) -> None:
    columns = (
        F.lit(values).cast("array<double>").alias(name)
        for name, values in coefs.items()
    )
    write_table(
        spark.range(1, numPartitions=1).select(*columns),
        join_path(folder, "coefficients"),
    )


def _duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    duration = epoch_time("time_details.real.arrival") - epoch_time(
        "time_details.real.departure"
    )
    flights = split_flights(
        spark,
        data_dir,
        *ROUTE_COLUMNS,
        airline=fill_missing("airline_icao"),
        model=fill_missing("aircraft_model"),
        actual_seconds=F.when(duration > 0, duration),
    )
    direct_km = F.col("direct_km")
    cruise_fraction = direct_km / (direct_km + _OVERHEAD_KM)
    return with_airport_coordinates(
        flights, read_airports_with_coordinates(spark, data_dir)
    ).select(
        "flight_id",
        "is_test",
        "actual_seconds",
        "direct_km",
        F.log1p(direct_km / _OVERHEAD_KM).alias("log_distance"),
        cruise_fraction.alias("in_cruise"),
        (eastward_fraction(*ROUTE_COORDINATE_COLUMNS) * cruise_fraction).alias(
            "tail_wind"
        ),
        manufacturer_of("model").alias("manufacturer"),
        "model",
        "airline",
    )


def predict_late_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict, as of take-off, the probability that each flight on the last day arrives over 15 minutes late.

    Uses logistic regression on the departure delay relative to that threshold, scaled by how much time a flight
    of that length can still gain or lose, and on the route's alignment with the prevailing westerly wind.
    The baselines are the training late rate and a rule that a late departure implies a late arrival. The model
    falls back to the late rate if the features are not statistically significant (for example, when all labels
    are equal), and to the departure rule only if there is no training data.
    """
    folder = resolve_output_folder(spark, output_dir, "late_arrival")
    with temporary_table(_departed_flights(spark, data_dir)) as flights:
        flights = flights.withColumn("label", F.col("arrived_late").cast("double"))
        n_training = _train_lateness(
            flights.filter("NOT is_test"), join_path(folder, "model")
        )
        predictions = materialize(
            _score_lateness(flights.filter("is_test"), join_path(folder, "model"))
        )

    def mean_squared_error(probability: Column) -> Column:
        return F.avg(F.pow(probability - F.col("label"), 2))

    metrics = predictions.agg(
        F.count("label").alias("test_flights"),
        mean_squared_error(F.col("late_probability")).alias("mean_squared_error"),
        mean_squared_error(F.col("late_share")).alias("constant_mean_squared_error"),
        mean_squared_error(F.col("left_late")).alias(
            "departure_rule_mean_squared_error"
        ),
    )
    report_metrics(
        spark, folder, training_flights=n_training, **metrics.first().asDict()
    )
    return predictions.select("flight_id", "arrived_late", "late_probability")


def _train_lateness(flights: DataFrame, folder: str) -> int:
    """Fit the late arrival model and return the number of training flights.

    Writes the ``airports`` table and a ``coefficients`` table with ``share`` (late rate) and ``weights``.
    """
    airports = write_table(
        _infer_airport_positions(flights), join_path(folder, "airports")
    )
    training = with_airport_coordinates(
        flights.filter(F.col("label").isNotNull()), airports, "left"
    )
    late_rate, n_flights = training.agg(F.avg("label"), F.count("*")).first()
    weights = []
    if n_flights and 0 < late_rate < 1:
        features = array_to_vector(F.array(*_lateness_features()))
        model = LogisticRegression(regParam=1 / n_flights, tol=1e-5).fit(
            training.withColumn("features", features)
        )
        losses = model.summary.objectiveHistory
        if 2 * n_flights * (losses[0] - losses[-1]) > _DEVIANCE_THRESHOLD:
            weights = [model.intercept, *model.coefficients.toArray().tolist()]
    _write_coefficients(
        flights.sparkSession, folder, share=[late_rate], weights=weights
    )
    return n_flights


def _score_lateness(flights: DataFrame, folder: str) -> DataFrame:
    """Add ``late_probability`` from the saved model, plus the ``late_share`` and ``left_late`` baselines."""
    read_parquet = flights.sparkSession.read.parquet
    coefs = read_parquet(join_path(folder, "coefficients")).first()
    log_odds = _weighted_sum(
        [F.lit(1.0), *_lateness_features()], coefs.weights or [None]
    )
    return (
        with_airport_coordinates(
            flights, read_parquet(join_path(folder, "airports")), "left"
        )
        .withColumn("late_share", F.lit(*coefs.share).cast("double"))
        .withColumn("left_late", (F.col("excess_delay") > 0).cast("double"))
        .withColumn(
            "late_probability",
            F.coalesce(1 / (1 + F.exp(-log_odds)), "late_share", "left_late"),
        )
    )


def _departed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    def get_endpoint(airport_column: str, index: int) -> Column:
        position = (
            F.round(F.try_element_at(f"trail.{name}", F.lit(index)), 1).alias(name)
            for name in ("lat", "lng")
        )
        return F.struct(
            null_if_missing(airport_column).alias("airport_iata"), *position
        )

    scheduled_departure, scheduled_arrival, actual_departure, actual_arrival = (
        epoch_time(f"time_details.{kind}.{event}")
        for kind in ("scheduled", "real")
        for event in ("departure", "arrival")
    )
    flights = split_flights(
        spark,
        data_dir,
        *ROUTE_COLUMNS,
        excess_delay=actual_departure - scheduled_departure - LATE_THRESHOLD_SECONDS,
        scheduled_seconds=scheduled_arrival - scheduled_departure,
        arrived_late=actual_arrival - scheduled_arrival > LATE_THRESHOLD_SECONDS,
        trail_ends=F.array(
            get_endpoint(ORIGIN, -1),
            F.when(actual_arrival.isNotNull(), get_endpoint(DESTINATION, 1)),
        ),
    )
    return flights.dropna(subset=["excess_delay", "scheduled_seconds"])


def _infer_airport_positions(flights: DataFrame) -> DataFrame:
    """Infer each airport's position from its most frequent trail endpoint, including for unlisted airports."""
    endpoint_counts = (
        flights.select(F.inline("trail_ends"))
        .dropna()
        .groupBy("airport_iata", "lat", "lng")
        .count()
    )
    position = most_frequent(F.struct("lat", "lng"), "count").alias("position")
    return (
        endpoint_counts.groupBy("airport_iata")
        .agg(position)
        .select("airport_iata", "position.*")
    )


def _lateness_features() -> list[Column]:
    """Return the late arrival features, bounded so that a corrupt timestamp cannot dominate the fit."""
    hours = clamp(F.col("scheduled_seconds") / HOUR, 0.5, 24.0)
    scaled_delay = F.col("excess_delay") / LATE_THRESHOLD_SECONDS / F.sqrt(hours)
    tail_wind = eastward_fraction(*ROUTE_COORDINATE_COLUMNS) * F.sqrt(hours)
    return [F.tanh(scaled_delay), F.tanh(scaled_delay / 4), F.log(hours), tail_wind]
