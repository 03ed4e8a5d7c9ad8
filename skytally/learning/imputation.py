"""Imputation of missing destinations and manufacturers from flights where they are known.

Both jobs train on all days but the last, save the model to ``<job>/model`` and predict with the saved copy.
Model and baseline accuracy on the last day are written to ``<job>/metrics``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import evaluate_once
from skytally.functions.geo import bearing
from skytally.functions.text import (
    is_active,
    null_if_missing,
    manufacturer_of,
    fill_missing,
)
from skytally.functions.trails import cruise, is_on_globe, step_km, trail_points
from skytally.learning.contexts import Contexts, predict_by_vote, fit_vote_classifier
from skytally.learning.holdout import split_flights
from skytally.plans.flights import DESTINATION, ORIGIN
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.metrics import report_metrics
from skytally.sources.tables import materialize, write_table

# Minimum distance from the starting point for a flight's bearing to be informative about its destination.
_MIN_DISPLACEMENT_KM = 20


def predict_destination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict destinations for the last day's active flights from their origin, airline, callsign and course.

    The baseline is the airline's most frequent destination from the same origin.
    """

    def bucket_course(width: int, offset: float = 0) -> Column:
        return F.floor(F.pmod(F.col("course") + offset, F.lit(360)) / width)

    contexts = {
        "origin_callsign": ["origin", "callsign"],
        "callsign": ["callsign"],
        "callsign_course": ["callsign", bucket_course(60)],
        "origin_airline_course": ["origin", "airline", bucket_course(45)],
        "origin_course": ["origin", bucket_course(30, offset=15)],
        "airline_course": ["airline", bucket_course(45, offset=22.5)],
        "origin_airline": ["origin", "airline"],
        "origin": ["origin"],
        "airline": ["airline"],
        "all": [],
    }
    flights = split_flights(
        spark,
        data_dir,
        active=is_active(),
        origin=null_if_missing(ORIGIN),
        airline=fill_missing("airline_icao"),
        callsign=null_if_missing("callsign"),
        course=_course_made_good(),
        actual=null_if_missing(DESTINATION),
    )
    return _impute(
        flights.filter(F.col("origin").isNotNull()),
        wanted=F.col("is_test") & F.col("active"),
        contexts=contexts,
        baseline=["origin_airline"],
        folder=resolve_output_folder(spark, output_dir, "destination"),
    ).toDF("flight_id", "actual_destination", "predicted_destination")


def infer_missing_manufacturer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the manufacturer for flights with an unknown aircraft model and for all flights on the last day.

    The features are airline, route, cruise altitude and cruise speed. The baseline is the airline's most
    frequent manufacturer.
    """

    def bucket_cruise(field: str, width: int) -> Column:
        return F.floor(F.col("cruise")[field] / width)

    contexts = {
        "airline_level_speed": [
            "airline",
            bucket_cruise("alt", 2000),
            bucket_cruise("spd", 40),
        ],
        "airline_exact_level": ["airline", bucket_cruise("alt", 1000)],
        "airline_level": ["airline", bucket_cruise("alt", 2000)],
        "airline_speed": ["airline", bucket_cruise("spd", 40)],
        "level_exact_speed": [bucket_cruise("alt", 2000), bucket_cruise("spd", 20)],
        "exact_level_speed": [bucket_cruise("alt", 1000), bucket_cruise("spd", 40)],
        "airline_route": ["airline", "origin", "destination"],
        "airline": ["airline"],
        "all": [],
    }
    flights = split_flights(
        spark,
        data_dir,
        airline=fill_missing("airline_icao"),
        origin=null_if_missing(ORIGIN),
        destination=null_if_missing(DESTINATION),
        cruise=cruise(),
        actual=manufacturer_of(null_if_missing("aircraft_model")),
    )
    return _impute(
        flights,
        wanted=F.col("is_test") | F.col("actual").isNull(),
        contexts=contexts,
        baseline=["airline", "all"],
        folder=resolve_output_folder(spark, output_dir, "manufacturer"),
    ).toDF("flight_id", "actual_manufacturer", "predicted_manufacturer")


def _impute(
    flights: DataFrame,
    wanted: Column,
    contexts: Contexts,
    baseline: Sequence[str],
    folder: str,
) -> DataFrame:
    flights = materialize(flights)
    votes = write_table(
        fit_vote_classifier(flights.filter(~F.col("is_test")), contexts, "actual"),
        join_path(folder, "model"),
    )
    inference_df = flights.filter(wanted)
    predictions = predict_by_vote(inference_df, votes, contexts, baseline)
    scored_df = materialize(
        inference_df.select("flight_id", "actual").join(
            predictions, "flight_id", "left"
        )
    )
    metrics = scored_df.filter(F.col("actual").isNotNull()).agg(
        F.count("*").alias("test_flights"),
        F.avg(F.col("prediction").eqNullSafe(F.col("actual")).cast("int")).alias(
            "accuracy"
        ),
        F.avg(F.col("baseline").eqNullSafe(F.col("actual")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    report_metrics(flights.sparkSession, folder, **metrics.first().asDict())
    return scored_df.drop("baseline")


def _course_made_good() -> Column:
    """Return the bearing from the trail's earliest point to its latest, or null if they are too close together."""

    def compute_course(endpoints: Column) -> Column:
        start, end = endpoints[0], endpoints[1]
        direction = bearing(start["lat"], start["lng"], end["lat"], end["lng"])
        return F.when(step_km(start, end) > _MIN_DISPLACEMENT_KM, direction)

    return evaluate_once(
        trail_points("ts", "lat", "lng", where=is_on_globe),
        lambda points: evaluate_once(
            F.array(F.array_min(points), F.array_max(points)), compute_course
        ),
    )
