"""Arrival time prediction for airborne flights."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import clamp, evaluate_once
from skytally.functions.geo import KM_PER_NAUTICAL_MILE, great_circle_km
from skytally.functions.text import epoch_time, is_active
from skytally.functions.times import HOUR
from skytally.functions.trails import is_on_globe, trail_points
from skytally.learning.holdout import split_flights
from skytally.plans.flights import DESTINATION, read_airports_with_coordinates
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.metrics import report_metrics
from skytally.sources.tables import materialize

# Plausible aircraft speed range, in knots.
_SPEED_RANGE = (60.0, 700.0)
# Cap on the absolute natural log of the ratio between the remaining time and the baseline estimate.
_MAX_CORRECTION = 1.5


def predict_arrival_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict arrival times (epoch seconds) for the last day's active flights from their latest airborne positions.

    The baseline divides remaining distance by current speed, which is very inaccurate during climb and descent.
    A polynomial regression learns a correction factor. Each completed flight contributes one example, sampled
    from its trail by hashing the flight ID, so that long trails do not outweigh short ones.

    The model is trained on all days but the last and saved to ``arrival_time/model``. Model and baseline errors
    on the last day's completed flights are written to ``arrival_time/metrics``.
    """
    folder = resolve_output_folder(spark, output_dir, "arrival_time")
    flights = materialize(_load_airborne_samples(spark, data_dir))
    train_df = flights.filter(~F.col("is_test") & F.col("actual_seconds").isNotNull())
    test_df = flights.filter("is_test")
    train_count = train_df.count()

    if train_count:
        log_correction = F.log(F.col("actual_seconds") / F.col("baseline_seconds"))
        examples = train_df.withColumn(
            "label", clamp(log_correction, -_MAX_CORRECTION, _MAX_CORRECTION)
        )
        _build_pipeline(train_count).fit(examples).write().overwrite().save(
            join_path(folder, "model")
        )
        scored_df = PipelineModel.load(join_path(folder, "model")).transform(test_df)
    else:
        scored_df = test_df.withColumn("prediction", F.lit(0.0))

    predicted_seconds = F.col("baseline_seconds") * F.exp(
        clamp("prediction", -_MAX_CORRECTION, _MAX_CORRECTION)
    )
    metrics = scored_df.agg(
        F.count("actual_seconds").alias("test_flights"),
        F.avg(F.abs(predicted_seconds - F.col("actual_seconds"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("baseline_seconds") - F.col("actual_seconds"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    report_metrics(
        spark, folder, training_flights=train_count, **metrics.first().asDict()
    )
    arrival = F.try_add("position_ts", F.ceil(predicted_seconds)).alias(
        "predicted_arrival"
    )
    return scored_df.filter("in_the_air").select(
        "flight_id", DESTINATION, "position_ts", "remaining_km", arrival
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions for a ``point``, each scaled to roughly [-1, 1]."""
    return {
        "distance": F.log1p(F.col("remaining_km") / 20) / 3 - 1,
        "speed": F.log(clamp("point.spd", *_SPEED_RANGE) / 300),
        "height": clamp("point.alt", 0.0, 50_000.0) / 20_000 - 1,
        "progress": F.zeroifnull(
            F.try_divide("covered_km", F.col("covered_km") + F.col("remaining_km"))
        )
        * 2
        - 1,
    }


def _load_airborne_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one airborne point for each completed or active flight whose destination has known coordinates."""
    arrival = epoch_time("time_details.real.arrival")

    def sample_trail(points: Column) -> Column:
        sampled_point = F.get(
            points, F.pmod(F.hash("flight_id"), F.greatest(F.size(points), F.lit(1)))
        )
        selected_point = F.when(arrival.isNotNull(), sampled_point).when(
            is_active(), F.array_max(points)
        )
        return F.struct(
            F.array_min(points).alias("start"), selected_point.alias("point")
        )

    airborne_points = trail_points(
        "ts",
        "lat",
        "lng",
        "alt",
        "spd",
        where=lambda p: is_on_globe(p) & (p["alt"] > 0),
    )
    flights = split_flights(
        spark,
        data_dir,
        DESTINATION,
        arrival=arrival,
        seen=evaluate_once(airborne_points, sample_trail),
    )
    destinations = read_airports_with_coordinates(spark, data_dir).select(
        F.col("airport_iata").alias(DESTINATION), "lat", "lng"
    )
    remaining_seconds = F.try_subtract("arrival", "point.ts")
    km_per_second = clamp("point.spd", *_SPEED_RANGE) * (KM_PER_NAUTICAL_MILE / HOUR)
    return (
        flights.select("*", "seen.*")
        .join(destinations, DESTINATION)
        .filter(F.col("point").isNotNull())
        .withColumn(
            "covered_km",
            great_circle_km("start.lat", "start.lng", "point.lat", "point.lng"),
        )
        .withColumn(
            "remaining_km", great_circle_km("point.lat", "point.lng", "lat", "lng")
        )
        .select(
            "flight_id",
            "is_test",
            DESTINATION,
            "remaining_km",
            F.isnull("arrival").alias("in_the_air"),
            F.col("point.ts").alias("position_ts"),
            F.when(remaining_seconds > 0, remaining_seconds).alias("actual_seconds"),
            F.greatest(F.col("remaining_km") / km_per_second, F.lit(1.0)).alias(
                "baseline_seconds"
            ),
            *(feature.alias(name) for name, feature in _features().items()),
        )
    )


def _build_pipeline(train_count: int) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_features()), outputCol="state"),
            PolynomialExpansion(degree=3, inputCol="state", outputCol="features"),
            LinearRegression(
                solver="normal", regParam=0.1 / train_count, standardization=False
            ),
        ]
    )
