"""Cluster flights into operational profiles by altitude, speed and airborne time."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import evaluate_once
from skytally.functions.trails import trail_points
from skytally.plans.flights import read_latest_flights
from skytally.sources.folders import resolve_output_folder
from skytally.sources.tables import materialize, write_table

_MEASURES = ("max_alt", "max_spd", "airborne_seconds")
_PROFILES_PER_TASK = 100_000
_MAX_TASKS = 20_000


def cluster_flight_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Return each flight's maximum altitude, maximum speed, airborne time and k-means cluster on those features.

    Cluster centroids are written to ``profile_centres`` in feet, knots and seconds.
    """

    def build_profile(points: Column) -> Column:
        airborne_seconds = F.try_subtract(
            F.array_max(points["ts"]), F.array_min(points["ts"])
        )
        measures = (
            F.array_max(points["alt"]),
            F.array_max(points["spd"]),
            airborne_seconds,
        )
        return F.when(
            F.size(points) > 1,
            F.struct(*(m.alias(name) for m, name in zip(measures, _MEASURES))),
        )

    airborne_points = trail_points(
        "ts", "alt", "spd", where=lambda point: point["alt"] > 0
    )
    flights = read_latest_flights(
        spark, data_dir, profile=evaluate_once(airborne_points, build_profile)
    )
    clustered = with_clusters(
        materialize(flights.select("flight_id", "profile.*").dropna()), clusters
    )
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("flights"), *(F.avg(name).alias(name) for name in _MEASURES)
    )
    write_table(centroids, resolve_output_folder(spark, output_dir, "profile_centres"))
    return clustered


def with_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the measures, standardized to zero mean and unit variance.

    Initial centroids are sampled per partition, so rows are repartitioned and sorted by ``flight_id`` to make
    the result independent of file layout and Spark cluster size.
    """
    count, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, _MEASURES)),
        F.array(*map(F.stddev_pop, _MEASURES)),
    ).first()
    if not count:
        return profiles.withColumn("cluster", F.lit(0))
    scaled = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(_MEASURES, means, stddevs)
    )
    features = array_to_vector(F.array(*scaled))
    n_partitions = min(math.ceil(count / _PROFILES_PER_TASK), _MAX_TASKS)
    repartitioned = profiles.repartition(
        n_partitions, "flight_id"
    ).sortWithinPartitions("flight_id")
    kmeans = KMeans(k=clusters, seed=1, maxIter=100, tol=2e-3, predictionCol="cluster")
    model = kmeans.fit(repartitioned.select(features.alias("features")))
    return model.transform(profiles.withColumn("features", features)).drop("features")
