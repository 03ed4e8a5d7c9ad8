"""Route corridor clustering and trajectory anomaly detection.

A path is summarized by its peak cross-track deviation (the ``bulge`` columns): the signed distance from the direct
route to the midpoint of a smooth arc through a trail point, positive to the right. All points on a smoothly curved
path give a similar estimate, so their median is robust to bad position fixes and can be computed mid-flight.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.columns import clamp, evaluate_once
from skytally.functions.geo import EARTH_RADIUS_KM, bearing, great_circle_km
from skytally.functions.text import epoch_time, null_if_missing, manufacturer_of
from skytally.functions.trails import (
    array_median,
    cruise,
    is_on_globe,
    track,
    remove_position_outliers,
)
from skytally.learning.contexts import Contexts, explode_contexts
from skytally.operators.graphs import connected_components
from skytally.operators.joins import join_lookup
from skytally.operators.ranking import first_per_key
from skytally.plans.flights import (
    DESTINATION,
    ORIGIN,
    ROUTE_COLUMNS,
    read_latest_flights,
    has_distinct_airports,
    read_airports_with_coordinates,
    with_airport_coordinates,
)
from skytally.sources.folders import resolve_output_folder
from skytally.sources.tables import materialize, write_table

# Fraction of the route at each end where flights follow airport procedures rather than the route.
_TERMINAL_FRACTION = 0.1
# Minimum lane width. Closer corridors are indistinguishable, even on short routes.
_MIN_LANE_KM = 3.0
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Anomaly score components, each mapped to its metric column and minimum spread.
_SCORE_COMPONENTS = {
    "path": ("bulge_share", 0.04),
    "altitude": ("cruise_alt", 2000.0),
    "speed": ("cruise_spd", 20.0),
}
_BINS_PER_SPREAD = 20
# Minimum number of en-route points needed to estimate a path.
_MIN_PATH_POINTS = 3


def with_cross_track_deviations(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``direct_km`` and ``bulges``, the ``progress`` and peak deviation in ``km`` for each en-route point."""
    origin = ("origin_lat", "origin_lng")
    destination = ("destination_lat", "destination_lng")
    direct_km = F.col("direct_km")

    def to_polar(point: Column) -> Column:
        arc = great_circle_km(*origin, point["lat"], point["lng"]) / EARTH_RADIUS_KM
        off_course = F.radians(
            bearing(*origin, point["lat"], point["lng"]) - F.col("course")
        )
        return F.struct(arc.alias("arc"), off_course.alias("off_course"))

    def to_route_coordinates(polar: Column) -> Column:
        along_track = F.atan2(
            F.sin(polar["arc"]) * F.cos(polar["off_course"]), F.cos(polar["arc"])
        )
        cross_track = F.asin(F.sin(polar["arc"]) * F.sin(polar["off_course"]))
        scale = EARTH_RADIUS_KM / direct_km
        return F.struct(
            (along_track * scale).alias("along"), (cross_track * scale).alias("across")
        )

    def is_en_route(position: Column) -> Column:
        endpoint_distance = F.least(
            F.abs(position["along"]), F.abs(1 - position["along"])
        )
        return (
            F.greatest(endpoint_distance, F.abs(position["across"]))
            >= _TERMINAL_FRACTION
        )

    def to_deviation(position: Column) -> Column:
        progress = clamp(position["along"], _TERMINAL_FRACTION, 1 - _TERMINAL_FRACTION)
        sign = F.when(position["across"] < 0, -1).otherwise(1)
        offset = (
            sign * F.hypot(position["across"], position["along"] - progress) * direct_km
        )
        return F.struct(
            progress.alias("progress"), (offset / F.sin(progress * math.pi)).alias("km")
        )

    positions = F.transform(F.transform("points", to_polar), to_route_coordinates)
    return (
        with_airport_coordinates(flights, airports, "left")
        .withColumn("course", bearing(*origin, *destination))
        .withColumn(
            "bulges",
            F.when(
                direct_km > 0,
                F.transform(F.filter(positions, is_en_route), to_deviation),
            ),
        )
    )


def route_corridors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lane_share: float = 0.02,
) -> DataFrame:
    """Assign each completed flight to a corridor on its route, where corridor 1 is the busiest.

    The median deviations of the first and second half of each path are binned into lanes whose width is
    ``lane_share`` of the route length. Each bin is linked to its densest neighbour, and bins that lead to the
    same density peak form a corridor, so outliers between two corridors do not merge them.

    ``is_usual`` is true if a corridor has multiple flights and is either the main corridor or carries at least
    10% of the route's traffic. It is null if no corridor on the route has multiple flights. Flights with a missing
    trail or coordinates have ``traced`` set to false and default to the main corridor, which has null lanes and
    zero flights if no flight on the route was traced. All corridors are written to ``corridors``.
    """
    has_arrived = epoch_time("time_details.real.arrival").isNotNull()
    points = F.when(has_arrived, _plausible_points())
    flights = read_latest_flights(spark, data_dir, *ROUTE_COLUMNS, points=points)
    completed_flights = flights.filter(
        has_distinct_airports() & F.col("points").isNotNull()
    )

    early_median = array_median(
        F.filter("bulges", lambda deviation: deviation["progress"] < 0.5)["km"]
    )
    late_median = array_median(
        F.filter("bulges", lambda deviation: deviation["progress"] >= 0.5)["km"]
    )
    early_km = F.coalesce("early", "late")
    late_km = F.coalesce("late", "early")
    lane_km = F.greatest(F.col("direct_km") * lane_share, F.lit(_MIN_LANE_KM))
    paths = materialize(
        with_cross_track_deviations(
            completed_flights, read_airports_with_coordinates(spark, data_dir)
        )
        .select(
            "flight_id",
            *ROUTE_COLUMNS,
            "direct_km",
            early_median.alias("early"),
            late_median.alias("late"),
        )
        .select(
            "flight_id",
            *ROUTE_COLUMNS,
            ((early_km + late_km) / 2).alias("bulge_km"),
            F.floor(early_km / lane_km).alias("early_lane"),
            F.floor(late_km / lane_km).alias("late_lane"),
        )
    )
    is_traced = F.col("bulge_km").isNotNull()
    bins = (
        paths.select(*ROUTE_COLUMNS)
        .distinct()
        .join(_corridor_bins(paths.filter(is_traced)), ROUTE_COLUMNS, "left")
    )
    bins = bins.fillna({"corridor": 1, "corridor_flights": 0})
    bins = write_table(bins, resolve_output_folder(spark, output_dir, "corridors"))
    main_corridors = first_per_key(bins, ROUTE_COLUMNS, ["corridor"]).drop(
        "early_lane", "late_lane"
    )
    assignments = join_lookup(
        paths.filter(is_traced), bins, [*ROUTE_COLUMNS, "early_lane", "late_lane"]
    ).unionByName(join_lookup(paths.filter(~is_traced), main_corridors, ROUTE_COLUMNS))
    return assignments.select(
        "flight_id",
        *ROUTE_COLUMNS,
        "corridor",
        "corridor_flights",
        "corridor_bulge_km",
        "is_usual",
        "bulge_km",
        is_traced.alias("traced"),
    )


def _plausible_points() -> Column:
    return remove_position_outliers(track("lat", "lng", where=is_on_globe))


def _corridor_bins(paths: DataFrame) -> DataFrame:
    """Return one row per non-empty route bin, with its corridor's rank, flight count and mean deviation."""
    bin_keys = [*ROUTE_COLUMNS, "early_lane", "late_lane"]
    bins = materialize(
        paths.groupBy(*bin_keys)
        .agg(F.count("*").alias("flights"), F.sum("bulge_km").alias("bulge_sum"))
        .withColumn("node", F.struct(*bin_keys))
    )
    adjacent_lanes = {
        lane: F.explode(F.sequence(F.col(lane) - 1, F.col(lane) + 1))
        for lane in bin_keys[-2:]
    }
    neighbours = (
        bins.select(F.col("node").alias("src"), *bin_keys)
        .withColumn("early_lane", adjacent_lanes["early_lane"])
        .withColumn("late_lane", adjacent_lanes["late_lane"])
        .join(bins.withColumnRenamed("node", "dst"), bin_keys)
    )
    edges = first_per_key(neighbours, ["src"], [F.desc("flights"), "dst"])
    components = connected_components(edges.filter(F.col("src") != F.col("dst")))

    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    corridor_window = Window.partitionBy(*ROUTE_COLUMNS, "basin")
    size = F.col("corridor_flights")
    is_busy = (F.col("corridor") == 1) | (size * 10 >= F.col("route_flights"))
    is_usual = F.when(F.max(size).over(route_window) > 1, (size > 1) & is_busy)
    return (
        bins.join(components, "node", "left")
        .withColumns(
            {
                "basin": F.coalesce("component", "node"),
                "route_flights": F.sum("flights").over(route_window),
            }
        )
        .withColumn("corridor_flights", F.sum("flights").over(corridor_window))
        .withColumn(
            "corridor_bulge_km", F.sum("bulge_sum").over(corridor_window) / size
        )
        .withColumn(
            "corridor",
            F.dense_rank().over(
                route_window.orderBy(size.desc(), F.abs("corridor_bulge_km"), "basin")
            ),
        )
        .select(
            *bin_keys,
            "corridor",
            "corridor_flights",
            "corridor_bulge_km",
            is_usual.alias("is_usual"),
        )
    )


def unusual_trajectories(
    spark: SparkSession, data_dir: str, min_peers: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Compute anomaly scores for each flight's path, cruise altitude and cruise speed against similar flights.

    Each component uses the most specific peer group with at least ``min_peers`` flights, in this order: route and
    model, model, route, manufacturer, all flights. ``<component>_peers`` records the group used. Component scores
    are absolute robust z-scores around the group median. ``score`` is the maximum of the three, ``reason`` names
    that component, and ``is_unusual`` is true if it exceeds ``threshold``. Physically impossible position fixes
    are ignored, and components without enough trail data yet have a null score.
    """
    flights = read_latest_flights(
        spark,
        data_dir,
        *(
            null_if_missing(name).alias(name)
            for name in (ORIGIN, DESTINATION, "aircraft_model")
        ),
        points=_plausible_points(),
        cruise=cruise(),
    )
    metrics = materialize(
        with_cross_track_deviations(
            flights, read_airports_with_coordinates(spark, data_dir)
        ).select(
            "flight_id",
            *ROUTE_COLUMNS,
            "aircraft_model",
            (_p80_deviation_km() / F.col("direct_km")).alias("bulge_share"),
            F.col("cruise.alt").alias("cruise_alt"),
            F.col("cruise.spd").alias("cruise_spd"),
        )
    )
    scaled_metrics = (
        F.struct(
            F.lit(component).alias("part"), (F.col(metric) / min_spread).alias("value")
        )
        for component, (metric, min_spread) in _SCORE_COMPONENTS.items()
    )
    components = metrics.select(
        "flight_id",
        *ROUTE_COLUMNS,
        "aircraft_model",
        F.inline(F.array(*scaled_metrics)),
    )
    # The aircraft model determines cruise altitude and speed, but not the path.
    is_path = F.col("part") == "path"
    model = F.when(~is_path, F.col("aircraft_model"))
    peer_groups = {
        "route_model": ["part", *ROUTE_COLUMNS, model],
        "model": ["part", model],
        "route": ["part", *ROUTE_COLUMNS],
        "manufacturer": ["part", manufacturer_of(model)],
        "all": ["part"],
    }
    scores = _robust_scores(
        components.filter(F.col("value").isNotNull()), peer_groups, min_peers
    )
    most_specific_scores = (
        F.min_by(value, F.when(F.col("part") == component, F.col("context"))).alias(
            f"{component}_{name}"
        )
        for component in _SCORE_COMPONENTS
        for name, value in (
            ("score", F.col("score")),
            ("peers", F.lit(list(peer_groups))[F.col("context")]),
        )
    )
    reasons = (
        F.when(F.col(f"{component}_score") == F.col("score"), component)
        for component in _SCORE_COMPONENTS
    )
    return (
        metrics.join(
            scores.groupBy("flight_id").agg(*most_specific_scores), "flight_id", "left"
        )
        .withColumn(
            "score",
            F.greatest(*(f"{component}_score" for component in _SCORE_COMPONENTS)),
        )
        .withColumns(
            {
                "reason": F.coalesce(*reasons),
                "is_unusual": F.zeroifnull("score") > threshold,
            }
        )
    )


def _p80_deviation_km() -> Column:
    """Return the signed deviation at the 80th percentile by magnitude, which captures detours but not bad fixes."""

    def get_p80(sorted_deviations: Column) -> Column:
        return F.get(
            sorted_deviations, ((F.size(sorted_deviations) - 1) * 0.8).cast("int")
        )["km"]

    deviations = F.transform(
        "bulges", lambda x: F.struct(F.abs(x["km"]).alias("width"), x["km"].alias("km"))
    )
    return F.when(
        F.size("bulges") >= _MIN_PATH_POINTS,
        evaluate_once(F.sort_array(deviations), get_p80),
    )


def _robust_scores(
    components: DataFrame, peer_groups: Contexts, min_peers: int
) -> DataFrame:
    """Compute the absolute robust z-score per flight and ``part`` in each ``context`` with enough peers.

    Quartiles come from a histogram of ``value``. Unlike a quantile sketch, this is cheap for many small
    groups and independent of row order.
    """
    members = explode_contexts(components, peer_groups, "flight_id", "part", "value")
    group_window = Window.partitionBy("group")
    q1, median, q3 = (
        F.min(F.when(F.col("share") >= quantile, F.col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    group_stats = (
        members.groupBy(
            "group",
            (F.rint(F.col("value") * _BINS_PER_SPREAD) / _BINS_PER_SPREAD).alias(
                "value"
            ),
        )
        .count()
        .withColumn("peers", F.sum("count").over(group_window))
        .filter(F.col("peers") >= min_peers)
        .withColumn(
            "share", F.sum("count").over(group_window.orderBy("value")) / F.col("peers")
        )
        .groupBy("group")
        .agg(
            median.alias("median"),
            F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(1.0)).alias("spread"),
        )
    )
    score = F.abs(F.col("value") - F.col("median")) / F.col("spread")
    return join_lookup(members, group_stats, ["group"]).select(
        "flight_id", "part", "context", score.alias("score")
    )
