"""Jobs that build and analyze flight trails.

A flight's *track* is the trail of its latest record, filtered to points with the fields a job needs,
deduplicated by timestamp and sorted oldest first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.columns import all_of, evaluate_once
from skytally.functions.geo import wrap_degrees
from skytally.functions.simplify import simplified_timestamps
from skytally.functions.times import HOUR, ceil_to, to_epoch
from skytally.functions.trails import (
    array_total,
    is_on_globe,
    map_steps,
    path_km,
    step_km,
    step_seconds,
    track,
)
from skytally.operators.grouping import summarize_per_key
from skytally.operators.ranking import first_per_key, latest_numeric_per_key
from skytally.plans.flights import (
    DESTINATION,
    read_latest_flights,
    latest_capture_order,
)
from skytally.sources.schemas import TRAIL_POINT
from skytally.sources.tables import read_table

_MERGED_FIELDS = ("ts", "lat", "lng")
_PHASES = ("ground", "climb", "level", "descent")


def assemble_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each flight's six parallel trail arrays, newest first, from individual position reports.

    Reports in the same second are deduplicated, keeping the highest ``report_id``. This happens before the points
    are collected, so a flight's row holds at most one point per second regardless of its report count.
    """
    measure_cols = [name for name in TRAIL_POINT.names if name != "ts"]
    reports = read_table(spark, data_dir, "position_reports")
    points = reports.select(
        "flight_id", to_epoch("seen_at").alias("ts"), "report_id", *measure_cols
    )

    def build_trails(df: DataFrame) -> DataFrame:
        # Packing the measures into a struct needs a single sort. Separate columns would fill two hash tables per task.
        packed_df = df.select(
            "flight_id", "ts", "report_id", F.struct(*measure_cols).alias("point")
        )
        latest_points = latest_numeric_per_key(
            packed_df, ["flight_id", "ts"], "report_id"
        )
        return _collect_trails(
            latest_points.select("flight_id", "ts", "point.*"), *measure_cols
        )

    return summarize_per_key(points, "flight_id", build_trails).select(
        "flight_id",
        F.size("trail").cast("bigint").alias("points"),
        *(F.col(f"trail.{name}").alias(f"trail_{name}") for name in TRAIL_POINT.names),
    )


def merge_flight_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping trails of each flight's captures into one trail and compute its length.

    When captures conflict on a timestamp, the latest capture takes precedence.
    """
    records = read_table(spark, data_dir, "flight_records")
    trail_arrays = (F.col(f"trail.{name}").alias(name) for name in _MERGED_FIELDS)
    captures = records.select("flight_id", "captured_at", "record_id", *trail_arrays)
    merged_df = summarize_per_key(
        captures,
        "flight_id",
        _merge_captures,
        weight=1 + F.zeroifnull(F.array_size("ts")),
    )
    return merged_df.select(
        "flight_id",
        "records",
        *(F.col(f"trail.{name}").alias(f"trail_{name}") for name in _MERGED_FIELDS),
        path_km("trail").alias("route_distance"),
    )


def _merge_captures(captures: DataFrame) -> DataFrame:
    """Return each flight's merged ``trail`` and ``records`` count. Captures with a null flight ID get an empty trail.

    A null sentinel prepended to each trail represents the record itself. This lets the same deduplication and
    aggregation also count distinct records, with or without a trail, which avoids a join.
    """
    trail = F.array_prepend(
        F.coalesce(F.arrays_zip(*_MERGED_FIELDS), F.array()), F.lit(None)
    )
    is_sentinel = F.col("place") == 0
    is_valid = F.isnotnull("flight_id") & all_of(
        F.isnotnull(name) & ~F.isnan(name) for name in _MERGED_FIELDS
    )
    candidates = (
        captures.select(
            "flight_id",
            "captured_at",
            "record_id",
            F.posexplode(trail).alias("place", "point"),
        )
        .select("flight_id", "captured_at", "record_id", "place", "point.*")
        .filter(is_sentinel | is_valid)
        .withColumn("counted_id", F.when(is_sentinel, F.col("record_id")))
    )
    points = first_per_key(
        candidates,
        ["flight_id", "ts", "counted_id"],
        [*latest_capture_order(), "place"],
    )
    return _collect_trails(
        points, "lat", "lng", where=~is_sentinel, records=F.count("counted_id")
    )


def _collect_trails(
    points: DataFrame, *measure_cols: str, where: Column | None = None, **aggs: Column
) -> DataFrame:
    """Collect each flight's points matching ``where`` into a ``trail``, newest first, and compute ``aggs``."""
    point = F.struct("ts", *measure_cols)
    trail = F.sort_array(
        F.collect_list(point if where is None else F.when(where, point)), asc=False
    )
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    return points.groupBy("flight_id").agg(trail.alias("trail"), *agg_exprs)


def trail_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track segment with its distance, implied speed and cumulative distance."""
    start, end = F.col("point"), F.col("following")
    segments = _read_track_points(spark, data_dir).filter(end.isNotNull())
    cumulative_window = (
        Window.partitionBy("flight_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return segments.withColumn("distance_km", step_km(start, end)).select(
        "flight_id",
        (F.col("place") + 1).cast("bigint").alias("segment_no"),
        start["ts"].alias("from_ts"),
        end["ts"].alias("to_ts"),
        "distance_km",
        (F.col("distance_km") / (step_seconds(start, end) / HOUR)).alias("speed_kmh"),
        F.sum("distance_km").over(cumulative_window).alias("cumulative_km"),
    )


def resample_trails(
    spark: SparkSession, data_dir: str, step: int = 300, max_gap_seconds: int = 1800
) -> DataFrame:
    """Resample each flight's track onto a shared grid of ``step`` seconds, for replay and comparison.

    Positions are linearly interpolated, using the shortest arc in longitude. Gaps longer than ``max_gap_seconds``
    are not filled, and nothing is extrapolated beyond the ends of the track.
    """
    start = F.col("point")
    end = F.col("following")
    ts = F.col("ts")
    gap_seconds = step_seconds(start, end)
    first_sample_ts = ceil_to(start["ts"], step)
    max_sample_ts = F.when(gap_seconds <= max_gap_seconds, end["ts"] - 1).otherwise(
        start["ts"]
    )
    samples = (
        _read_track_points(spark, data_dir)
        .filter(first_sample_ts <= max_sample_ts)
        .withColumn(
            "ts", F.explode(F.sequence(first_sample_ts, max_sample_ts, F.lit(step)))
        )
    )
    is_interpolated = ts != start["ts"]
    fraction = (ts - start["ts"]) / gap_seconds
    lat = start["lat"] + (end["lat"] - start["lat"]) * fraction
    lng = wrap_degrees(
        start["lng"] + wrap_degrees(end["lng"] - start["lng"]) * fraction
    )
    return samples.select(
        "flight_id",
        ts,
        F.when(is_interpolated, lat).otherwise(start["lat"]).alias("lat"),
        F.when(is_interpolated, lng).otherwise(start["lng"]).alias("lng"),
        is_interpolated.alias("interpolated"),
    )


def _read_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track ``point`` with coordinates, its index (``place``) and the ``following`` point, if any."""
    flights = read_latest_flights(spark, data_dir, track=track("lat", "lng"))
    next_points = F.slice("track", 2, F.size("track"))
    pairs = F.arrays_zip(F.col("track").alias("point"), next_points.alias("following"))
    return flights.select(
        "flight_id", F.posexplode(pairs).alias("place", "pair")
    ).select("flight_id", "place", "pair.*")


def route_distance_without_spikes(
    spark: SparkSession, data_dir: str, max_speed_kmh: float = 1500.0
) -> DataFrame:
    """Compute each flight's route distance before and after removing isolated position outliers.

    A spike is a point whose incoming and outgoing segments both exceed ``max_speed_kmh``. A single spike can add
    thousands of kilometres and would otherwise determine the longest route.
    """

    def measure_step(start: Column, end: Column) -> Column:
        return F.struct(
            step_km(start, end).alias("km"),
            (step_seconds(start, end) / HOUR).alias("hours"),
        )

    def summarize_route(points: Column, steps: Column) -> Column:
        def exceeds_max_speed(index: Column) -> Column:
            step = F.get(steps, index)
            return F.coalesce(step["km"] / step["hours"] > max_speed_kmh, F.lit(False))

        def compute_totals(valid_points: Column) -> Column:
            spike_count = F.size(points) - F.size(valid_points)
            raw_km = array_total(steps["km"])
            return F.struct(
                F.size(points).cast("bigint").alias("points"),
                spike_count.cast("bigint").alias("spikes"),
                raw_km.alias("raw_km"),
                F.when(spike_count > 0, path_km(valid_points))
                .otherwise(raw_km)
                .alias("clean_km"),
            )

        return evaluate_once(
            F.filter(
                points, lambda _, i: ~(exceeds_max_speed(i - 1) & exceeds_max_speed(i))
            ),
            compute_totals,
        )

    route = evaluate_once(
        track("lat", "lng"),
        lambda points: evaluate_once(
            map_steps(points, measure_step),
            lambda steps: summarize_route(points, steps),
        ),
    )
    return read_latest_flights(spark, data_dir, route=route).select(
        "flight_id", "route.*"
    )


def flight_phase_durations(
    spark: SparkSession, data_dir: str, level_feet_per_second: float = 5.0
) -> DataFrame:
    """Compute each flight's tracked seconds per phase (ground, climb, level, descent) and its maximum altitude."""

    def classify_step(start: Column, end: Column) -> Column:
        seconds = step_seconds(start, end)
        altitude_change = end["alt"] - start["alt"]
        phase = (
            F.when(F.greatest(start["alt"], end["alt"]) <= 0, "ground")
            .when(altitude_change > seconds * level_feet_per_second, "climb")
            .when(altitude_change < seconds * -level_feet_per_second, "descent")
            .otherwise("level")
        )
        return F.struct(phase.alias("phase"), seconds.alias("seconds"))

    def sum_phase_seconds(steps: Column, phase: str) -> Column:
        return array_total(
            F.filter(steps, lambda step: step["phase"] == phase)["seconds"], "bigint"
        )

    def summarize_phases(points: Column) -> Column:
        def compute_totals(steps: Column) -> Column:
            durations = (
                sum_phase_seconds(steps, phase).alias(f"{phase}_seconds")
                for phase in _PHASES
            )
            return F.struct(*durations, F.array_max(points["alt"]).alias("max_alt"))

        return F.when(
            F.size(points) > 1,
            evaluate_once(map_steps(points, classify_step), compute_totals),
        )

    flights = read_latest_flights(
        spark, data_dir, phases=evaluate_once(track("alt"), summarize_phases)
    )
    return flights.filter(F.col("phases").isNotNull()).select("flight_id", "phases.*")


def holding_patterns(
    spark: SparkSession, data_dir: str, max_step_seconds: int = 120
) -> DataFrame:
    """Detect holding patterns: consecutive, closely spaced steps turning at least 360 degrees in one direction.

    Holding lengthens routes and indicates congestion at the destination.
    """

    def compute_turn(start: Column, end: Column) -> Column:
        turn = F.when(
            step_seconds(start, end) <= max_step_seconds,
            wrap_degrees(end["hd"] - start["hd"]),
        )
        return F.struct(
            start["ts"].alias("from_ts"), end["ts"].alias("to_ts"), turn.alias("turn")
        )

    turns = F.filter(
        map_steps(track("hd"), compute_turn), lambda step: step["turn"] != 0
    )
    flights = read_latest_flights(spark, data_dir, DESTINATION, turns=turns)
    is_candidate = (
        array_total(F.transform("turns", lambda step: F.abs(step["turn"]))) >= 360
    )
    steps = flights.filter(is_candidate).select(
        "flight_id", DESTINATION, F.inline("turns")
    )

    window = Window.partitionBy("flight_id").orderBy("from_ts")
    direction = F.signum("turn")
    continues_turn = (F.lag("to_ts").over(window) == F.col("from_ts")) & (
        F.lag(direction).over(window) == direction
    )
    return (
        steps.withColumn(
            "opening_ts", F.when(~continues_turn.eqNullSafe(True), F.col("from_ts"))
        )
        .withColumn("start_ts", F.max("opening_ts").over(window))
        .groupBy("flight_id", "start_ts", DESTINATION)
        .agg(F.max("to_ts").alias("end_ts"), F.sum("turn").alias("turn_degrees"))
        .filter(F.abs("turn_degrees") >= 360)
        .select("flight_id", "start_ts", "end_ts", "turn_degrees", DESTINATION)
    )


def simplify_trails(
    spark: SparkSession, data_dir: str, tolerance_km: float = 2.0
) -> DataFrame:
    """Return each simplified track's timestamps; dropped points lie within ``tolerance_km`` of its polyline."""
    flights = read_latest_flights(
        spark, data_dir, track=track("lat", "lng", where=is_on_globe)
    )
    return flights.select(
        "flight_id",
        F.size("track").cast("bigint").alias("points"),
        simplified_timestamps("track", tolerance_km).alias("kept_ts"),
    )
