"""Streaming jobs that track individual flights from position reports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName
from skytally.functions.geo import great_circle_km
from skytally.functions.text import null_if_missing
from skytally.functions.times import HOUR, floor_to, from_epoch, to_epoch, utc_day
from skytally.operators.ranking import first_per_key, latest_numeric_per_key, with_rank
from skytally.operators.sequences import with_previous
from skytally.plans.flights import DESTINATION, ORIGIN
from skytally.sources.day_log import DayPartitionedLog
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.merged_table import MergedTable
from skytally.sources.tables import read_stream, temporary_table
from skytally.streaming.batches import (
    FILES_PER_BATCH,
    Sink,
    run_batches,
    split_late_reports,
)
from skytally.streaming.results import get_result_table

_AIRBORNE_SCHEMA = "flight_id string, airline_icao string, last_day date"
_HOURLY_DISTANCES_SCHEMA = """
    flight_id string, hour bigint, points bigint, km double, first_lat double, first_lng double, last_ts bigint,
    last_lat double, last_lng double
"""
_GROUND_STATES_SCHEMA = (
    "flight_id string, hour bigint, ts bigint, on_ground int, airport_iata string"
)


def stream_active_flights_by_airline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``active_flights/leaderboard``, which ranks airlines by their number of airborne flights.

    Spark's state store holds each flight's latest report and emits only the flights updated in a batch. Each
    updated flight decrements the count of its previous airline, as stored in ``airborne``, and increments the
    count of its current airline if it is airborne.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    stream_dir = join_path(output_dir, "active_flights")
    airborne_table = MergedTable(
        spark,
        join_path(stream_dir, "airborne"),
        _AIRBORNE_SCHEMA,
        ["flight_id"],
        day=F.col("last_day"),
    )
    leaderboard = get_result_table(spark, output_dir, "active_flights/leaderboard")
    airline_if_airborne = F.when(
        F.col("on_ground") == 0, null_if_missing("airline_icao")
    )
    flight_states = (
        read_stream(spark, data_dir, "position_reports", files_per_batch)
        .groupBy("flight_id")
        .agg(
            F.max_by(airline_if_airborne, F.struct("seen_at", "report_id")).alias(
                "airline_icao"
            ),
            *_day_range("seen_at"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consuming the batch commits Spark's state, so materialize it in full even if it was already merged.
        with temporary_table(batch_df) as updated_flights:
            previous_airborne = airborne_table.read(
                updated_flights.select("flight_id"),
                _in_flight_day_ranges(updated_flights),
            )
            current_airborne = updated_flights.filter(F.col("airline_icao").isNotNull())
            counts = (
                leaderboard.read()
                .select("airline_icao", "count")
                .union(previous_airborne.select("airline_icao", F.lit(-1)))
                .union(current_airborne.select("airline_icao", F.lit(1)))
                .groupBy("airline_icao")
                .agg(F.sum("count").alias("count"))
                .filter(F.col("count") > 0)
            )
            # Merge the counts first, so a retry before they are committed sees the same ``previous_airborne``.
            leaderboard.merge(
                batch_id, with_rank(counts, [], "count"), replacing=leaderboard.read()
            )
            airborne_table.merge(
                batch_id, current_airborne, replacing=previous_airborne
            )

    run_batches(
        stream_dir,
        poll_seconds,
        Sink(flight_states, process_batch, output_mode="update"),
    )
    return leaderboard.read()


def _day_range(time_col: ColumnOrName) -> list[Column]:
    return [
        utc_day(F.min(time_col)).alias("first_day"),
        utc_day(F.max(time_col)).alias("last_day"),
    ]


def _in_flight_day_ranges(flights: DataFrame) -> Column:
    """Build a partition filter matching every ``day`` from any flight's ``first_day`` to its ``last_day``."""
    days = flights.select(F.explode(F.sequence("first_day", "last_day"))).distinct()
    return F.col("day").isin([day for (day,) in days.collect()])


def _make_day_range_sink(
    reports: DataFrame, process_batch: Callable[[DataFrame, int, Column], None]
) -> Sink:
    """Build a sink that also passes ``process_batch`` a filter for all days the batch's flights were seen on.

    Spark's state store tracks each flight's date range, so lookups of a flight's stored rows can prune all
    other partitions, no matter how late a report arrives.
    """
    day_ranges = reports.groupBy("flight_id").agg(*_day_range(from_epoch("ts")))

    def process_with_day_filter(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df) as staged_df:
            process_batch(
                staged_df.filter(F.col("ts").isNotNull()).select(*reports.columns),
                batch_id,
                _in_flight_day_ranges(staged_df),
            )

    return Sink(
        reports.unionByName(day_ranges, allowMissingColumns=True),
        process_with_day_filter,
        output_mode="update",
    )


def _get_affected_hours(new_reports: DataFrame) -> DataFrame:
    """Return the distinct ``flight_id`` and ``hour`` pairs in a batch."""
    return new_reports.select(
        "flight_id", floor_to("ts", HOUR).alias("hour")
    ).distinct()


def _load_affected_hour_reports(
    report_log: DayPartitionedLog, batch_id: int, new_reports: DataFrame
) -> DataFrame:
    """Load the affected hours' reports, deduplicated per flight and second and partitioned by flight and ``hour``.

    Each batch is deduplicated the same way before it is stored, so windows over flight and hour stay small.
    """
    hour = F.col("hour")
    time_ranges = _get_affected_hours(new_reports).select(
        "flight_id", hour.alias("since"), (hour + HOUR - 1).alias("until")
    )
    reports = new_reports.unionByName(
        report_log.earlier(batch_id, time_ranges, new_reports.schema)
    ).withColumn("hour", floor_to("ts", HOUR))
    return first_per_key(
        reports.repartition("flight_id", "hour"),
        ["flight_id", "hour", "ts"],
        [F.desc("report_id")],
    )


def compute_hourly_distances(points: DataFrame) -> DataFrame:
    """Compute the point count, time-ordered path length in ``km`` and endpoints per flight and ``hour``."""
    hour_window = Window.partitionBy("flight_id", "hour").orderBy("ts")
    return (
        points.withColumns(
            {f"from_{name}": F.lag(name).over(hour_window) for name in ("lat", "lng")}
        )
        .groupBy("flight_id", "hour")
        .agg(
            F.count("*").alias("points"),
            F.zeroifnull(
                F.sum(great_circle_km("from_lat", "from_lng", "lat", "lng"))
            ).alias("km"),
            *(F.min_by(name, "ts").alias(f"first_{name}") for name in ("lat", "lng")),
            *(
                F.max_by(name, "ts").alias(f"last_{name}")
                for name in ("ts", "lat", "lng")
            ),
        )
    )


def compute_total_distances(hourly_distances: DataFrame) -> DataFrame:
    """Sum each flight's hourly distances and the segments that connect consecutive hours."""
    flight_window = Window.partitionBy("flight_id").orderBy("hour")
    km_from_previous_hour = great_circle_km(
        "from_lat", "from_lng", "first_lat", "first_lng"
    )
    return (
        hourly_distances.withColumns(
            {
                f"from_{name}": F.lag(f"last_{name}").over(flight_window)
                for name in ("lat", "lng")
            }
        )
        .groupBy("flight_id")
        .agg(
            F.sum("points").alias("points"),
            from_epoch(F.max("last_ts")).alias("last_seen_at"),
            F.sum(F.col("km") + F.zeroifnull(km_from_previous_hour)).alias(
                "route_distance"
            ),
        )
    )


def stream_route_distance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the distance flown by each flight in ``route_distance/flights``.

    Each batch recomputes the flight hours it affects, so late reports are included in event-time order.
    The flight's other hours are read from their stored aggregates.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    stream_dir = join_path(output_dir, "route_distance")
    day = utc_day(from_epoch("hour"))
    point_log = DayPartitionedLog(join_path(stream_dir, "points"), F.col("ts"))
    hourly_table = MergedTable(
        spark,
        join_path(stream_dir, "hours"),
        _HOURLY_DISTANCES_SCHEMA,
        ["flight_id", "hour"],
        day=day,
    )
    result_table = get_result_table(spark, output_dir, "route_distance/flights")
    points = (
        read_stream(spark, data_dir, "position_reports", files_per_batch)
        .filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .select("flight_id", to_epoch("seen_at").alias("ts"), "report_id", "lat", "lng")
    )

    def process_batch(batch_df: DataFrame, batch_id: int, day_filter: Column) -> None:
        new_points = point_log.append(
            batch_id, latest_numeric_per_key(batch_df, ["flight_id", "ts"], "report_id")
        )
        hourly_table.merge(
            batch_id,
            compute_hourly_distances(
                _load_affected_hour_reports(point_log, batch_id, new_points)
            ),
        )
        result_table.merge(
            batch_id,
            compute_total_distances(
                hourly_table.read(new_points.select("flight_id").distinct(), day_filter)
            ),
        )

    run_batches(stream_dir, poll_seconds, _make_day_range_sink(points, process_batch))
    return result_table.read()


def get_hourly_ground_states(reports: DataFrame) -> DataFrame:
    """Return the first report per flight and ``hour``, plus every report where ``on_ground`` changes."""
    previous_on_ground = F.lag("on_ground").over(
        Window.partitionBy("flight_id", "hour").orderBy("ts")
    )
    return (
        reports.withColumn("begins", ~F.col("on_ground").eqNullSafe(previous_on_ground))
        .filter("begins")
        .drop("begins")
    )


def detect_takeoffs_and_landings(ground_states: DataFrame) -> DataFrame:
    """Return a takeoff or landing event for each change in a flight's ``on_ground`` state."""
    state_changed = F.col("on_ground") != F.col("previous.on_ground")
    transitions = with_previous(
        ground_states, ["flight_id"], ["ts"], "hour", ["on_ground"], keep=state_changed
    )
    movement = F.when(F.col("on_ground") == 0, "takeoff").otherwise("landing")
    return transitions.select(
        "flight_id",
        from_epoch("ts").alias("seen_at"),
        movement.alias("movement"),
        "airport_iata",
    )


def stream_takeoffs_and_landings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Turn the feed into take-offs and landings per airport, in ``movements/events``.

    Reports that arrived late go to ``movements/late_reports``. One that is merely delivered out of order
    revises its flight's events, for which only the reports of that hour are read again.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    stream_dir = join_path(output_dir, "movements")
    day = utc_day(from_epoch("hour"))
    report_log = DayPartitionedLog(join_path(stream_dir, "reports"), F.col("ts"))
    state_table = MergedTable(
        spark,
        join_path(stream_dir, "spells"),
        _GROUND_STATES_SCHEMA,
        ["flight_id", "hour", "ts"],
        day=day,
    )
    result_table = get_result_table(spark, output_dir, "movements/events")
    on_time_reports, late_sink = split_late_reports(
        read_stream(spark, data_dir, "position_reports", files_per_batch), stream_dir
    )
    airport = F.when(F.col("on_ground") == 0, F.col(ORIGIN)).otherwise(
        F.col(DESTINATION)
    )
    ground_states = on_time_reports.filter(F.col("on_ground").isin(0, 1)).select(
        "flight_id",
        to_epoch("seen_at").alias("ts"),
        "report_id",
        "on_ground",
        airport.alias("airport_iata"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int, day_filter: Column) -> None:
        new_reports = report_log.append(
            batch_id,
            first_per_key(batch_df, ["ts", "flight_id"], [F.desc("report_id")]),
        )
        updated_states = get_hourly_ground_states(
            _load_affected_hour_reports(report_log, batch_id, new_reports)
        )
        state_table.merge(
            batch_id,
            updated_states,
            replacing=state_table.read(_get_affected_hours(new_reports), day_filter),
        )
        flight_ids = new_reports.select("flight_id").distinct()
        result_table.merge(
            batch_id,
            detect_takeoffs_and_landings(state_table.read(flight_ids, day_filter)),
            replacing=result_table.read(flight_ids, day_filter),
        )

    run_batches(
        stream_dir,
        poll_seconds,
        _make_day_range_sink(ground_states, process_batch),
        late_sink,
    )
    return result_table.read()
