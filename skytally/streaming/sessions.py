"""Streaming sessionization of position reports per aircraft."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.text import is_present
from skytally.functions.times import MINUTE, floor_to, from_epoch, to_epoch, utc_day
from skytally.operators.joins import join_lookup
from skytally.sources.day_log import DayPartitionedLog
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.tables import read_stream
from skytally.streaming.batches import (
    FILES_PER_BATCH,
    Sink,
    run_batches,
    split_late_reports,
)
from skytally.streaming.results import get_result_table

# A gap between reports longer than this ends an aircraft's tracking session.
SESSION_GAP_SECONDS = 20 * MINUTE


def aggregate_session_slots(reports: DataFrame) -> DataFrame:
    """Aggregate deduplicated reports by registration, flight and ``slot``, a time bucket one session gap long."""
    return reports.groupBy(
        "registration", floor_to("ts", SESSION_GAP_SECONDS).alias("slot"), "flight_id"
    ).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count("*").alias("reports"),
        F.count_if(F.col("on_ground") == 0).alias("airborne_reports"),
    )


def build_tracking_sessions(slot_aggregates: DataFrame) -> DataFrame:
    """Build sessions per registration, splitting on gaps longer than ``SESSION_GAP_SECONDS``.

    All aggregates in one slot belong to the same session, so session boundaries are computed over an
    aircraft's slots (a few dozen per day) rather than its individual reports.
    """
    aircraft_window = Window.partitionBy("registration").orderBy("slot")
    continues_session = (
        F.col("first") - F.lag("last").over(aircraft_window) <= SESSION_GAP_SECONDS
    )
    session_starts = (
        slot_aggregates.groupBy("registration", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn(
            "opening", F.when(~continues_session.eqNullSafe(True), F.col("first"))
        )
        .select(
            "registration",
            "slot",
            from_epoch(F.max("opening").over(aircraft_window)).alias("session_start"),
        )
    )
    return (
        join_lookup(slot_aggregates, session_starts, ["registration", "slot"])
        .groupBy("registration", "session_start")
        .agg(
            from_epoch(F.max("last")).alias("session_end"),
            F.sum("reports").alias("reports"),
            F.sum("airborne_reports").alias("airborne_reports"),
            F.count_distinct("flight_id").alias("flights"),
        )
    )


def stream_tracking_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each aircraft's tracking sessions in ``tracking/sessions`` to show utilization and coverage.

    A batch recomputes only the sessions near its reports and may merge them. Sessions are partitioned by end
    date, so partitions before the batch are pruned. Late reports are routed to ``tracking/late_reports``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    stream_dir = join_path(output_dir, "tracking")
    report_log = DayPartitionedLog(join_path(stream_dir, "reports"), F.col("ts"))
    slot_log = DayPartitionedLog(join_path(stream_dir, "pieces"), F.col("first"))
    result_table = get_result_table(spark, output_dir, "tracking/sessions")
    on_time_reports, late_sink = split_late_reports(
        read_stream(spark, data_dir, "position_reports", files_per_batch), stream_dir
    )
    aircraft_reports = on_time_reports.filter(is_present("registration")).select(
        "registration",
        to_epoch("seen_at").alias("ts"),
        "report_id",
        "flight_id",
        "on_ground",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_slots = slot_log.append(
            batch_id,
            aggregate_session_slots(
                report_log.append_new(batch_id, batch_df.distinct(), ["report_id"])
            ),
        )
        batch_ranges = new_slots.groupBy("registration").agg(
            F.min("first").alias("since"), F.max("last").alias("until")
        )
        start_ts = to_epoch("session_start")
        end_ts = to_epoch("session_end")
        first_day = new_slots.agg(
            utc_day(from_epoch(F.min("first") - SESSION_GAP_SECONDS))
        ).first()[0]
        recent_sessions = result_table.read(
            batch_ranges.select("registration"), F.col("day") >= F.lit(first_day)
        )
        affected_sessions = (
            join_lookup(recent_sessions, batch_ranges, ["registration"])
            .filter(
                (end_ts >= F.col("since") - SESSION_GAP_SECONDS)
                & (start_ts <= F.col("until") + SESSION_GAP_SECONDS)
            )
            .select(
                "registration",
                "session_start",
                "session_end",
                start_ts.alias("since"),
                end_ts.alias("until"),
            )
        )
        existing_slots = slot_log.earlier(
            batch_id,
            affected_sessions.select("registration", "since", "until"),
            new_slots.schema,
        )
        result_table.merge(
            batch_id,
            build_tracking_sessions(new_slots.unionByName(existing_slots)),
            replacing=affected_sessions,
        )

    run_batches(
        stream_dir, poll_seconds, Sink(aircraft_reports, process_batch), late_sink
    )
    return result_table.read()
