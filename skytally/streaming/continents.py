"""Streaming per-continent aggregations over the position feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.text import continent_of, is_present
from skytally.functions.times import HOUR, MINUTE, floor_to, from_epoch, to_epoch
from skytally.operators.ranking import top_n_with_ties
from skytally.plans.flights import DESTINATION, ORIGIN
from skytally.sources.day_log import DayPartitionedLog
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.tables import read_stream, read_table
from skytally.streaming.batches import (
    FILES_PER_BATCH,
    Sink,
    run_batches,
    split_late_reports,
)
from skytally.streaming.results import get_result_table


def read_airport_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ``airport_iata`` to ``continent`` lookup for airports with a known timezone."""
    airports = read_table(spark, data_dir, "airports").filter(
        is_present("timezone_name")
    )
    return airports.select(
        "airport_iata", continent_of("timezone_name").alias("continent")
    )


def stream_speed_by_continent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the mean airborne speed per origin continent over one-hour sliding windows in ``speeds/windows``.

    Each batch deduplicates its reports and adds the new ones to the running totals of their four overlapping
    windows. Late reports are written to ``speeds/late_reports``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    folder = join_path(output_dir, "speeds")
    join_keys = ["window_start", "continent"]
    report_log = DayPartitionedLog(join_path(folder, "reports"), F.col("ts"))
    table = get_result_table(spark, output_dir, "speeds/windows")
    on_time, late_sink = split_late_reports(
        read_stream(spark, data_dir, "position_reports", files_per_batch), folder
    )
    speeds = on_time.filter(
        (F.col("on_ground") == 0) & F.col("spd").isNotNull()
    ).select(
        "report_id",
        to_epoch("seen_at").alias("ts"),
        F.col(ORIGIN).alias("airport_iata"),
        "spd",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = batch.join(
            read_airport_continents(spark, data_dir), "airport_iata"
        ).drop("airport_iata")
        window = F.window(from_epoch("quarter"), "1 hour", "15 minutes")
        increments = (
            report_log.append_new(batch_id, enriched.distinct(), ["report_id"])
            .groupBy(floor_to("ts", 15 * MINUTE).alias("quarter"), "continent")
            .agg(F.count("*").alias("reports"), F.sum("spd").alias("speed_sum"))
            .groupBy(window["start"].alias("window_start"), "continent")
            .agg(
                F.sum("reports").alias("new_reports"),
                F.sum("speed_sum").alias("new_speed"),
            )
        )
        totals = increments.join(table.read(), join_keys, "left").select(
            *join_keys,
            (F.zeroifnull("reports") + F.col("new_reports")).alias("reports"),
            (F.zeroifnull("speed_sum") + F.col("new_speed")).alias("speed_sum"),
        )
        table.merge(
            batch_id,
            totals.withColumn(
                "avg_ground_speed", F.col("speed_sum") / F.col("reports")
            ),
        )

    run_batches(folder, poll_seconds, Sink(speeds, process_batch), late_sink)
    return table.read().drop("speed_sum")


def stream_top_destinations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep each continent's most popular destinations of every hour in ``destinations/leaders``.

    The feed is reduced to one sighting per flight, hour and destination. The hours and continents that gain
    a sighting, however long ago they were, are ranked again, and overtaken leaders are removed.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    folder = join_path(output_dir, "destinations")
    group_keys = ["hour_start", "continent"]
    observation_log = DayPartitionedLog(join_path(folder, "sightings"), F.col("hour"))
    table = get_result_table(spark, output_dir, "destinations/leaders")
    observations = read_stream(
        spark, data_dir, "position_reports", files_per_batch
    ).select(
        "flight_id",
        floor_to(to_epoch("seen_at"), HOUR).alias("hour"),
        F.col(DESTINATION).alias("airport_iata"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = batch.distinct().join(
            read_airport_continents(spark, data_dir), "airport_iata"
        )
        new_rows = observation_log.append_new(batch_id, enriched, observations.columns)
        affected_groups = new_rows.selectExpr(
            "continent", "hour", "hour AS since", "hour AS until"
        ).distinct()
        counts = (
            new_rows.unionByName(
                observation_log.earlier(batch_id, affected_groups, new_rows.schema)
            )
            .groupBy(
                from_epoch("hour").alias("hour_start"), "continent", "airport_iata"
            )
            .agg(F.count("*").alias("flights"))
        )
        previous_top = table.read(
            matching=affected_groups.select(
                from_epoch("since").alias("hour_start"), "continent"
            )
        )
        table.merge(
            batch_id,
            top_n_with_ties(counts, group_keys, "flights"),
            replacing=previous_top,
        )

    run_batches(folder, poll_seconds, Sink(observations, process_batch))
    return table.read()
