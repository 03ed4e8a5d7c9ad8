"""Streaming jobs that clean and enrich flight records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.text import MISSING, fill_missing
from skytally.functions.times import HOUR, MINUTE, floor_to, from_epoch, to_epoch
from skytally.operators.joins import join_lookup
from skytally.operators.ranking import deduplicate_by_key
from skytally.plans.cleaning import AIRCRAFT_SECTIONS, clean_flights
from skytally.plans.extraction import with_parsed_details
from skytally.sources.day_log import DayPartitionedLog
from skytally.sources.folders import join_path, resolve_output_folder
from skytally.sources.merged_table import MergedTable
from skytally.sources.tables import read_stream
from skytally.streaming.batches import FILES_PER_BATCH, Sink, run_batches

# A detail response matches a live flight entry if it was fetched at most this long after the entry was captured.
MAX_WAIT_SECONDS = 30 * MINUTE

_MATCHES_SCHEMA = """
    flight_id string, captured_at timestamp_ntz, response_id bigint, wait_seconds bigint,
    airline_name string, aircraft_model string
"""


def stream_clean_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    null_text: str = MISSING,
) -> DataFrame:
    """Clean incoming raw records and append each exactly once to ``clean_records/flights``.

    Duplicates of a record share its ``stored_at``, so each batch deduplicates against only the matching day
    partitions, no matter how long ago the first copy arrived.
    """
    stream_dir = resolve_output_folder(spark, output_dir, "clean_records")
    result_table = DayPartitionedLog(
        join_path(stream_dir, "flights"), to_epoch("stored_at")
    )
    records = read_stream(spark, data_dir, "flight_records", files_per_batch).drop(
        *AIRCRAFT_SECTIONS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        result_table.append_new(
            batch_id,
            clean_flights(deduplicate_by_key(batch_df, "record_id"), null_text),
            ["record_id"],
        )

    run_batches(stream_dir, poll_seconds, Sink(records, process_batch))
    return result_table.read(spark, clean_flights(records).schema)


def match_responses(events: DataFrame) -> DataFrame:
    """Match each live flight entry to the first response fetched within ``MAX_WAIT_SECONDS`` after it.

    Entries are the rows with a null ``answer``. Events are aggregated to one row per flight and second, then
    windowed by flight and hour. Responses early in an hour are replicated to the previous hour's partition.
    """
    events_per_second = events.groupBy("flight_id", "ts").agg(
        F.bool_or(F.isnull("answer")).alias("listed"), F.min("answer").alias("answer")
    )
    event_hour = floor_to("ts", HOUR)
    first_hour = F.when(F.isnull("answer"), event_hour).otherwise(
        floor_to(F.col("ts") - MAX_WAIT_SECONDS, HOUR)
    )
    descending_window = Window.partitionBy("flight_id", "hour").orderBy(F.desc("ts"))
    next_response = F.last(
        F.when(F.isnotnull("answer"), F.struct("ts", "answer")), ignorenulls=True
    )
    wait_seconds = F.col("next.ts") - F.col("ts")
    return (
        events_per_second.withColumn(
            "hour", F.explode(F.sequence(first_hour, event_hour, F.lit(HOUR)))
        )
        .withColumn("next", next_response.over(descending_window))
        .filter(F.col("listed") & (F.col("hour") == event_hour))
        .withColumn("next", F.when(wait_seconds <= MAX_WAIT_SECONDS, F.col("next")))
        .select(
            "flight_id",
            from_epoch("ts").alias("captured_at"),
            wait_seconds.alias("wait_seconds"),
            "next.answer.*",
        )
    )


def stream_enrich_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join the live flight and detail response streams and upsert the results into ``enrichment/entries``.

    An entry is written immediately, even if unmatched, and updated when a matching response arrives or one with
    an earlier fetch time supersedes it.
    """
    stream_dir = resolve_output_folder(spark, output_dir, "enrichment")
    event_log = DayPartitionedLog(join_path(stream_dir, "events"), F.col("ts"))
    result_table = MergedTable(
        spark,
        join_path(stream_dir, "entries"),
        _MATCHES_SCHEMA,
        ["flight_id", "captured_at"],
    )

    fields = ("airline_name", "aircraft_model")
    response_struct = F.struct(
        "response_id", *(fill_missing(f"details.{name}").alias(name) for name in fields)
    )
    responses = (
        with_parsed_details(
            read_stream(spark, data_dir, "detail_responses", files_per_batch), *fields
        )
        .filter(F.col("details").isNotNull())
        .select(
            "flight_id",
            to_epoch("fetched_at").alias("ts"),
            response_struct.alias("answer"),
        )
    )
    live_flights = read_stream(spark, data_dir, "live_flights", files_per_batch)
    entries = live_flights.select("flight_id", to_epoch("captured_at").alias("ts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = event_log.append(batch_id, batch_df)
        batch_ranges = new_events.groupBy("flight_id").agg(
            F.min("ts").alias("since"), F.max("ts").alias("until")
        )
        affected_ranges = batch_ranges.withColumn(
            "since", F.col("since") - MAX_WAIT_SECONDS
        )
        lookup_ranges = affected_ranges.withColumn(
            "until", F.col("until") + MAX_WAIT_SECONDS
        )
        matches = match_responses(
            new_events.unionByName(
                event_log.earlier(batch_id, lookup_ranges, new_events.schema)
            )
        )
        is_affected = to_epoch("captured_at").between(F.col("since"), F.col("until"))
        result_table.merge(
            batch_id,
            join_lookup(matches, affected_ranges, ["flight_id"]).filter(is_affected),
        )

    run_batches(
        stream_dir,
        poll_seconds,
        Sink(responses.unionByName(entries, allowMissingColumns=True), process_batch),
    )
    return result_table.read()
