"""Enrich the live flight list with responses from the flight details API."""

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.text import MISSING
from skytally.operators.joins import join_lookup
from skytally.operators.ranking import first_per_key
from skytally.plans.cleaning import AIRCRAFT_SECTIONS, clean_flights
from skytally.sources.folders import resolve_output_folder
from skytally.sources.json_objects import with_json_object
from skytally.sources.schemas import FLIGHT_DETAILS
from skytally.sources.tables import read_table, write_table

DETAIL_FIELDS = [name for name in FLIGHT_DETAILS.names if name not in AIRCRAFT_SECTIONS]


def with_parsed_details(responses: DataFrame, *fields: str) -> DataFrame:
    """Parse the given body fields into ``details``, which is null unless the body is a single JSON object.

    The HTTP status is ignored because error pages can also be returned with status 200.
    """
    schema = StructType([FLIGHT_DETAILS[name] for name in fields])
    return with_json_object(responses, "body", schema, "details")


def parse_valid_details(
    responses: DataFrame, fields: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Keep responses whose body is a single JSON object and expand its fields into columns."""
    valid_responses = with_parsed_details(responses, *fields).filter(
        F.col("details").isNotNull()
    )
    return valid_responses.select("flight_id", "fetched_at", "response_id", "details.*")


def enrich_flights(live_flights: DataFrame, details: DataFrame) -> DataFrame:
    """Join each live flight row to its latest valid details to form a raw record, dropping unmatched rows."""
    latest_details = first_per_key(
        details, ["flight_id"], [F.desc("fetched_at"), F.desc("response_id")]
    )
    return join_lookup(
        live_flights, latest_details.drop("fetched_at", "response_id"), ["flight_id"]
    )


def extract_live_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_text: str = MISSING,
) -> DataFrame:
    """Enrich and clean the live flight list, then overwrite the flat ``flights`` table.

    Null or missing string fields are filled with ``null_text``.
    """
    details = parse_valid_details(read_table(spark, data_dir, "detail_responses"))
    raw_records = enrich_flights(read_table(spark, data_dir, "live_flights"), details)
    return write_table(
        clean_flights(raw_records, null_text),
        resolve_output_folder(spark, output_dir, "flights"),
    )


def parse_detail_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse detail responses into typed columns and quarantine those that are not a JSON object.

    Writes ``parsed_responses`` in a single pass, partitioned by outcome. ``outcome=usable`` holds the parsed rows;
    ``outcome=empty`` and ``outcome=unusable`` hold the quarantined rows with their HTTP status and raw body.
    """
    responses = with_parsed_details(
        read_table(spark, data_dir, "detail_responses"), *DETAIL_FIELDS
    )
    is_valid = F.col("details").isNotNull()
    outcome = (
        F.when(is_valid, "usable")
        .when(F.col("body") != "", "unusable")
        .otherwise("empty")
    )
    classified = responses.select(
        "response_id",
        "flight_id",
        outcome.alias("outcome"),
        "details.*",
        "fetched_at",
        "http_status",
        F.when(~is_valid, F.col("body")).alias("body"),
    )
    output_table = write_table(
        classified,
        resolve_output_folder(spark, output_dir, "parsed_responses"),
        ["outcome"],
    )
    return output_table.drop("fetched_at", "http_status", "body")


def failed_enrichments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live flights that extraction drops for having no valid response, with the failure reason."""
    flight_counts = (
        read_table(spark, data_dir, "live_flights").groupBy("flight_id").count()
    )
    call_stats = (
        with_parsed_details(
            read_table(spark, data_dir, "detail_responses"), *DETAIL_FIELDS
        )
        .select(
            "flight_id",
            "fetched_at",
            "response_id",
            "http_status",
            F.isnotnull("details").alias("usable"),
        )
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("usable").alias("answered"),
            F.max_by("http_status", F.struct("fetched_at", "response_id")).alias(
                "last_http_status"
            ),
        )
    )
    reason = (
        F.when(F.col("attempts").isNull(), "not_fetched")
        .when(
            F.col("last_http_status") == HTTPStatus.PAYMENT_REQUIRED.value,
            "payment_required",
        )
        .otherwise("bad_answer")
    )
    return (
        flight_counts.join(call_stats, "flight_id", "left")
        .filter(~F.col("answered").eqNullSafe(True))
        .select(
            "flight_id",
            F.col("count").alias("listed_rows"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_http_status",
            reason.alias("reason"),
        )
    )
