"""Data quality checks on the raw archive: record validation and missing value profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skytally.functions.geo import is_valid_coordinate
from skytally.functions.text import (
    AIRBORNE,
    MISSING,
    ON_GROUND,
    decimal_number,
    is_present,
    whole_number,
)
from skytally.operators.ranking import deduplicate_by_key
from skytally.sources.folders import resolve_output_folder
from skytally.sources.tables import read_table, write_table


def rule_violation_counts() -> dict[str, Column]:
    """Map each validation rule name to an expression that counts its violations in a raw record."""
    times = F.array(
        *(
            f"time_details.{kind}.{event}"
            for kind in ("scheduled", "real")
            for event in ("departure", "arrival")
        )
    )
    return {
        "missing_section": F.isnull("trail").cast("int")
        + F.isnull("time_details").cast("int"),
        "bad_on_ground": F.when(
            F.col("on_ground").isin(AIRBORNE, ON_GROUND), 0
        ).otherwise(1),
        "bad_speed": (
            is_present("ground_speed") & decimal_number("ground_speed").isNull()
        ).cast("int"),
        "bad_time": F.array_size(
            F.filter(times, lambda time: is_present(time) & whole_number(time).isNull())
        ),
        "incomplete_point": F.array_size(
            F.filter("trail", lambda p: p["lat"].isNull() | p["lng"].isNull())
        ),
        "off_globe": F.array_size(
            F.filter("trail", lambda p: ~is_valid_coordinate(p["lat"], p["lng"]))
        ),
    }


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing each violated rule and its violation count."""
    checks = (
        F.struct(
            F.lit(rule).alias("rule"), violation_count.cast("bigint").alias("faults")
        )
        for rule, violation_count in rule_violation_counts().items()
    )
    return records.withColumn(
        "broken_rules", F.filter(F.array(*checks), lambda check: check["faults"] > 0)
    )


def validate_flight_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records that would distort the reports, and return one row per record and violated rule.

    A single pass writes each record, unchanged, to exactly one partition of ``validated_records``:
    ``verdict=accepted`` or, together with its rule violations, ``verdict=quarantined``.
    """
    records = deduplicate_by_key(
        read_table(spark, data_dir, "flight_records"), "record_id"
    )
    status = F.when(F.size("broken_rules") == 0, "accepted").otherwise("quarantined")
    validated_records = with_rule_violations(records).withColumn("verdict", status)
    written_records = write_table(
        validated_records,
        resolve_output_folder(spark, output_dir, "validated_records"),
        ["verdict"],
    )
    return (
        written_records.filter(F.col("verdict") == "quarantined")
        .select("record_id", "flight_id", F.inline("broken_rules"))
        .select("record_id", "rule", "flight_id", "faults")
    )


def profile_missing_text(df: DataFrame) -> DataFrame:
    """Count nulls, missing value placeholders, and total and distinct non-missing values per string column."""
    text_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    value = F.col("value")
    missing_conditions = {
        "null_rows": value.isNull(),
        "na_rows": value == MISSING,
        "none_rows": value == "None",
        "blank_rows": F.trim(value) == "",
    }
    has_value = ~F.greatest(*missing_conditions.values())
    conditions = {**missing_conditions, "other_rows": has_value}
    counts = (
        df.unpivot([], text_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.count_if(has_value).alias("distinct_values"),
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each string column of the archive, by their representation in the source."""
    return profile_missing_text(read_table(spark, data_dir, "flight_records"))
