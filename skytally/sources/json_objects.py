"""Strict parsing of strings that must contain exactly one JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"


def with_json_object(
    df: DataFrame, json_column: str, schema: StructType, output_column: str
) -> DataFrame:
    """Parse ``json_column`` into the struct ``output_column``, or null if it is not one object matching ``schema``.

    Unknown keys are ignored. ``from_json`` silently ignores trailing content after the first value, so the input
    is wrapped in an array between two sentinel objects containing its checksum. The array parses to exactly
    these three elements only if the input is a single complete object.
    """
    raw_json = F.col(json_column)
    checksum = F.xxhash64(raw_json).cast("string")
    wrapped = F.concat(
        F.lit('{"items":[{"_seal":'),
        checksum,
        F.lit("},"),
        raw_json,
        F.lit(',{"_seal":'),
        checksum,
        F.lit("}]}"),
    )
    item_schema = StructType([*schema.fields, StructField("_seal", StringType())])
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("unreadable", StringType()),
        ]
    )
    # The regex has to decode the whole string, so use startswith as a fast path for the common case.
    starts_with_object = raw_json.startswith("{") | raw_json.rlike(
        _OBJECT_START_PATTERN
    )
    parsed = F.when(
        starts_with_object, F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )

    items = F.col("_envelope.items")
    checksums_match = (F.get(items, 0)["_seal"] == checksum) & (
        F.get(items, 2)["_seal"] == checksum
    )
    is_single_object = (
        F.col("_envelope.unreadable").isNull() & (F.size(items) == 3) & checksums_match
    )
    # The generator blocks predicate pushdown, so each string is parsed once regardless of downstream operations.
    return (
        df.withColumn("_envelope", F.explode_outer(F.array(parsed)))
        .withColumn(
            output_column, F.when(is_single_object, F.get(items, 1).dropFields("_seal"))
        )
        .drop("_envelope")
    )
