"""Parsing helpers for source text fields: missing values, continents, manufacturers and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column

# The source's missing-value sentinel and its two on_ground values.
MISSING = "N/A"
AIRBORNE = "0"
ON_GROUND = "1"

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_AIRPORT_CODE_PATTERN = r"\A *+[A-Za-z0-9]{3} *+\z"
_EPOCH_SECONDS_PATTERN = r"\A *+[0-9]{10} *+\z"


def fill_missing(text: ColumnOrName) -> Column:
    """Replace null with 'N/A'."""
    return F.coalesce(text, F.lit(MISSING))


def is_present(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor 'N/A'. Empty strings and 'None' count as present."""
    text = as_column(text)
    return text.isNotNull() & (text != MISSING)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace 'N/A' with null so that aggregates skip it."""
    text = as_column(text)
    return F.when(text != MISSING, text)


def is_active() -> Column:
    """Check whether a flight record's ``on_ground`` exactly matches the airborne value."""
    return F.col("on_ground") == AIRBORNE


def continent_of(timezone_name: ColumnOrName) -> Column:
    """Extract the part of a timezone name before the first '/': 'Europe' for 'Europe/Paris', 'UTC' for 'UTC'."""
    return F.substring_index(timezone_name, "/", 1)


def normalize_airport_code(text: ColumnOrName) -> Column:
    """Trim and uppercase an airport code, returning null unless it is three alphanumeric characters."""
    text = as_column(text)
    return F.when(text.rlike(_AIRPORT_CODE_PATTERN), F.upper(F.trim(text)))


def manufacturer_of(model: ColumnOrName) -> Column:
    """Extract the manufacturer as the first word of an aircraft model."""
    return F.substring_index(model, " ", 1)


def whole_number(text: ColumnOrName, dtype: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows ``dtype``."""
    return _parse(text, _INTEGER_PATTERN, dtype)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, returning null for anything else, such as 'NaN', '1e999' or '410 kt'."""
    value = _parse(text, _DECIMAL_PATTERN, "double")
    return F.when(F.abs(value) < float("inf"), value)


def epoch_time(text: ColumnOrName) -> Column:
    """Parse ten-digit epoch seconds, returning null for anything else, including '0' and epoch milliseconds."""
    return _parse(text, _EPOCH_SECONDS_PATTERN, "bigint")


def _parse(text: ColumnOrName, pattern: str, dtype: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(dtype))
