"""Column expressions that split text into words for phrase matching, ignoring ASCII punctuation and case."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches digits, a-z and all non-ASCII characters in lowercased text. Java evaluates this character class ten times
# faster than the equivalent negated class.
_WORD_PATTERN = "[a-z0-9\u0080-\U0010ffff]+"


def words_of(text: Column) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing only A-Z.

    Null text yields an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    # lower() is faster but also changes non-ASCII letters, so use it only for pure ASCII text.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def split_words(text: str) -> list[str]:
    """Split a Python string into words using the same rules as :func:`words_of`."""
    return re.findall(
        _WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )
