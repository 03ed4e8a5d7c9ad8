"""Column expressions for arrays of (``start``, ``stop``) spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import evaluate_once


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the half-open interval ``[start, stop)``."""
    return F.struct(start.alias("start"), stop.alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and stops sorted independently, a merged span ends wherever a stop is less than the next start.
    """

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["start"]
        stops = endpoints["stop"]
        merged_starts = F.filter(
            starts,
            lambda start, index: (index == 0) | (start > F.get(stops, index - 1)),
        )
        merged_stops = F.filter(
            stops,
            lambda stop, index: F.coalesce(
                stop < F.get(starts, index + 1), F.lit(True)
            ),
        )
        return F.zip_with(merged_starts, merged_stops, span)

    return evaluate_once(
        span(F.sort_array(spans["start"]), F.sort_array(spans["stop"])), merge_sorted
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["stop"] - x["start"]
    )
