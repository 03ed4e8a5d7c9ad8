"""Column expressions over a record's trail array. They are evaluated per row and need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, all_of, as_column, evaluate_once
from skytally.functions.geo import great_circle_km, is_valid_coordinate
from skytally.functions.times import HOUR

PointPredicate = Callable[[Column], Column]
StepFunction = Callable[[Column, Column], Column]

_LEVEL_TOLERANCE_FEET = 200


def trail_points(*fields: str, where: PointPredicate | None = None) -> Column:
    """Return the ``trail`` points that have no null ``fields`` and satisfy ``where``, in stored order.

    The result is never null. Selecting fields by name lets the Parquet scan prune the others.
    """

    def is_valid(point: Column) -> Column:
        has_all_fields = all_of(point[field].isNotNull() for field in fields)
        return has_all_fields & where(point) if where else has_all_fields

    points = F.arrays_zip(*(F.col(f"trail.{field}").alias(field) for field in fields))
    return F.coalesce(F.filter(points, is_valid), F.array())


def track(*fields: str, where: PointPredicate | None = None) -> Column:
    """Return the ``trail`` points with non-null ``ts`` and ``fields``, sorted and deduplicated by ``ts``.

    When several points share a timestamp, the first in stored order is kept.
    """

    def add_sort_key(point: Column, index: Column) -> Column:
        return F.struct(
            point["ts"].alias("ts"),
            index.alias("place"),
            *(point[f].alias(f) for f in fields),
        )

    def deduplicate_by_ts(points: Column) -> Column:
        return F.filter(
            points, lambda point, i: ~point["ts"].eqNullSafe(F.get(points, i - 1)["ts"])
        )

    sorted_points = F.sort_array(
        F.transform(trail_points("ts", *fields, where=where), add_sort_key)
    )
    return evaluate_once(sorted_points, deduplicate_by_ts)


def is_on_globe(point: Column) -> Column:
    """Check whether a point's coordinates are within their valid ranges."""
    return is_valid_coordinate(point["lat"], point["lng"])


def map_steps(points: ColumnOrName, func: StepFunction) -> Column:
    """Apply ``func(start, end)`` to each pair of consecutive points. Fewer than two points yield an empty array."""

    def map_pairs(arr: Column) -> Column:
        num_steps = F.greatest(F.size(arr) - 1, F.lit(0))
        return F.zip_with(
            F.slice(arr, 1, num_steps),
            F.slice(arr, 2, num_steps),
            lambda a, b: func(a, b),
        )

    return evaluate_once(as_column(points), map_pairs)


def step_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two points."""
    return great_circle_km(start["lat"], start["lng"], end["lat"], end["lng"])


def step_seconds(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two points, or null on 64-bit overflow."""
    return F.try_subtract(end["ts"], start["ts"])


def remove_position_outliers(points: Column, max_speed_kmh: float = 1500.0) -> Column:
    """Drop points, including endpoints, that have no adjacent point reachable at ``max_speed_kmh``."""

    def is_plausible_step(start: Column, end: Column) -> Column:
        return step_km(start, end) <= step_seconds(start, end) / HOUR * max_speed_kmh

    def filter_reachable(arr: Column, step_mask: Column) -> Column:
        return F.filter(
            arr, lambda _, index: F.get(step_mask, index - 1) | F.get(step_mask, index)
        )

    return evaluate_once(
        points,
        lambda arr: evaluate_once(
            map_steps(arr, is_plausible_step), lambda mask: filter_reachable(arr, mask)
        ),
    )


def array_total(values: ColumnOrName, dtype: str = "double") -> Column:
    """Sum an array in element order, returning 0 if it is empty and null on integer overflow."""
    return F.aggregate(
        values, F.lit(0).cast(dtype), lambda total, value: F.try_add(total, value)
    )


def path_km(points: ColumnOrName) -> Column:
    """Return the path length, or 0 for fewer than two points. Every point must have ``lat`` and ``lng``."""
    return array_total(map_steps(points, step_km))


def route_km(
    lats: ColumnOrName = "trail.lat", lngs: ColumnOrName = "trail.lng"
) -> Column:
    """Return the distance flown along parallel coordinate arrays in element order, or 0 if there is no trail.

    A point with a null coordinate is skipped and its neighbours are connected directly.
    """

    def accumulate_distance(acc: Column, point: Column) -> Column:
        lat, lng = point["lat"], point["lng"]
        km = F.coalesce(acc["km"] + step_km(acc, point), F.lit(0.0))
        next_acc = F.struct(lat.alias("lat"), lng.alias("lng"), km.alias("km"))
        return F.when(lat.isNull() | lng.isNull(), acc).otherwise(next_acc)

    points = F.arrays_zip(as_column(lats).alias("lat"), as_column(lngs).alias("lng"))
    initial_acc = F.lit(None).cast("struct<lat: double, lng: double, km: double>")
    return F.coalesce(
        F.aggregate(points, initial_acc, accumulate_distance)["km"], F.lit(0.0)
    )


def array_median(values: Column) -> Column:
    """Return the median of an array (the upper median for even lengths), or null if it is empty."""
    return evaluate_once(
        F.sort_array(values), lambda arr: F.get(arr, F.shiftright(F.size(arr), 1))
    )


def cruise() -> Column:
    """Return the track's maximum ``alt`` and the median ``spd`` near it, or null if under two points are that high."""

    def cruise_stats(points: Column, max_alt: Column) -> Column:
        speeds = F.filter(
            points, lambda point: point["alt"] >= max_alt - _LEVEL_TOLERANCE_FEET
        )["spd"]
        return F.when(
            F.size(speeds) > 1,
            F.struct(max_alt.alias("alt"), array_median(speeds).alias("spd")),
        )

    return evaluate_once(
        track("alt", "spd", where=lambda point: point["alt"] > 0),
        lambda points: evaluate_once(
            F.array_max(points["alt"]), lambda max_alt: cruise_stats(points, max_alt)
        ),
    )
