"""Grid-based proximity search that turns a distance predicate into an equi-join."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName
from skytally.functions.geo import cartesian_km
from skytally.sources.tables import materialize

# Floating-point tolerance, so that a neighbour at exactly the search radius is not missed.
_SLACK_KM = 1e-6
# Sampling this many points per slice is enough to estimate a cell's size.
_COUNTED_PER_SLICE = 20


class Axis(NamedTuple):
    """One grid dimension: its coordinate, cell width, and backward and forward search distances."""

    coordinate: Column
    width: float
    back: float
    ahead: float

    def index(self, offset: float = 0) -> Column:
        """Return the index of the cell containing ``coordinate + offset``."""
        return F.floor((self.coordinate + offset) / self.width)


def spatial_axes(
    lat: ColumnOrName, lng: ColumnOrName, radius_km: float, cell_km: float
) -> list[Axis]:
    """Build three Earth-centred Cartesian axes. A chord is never longer than its arc, so no neighbour is missed."""
    padded_radius_km = radius_km + _SLACK_KM
    return [
        Axis(coordinate, cell_km, padded_radius_km, padded_radius_km)
        for coordinate in cartesian_km(lat, lng)
    ]


def with_grid_cell(df: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Add ``cell``, the hash of each row's grid cell. Hash collisions only produce extra candidates."""
    return df.withColumn("cell", F.xxhash64(*(axis.index() for axis in axes)))


def explode_neighbour_cells(df: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Explode each row into one row per ``cell`` that could contain a neighbour."""
    index_cols = [f"_index_{i}" for i in range(len(axes))]
    ranges = (
        F.sequence(axis.index(-axis.back), axis.index(axis.ahead)) for axis in axes
    )
    df = df.withColumns(dict(zip(index_cols, ranges)))
    for name in index_cols:
        df = df.withColumn(name, F.explode_outer(name))
    return df.withColumn("cell", F.xxhash64(*index_cols)).drop(*index_cols)


def join_neighbours(
    points: DataFrame,
    axes: Sequence[Axis],
    condition: Column,
    rows_per_slice: int = 1000,
) -> DataFrame:
    """Self-join nearby points on ``condition``, which refers to the two sides as ``own`` and ``other``.

    Hot cells are salted into slices of about ``rows_per_slice`` points, and the ``own`` side is replicated to
    every slice. This distributes the comparisons across tasks without losing any pairs. The slice count only
    affects load balancing, so it is estimated from a sample.
    """
    sample_stride = max(rows_per_slice // _COUNTED_PER_SLICE, 1)
    indexed_points = with_grid_cell(points, axes)
    hot_cells = materialize(
        indexed_points.filter(
            F.pmod(F.hash(*points.columns), F.lit(sample_stride)) == 0
        )
        .groupBy("cell")
        .agg(F.ceil(F.count("*") * sample_stride / rows_per_slice).alias("slices"))
        .filter(F.col("slices") > 1)
    )
    n_slices = F.coalesce("slices", F.lit(1))
    salted_points = indexed_points.join(hot_cells, "cell", "left").withColumn(
        "slice", F.pmod(F.xxhash64(*points.columns), n_slices)
    )
    replicated_points = (
        explode_neighbour_cells(points, axes)
        .join(hot_cells, "cell", "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    )
    same_slice = (F.col("own.cell") == F.col("other.cell")) & (
        F.col("own.slice") == F.col("other.slice")
    )
    return replicated_points.alias("own").join(
        salted_points.alias("other"), same_slice & condition
    )
