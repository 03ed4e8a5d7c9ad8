"""Douglas-Peucker line simplification on the sphere.

Spark's array functions cannot express splitting until every point is within tolerance, so the algorithm runs
as a Python Arrow UDF, vectorized across all trails in a batch.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName
from skytally.functions.geo import EARTH_RADIUS_KM

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplified_timestamps(track: ColumnOrName, tolerance_km: float) -> Column:
    """Return the ``ts`` of each retained point. Dropped points lie within ``tolerance_km`` of the simplified track."""

    @F.arrow_udf("array<bigint>")
    def simplify(tracks: pa.Array) -> pa.Array:
        points = tracks.flatten()
        ts, lat, lng = (points.field(name).to_numpy() for name in ("ts", "lat", "lng"))
        offsets = np.concatenate(
            [[0], np.cumsum(tracks.value_lengths().fill_null(0).to_numpy())]
        )
        keep_mask = _douglas_peucker_mask(
            _unit_vectors(lat, lng), offsets, tolerance_km / EARTH_RADIUS_KM
        )
        prefix_counts = np.concatenate([[0], np.cumsum(keep_mask)])
        return pa.ListArray.from_arrays(
            prefix_counts[offsets].astype(np.int32), ts[keep_mask]
        )

    return simplify(track)


def _douglas_peucker_mask(
    points: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep from concatenated tracks delimited by ``offsets``.

    Each iteration splits every segment that exceeds the tolerance at its farthest point.
    """
    keep_mask = np.zeros(len(points), dtype=bool)
    has_points = offsets[1:] > offsets[:-1]
    keep_mask[offsets[:-1][has_points]] = keep_mask[offsets[1:][has_points] - 1] = True
    pending_idx = np.flatnonzero(~keep_mask)
    while pending_idx.size:
        vertex_idx = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(vertex_idx, pending_idx)
        error = _angle_to_arc(
            points[pending_idx],
            points[vertex_idx[segment_ids - 1]],
            points[vertex_idx[segment_ids]],
        )
        max_error = np.zeros(vertex_idx.size)
        np.maximum.at(max_error, segment_ids, error)
        needs_split = max_error[segment_ids] > tolerance
        candidates = np.flatnonzero(needs_split & (error == max_error[segment_ids]))
        _, first_per_segment = np.unique(segment_ids[candidates], return_index=True)
        keep_mask[pending_idx[candidates[first_per_segment]]] = True
        pending_idx = pending_idx[needs_split & ~keep_mask[pending_idx]]
    return keep_mask


def _angle_to_arc(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the angular distance from a point to the minor arc between ``start`` and ``end``.

    This is the cross-track distance if the point projects onto the arc, otherwise the distance to the nearer endpoint.
    """
    normal = np.cross(start, end - start)
    length = np.linalg.norm(normal, axis=1)
    is_arc = length > 1e-12
    normal /= np.where(is_arc, length, 1.0)[:, None]
    projects_onto_arc = (
        is_arc
        & (_dot(np.cross(start, point), normal) >= 0)
        & (_dot(np.cross(point, end), normal) >= 0)
    )
    chord = np.minimum(
        np.linalg.norm(point - start, axis=1), np.linalg.norm(point - end, axis=1)
    )
    cross_track_angle = np.arcsin(np.minimum(np.abs(_dot(point, normal)), 1.0))
    return np.where(
        projects_onto_arc, cross_track_angle, 2 * np.arcsin(np.minimum(chord / 2, 1.0))
    )


def _unit_vectors(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(lat), np.radians(lng)
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
