"""Simplify a polygon layer without opening gaps between adjacent polygons.

Rings are pinned at junctions, the vertices where borders meet or diverge. Rings that share a border between
two junctions have the same vertices along it, and a direction-independent Douglas-Peucker algorithm keeps
the same subset in each ring.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carereach.functions.arrays import pack_lists, run_start_mask, unpack_lists
from carereach.functions.geometry import POINT_TYPE, explode_rings
from carereach.runtime import checkpoint


def _douglas_peucker(
    points: np.ndarray, is_pinned: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep. Points are complex numbers; paths must start and end on pinned points."""
    keep_mask = is_pinned.copy()
    pending_idx = np.flatnonzero(~is_pinned)
    while len(pending_idx):
        keep_idx = np.flatnonzero(keep_mask)
        segment_idx = np.searchsorted(keep_idx, pending_idx)
        start = points[keep_idx[segment_idx - 1]]
        end = points[keep_idx[segment_idx]]
        start, chord = np.minimum(start, end), np.maximum(start, end) - np.minimum(
            start, end
        )
        offset = points[pending_idx] - start
        length_sq = np.where(chord == 0, 1, chord.real**2 + chord.imag**2)
        fraction = (
            (offset.real * chord.real + offset.imag * chord.imag) / length_sq
        ).clip(0, 1)
        distance = np.hypot(
            offset.real - fraction * chord.real, offset.imag - fraction * chord.imag
        )

        is_segment_start = run_start_mask(segment_idx)
        max_distance = np.maximum.reduceat(distance, np.flatnonzero(is_segment_start))[
            is_segment_start.cumsum() - 1
        ]
        farthest_idx = np.flatnonzero(
            (distance == max_distance) & (distance > tolerance)
        )
        farthest_idx = farthest_idx[
            np.lexsort((points[pending_idx[farthest_idx]], segment_idx[farthest_idx]))
        ]
        keep_mask[
            pending_idx[farthest_idx[run_start_mask(segment_idx[farthest_idx])]]
        ] = True
        pending_idx = pending_idx[(max_distance > tolerance) & ~keep_mask[pending_idx]]
    return keep_mask


def _simplify_rings(rings: pa.Array, pins: pa.Array, tolerance: float) -> pa.Array:
    """Simplify closed rings, keeping the sorted vertex indices in `pins`. Each result starts at its first pin."""
    ring_idx, lon, lat = unpack_lists(rings)
    pin_ring_idx, pin_idx = unpack_lists(pins)
    offsets = np.flatnonzero(run_start_mask(ring_idx))
    n_vertices = np.bincount(ring_idx) - 1
    is_pinned = np.zeros(len(ring_idx), dtype=bool)
    is_pinned[offsets[pin_ring_idx] + pin_idx] = True
    rotated_idx = (
        offsets[ring_idx]
        + (
            np.arange(len(ring_idx))
            - offsets[ring_idx]
            + pin_idx[run_start_mask(pin_ring_idx)][ring_idx]
        )
        % n_vertices[ring_idx]
    )
    keep_idx = rotated_idx[
        _douglas_peucker(
            (lon + 1j * lat)[rotated_idx], is_pinned[rotated_idx], tolerance
        )
    ]
    return pack_lists(
        ring_idx[keep_idx], len(rings), {"lon": lon[keep_idx], "lat": lat[keep_idx]}
    )


def _find_pinned_vertices(rings_df: DataFrame, ring_key: list[str]) -> DataFrame:
    """Return the indices of the vertices that must be preserved in each ring."""
    vertices_df = rings_df.selectExpr(
        "*", "posexplode(slice(ring, 1, size(ring) - 1)) AS (place, here)"
    ).selectExpr(
        *ring_key,
        "place",
        "here.*",
        "ring[pmod(place - 1, size(ring) - 1)] AS before",
        "ring[place + 1] AS after",
    )
    neighbour_exprs = [
        f"{func}(before, after).{axis}"
        for func in ("least", "greatest")
        for axis in ("lon", "lat")
    ]
    is_junction = " OR ".join(
        [
            "any(before = after)",
            *(f"min({expr}) < max({expr})" for expr in neighbour_exprs),
        ]
    )
    positions_df = vertices_df.groupBy("lon", "lat").agg(
        F.expr(f"{is_junction} AS junction")
    )
    junctions_df = checkpoint(positions_df.filter("junction").select("lon", "lat"))

    # A ring with fewer than three junctions could collapse, so pin three of its vertices in all rings sharing them.
    anchored_df = (
        vertices_df.join(junctions_df, ["lon", "lat"])
        .groupBy(*ring_key)
        .count()
        .filter("count >= 3")
    )
    unanchored_df = rings_df.join(anchored_df, ring_key, "left_anti").selectExpr(
        "sort_array(array_distinct(ring)) AS spots"
    )
    anchors_df = unanchored_df.selectExpr(
        "inline(array(spots[0], spots[size(spots) DIV 2], element_at(spots, -1)))"
    )
    pinned_df = vertices_df.join(
        junctions_df.unionByName(anchors_df), ["lon", "lat"], "left_semi"
    )
    return pinned_df.groupBy(*ring_key).agg(
        F.expr("sort_array(collect_list(struct(place))) AS pins")
    )


def simplify(shapes: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return each shape's simplified `geometry` and its vertex counts `n_before` and `n_after`.

    Every dropped vertex lies within `tolerance` degrees of the edge that replaces it.
    """

    def simplify_batch(rings: pa.Array, pins: pa.Array) -> pa.Array:
        return _simplify_rings(rings, pins, tolerance)

    ring_key = [key, "polygon_no", "ring_no"]
    rings_df = checkpoint(explode_rings(shapes.select(key, "geometry")))
    simplified_df = rings_df.join(
        _find_pinned_vertices(rings_df, ring_key), ring_key
    ).select(
        *ring_key,
        F.expr("size(ring) AS n_before"),
        arrow_udf(simplify_batch, f"array<{POINT_TYPE}>")("ring", "pins").alias("ring"),
    )
    polygons_df = simplified_df.groupBy(key, "polygon_no").agg(
        F.expr("sum(n_before) AS n_before"),
        F.expr("sort_array(collect_list(struct(ring_no, ring))).ring AS rings"),
    )
    geometries_df = polygons_df.groupBy(key).agg(
        F.expr("int(sum(n_before)) AS n_before"),
        F.expr("sort_array(collect_list(struct(polygon_no, rings))).rings AS geometry"),
    )
    return geometries_df.selectExpr(
        key, "n_before", "size(flatten(flatten(geometry))) AS n_after", "geometry"
    )
