"""Polygon overlay: the share of each zone's area that lies in each region, using the even-odd rule."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from carereach.functions.arrays import (
    slice_by_budget,
    index_within_run,
    run_start_mask,
    unpack_lists,
)
from carereach.functions.geometry import bounds, edge_list
from carereach.operators.grid import BBOX_COLUMNS, Boxes, bbox_join
from carereach.operators.lookup import lookup_join
from carereach.runtime import run_concurrently, checkpoint_with_stats

_CELL_DEGREES = 0.25
_EDGES_PER_SLICE = 50_000
# Widths below this tolerance, in degrees, are treated as floating-point error.
_EPSILON = 1e-12


def _compute_overlap_areas(edges: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first shape's area and the intersection area for each edge list of a pair of shapes.

    Uses slab decomposition: the plane is split horizontally at every vertex and edge crossing. The edge order
    is fixed within a slab, so the trapezoid between adjacent edges is entirely inside or outside each shape.
    """
    pair_idx, is_second, x1, y1, x2, y2 = unpack_lists(edges)
    first_area = np.zeros(len(edges))
    overlap_area = np.zeros(len(edges))
    crossing_pair, crossing_y = pair_idx[:0], y1[:0]
    while len(pair_idx):
        cut_pair = np.concatenate([pair_idx, pair_idx, crossing_pair])
        cut_y = np.concatenate([y1, y2, crossing_y])
        order = np.lexsort((cut_y, cut_pair))
        is_distinct = run_start_mask(cut_pair[order], cut_y[order])
        levels = cut_y[order][is_distinct]
        level_idx = np.empty(len(order), dtype=int)
        level_idx[order] = is_distinct.cumsum() - 1
        endpoint_levels = level_idx[: 2 * len(pair_idx)].reshape(2, -1)

        edge_idx = np.arange(len(pair_idx)).repeat(np.ptp(endpoint_levels, axis=0))
        slab = endpoint_levels.min(axis=0)[edge_idx] + index_within_run(edge_idx)
        y = np.stack([levels[slab], levels[slab + 1]])
        x = (
            x1[edge_idx]
            + (y - y1[edge_idx]) / (y2 - y1)[edge_idx] * (x2 - x1)[edge_idx]
        )
        order = np.lexsort((x.sum(axis=0), slab))
        pair_idx = pair_idx[edge_idx[order]]
        is_second = is_second[edge_idx[order]]
        slab = slab[order]
        x = x[:, order]
        y = y[:, order]

        gap = np.diff(x, append=x[:, -1:]) * (np.diff(slab, append=-1) == 0)
        crossing_idx = np.flatnonzero(
            (gap.prod(axis=0) < 0) & (np.abs(gap).min(axis=0) > _EPSILON)
        )
        (bottom, top), (bottom_gap, top_gap) = y[:, crossing_idx], gap[:, crossing_idx]
        crossing_y = bottom + (top - bottom) * bottom_gap / (bottom_gap - top_gap)
        in_slab = (bottom < crossing_y) & (crossing_y < top)
        crossing_pair = pair_idx[crossing_idx[in_slab]]
        crossing_y = crossing_y[in_slab]
        needs_split = np.isin(slab, slab[crossing_idx[in_slab]])

        width = gap.mean(axis=0)
        area = (
            width
            * (y[1] - y[0])
            * (~needs_split & (width > _EPSILON) & ((~is_second).cumsum() % 2 == 1))
        )
        first_area += np.bincount(pair_idx, area, len(edges))
        overlap_area += np.bincount(
            pair_idx, area * (is_second.cumsum() % 2), len(edges)
        )
        pair_idx, is_second, (x1, x2), (y1, y2) = (
            pair_idx[needs_split],
            is_second[needs_split],
            x[:, needs_split],
            y[:, needs_split],
        )
    return first_area, overlap_area


def _compute_area_shares_batch(edges: pa.Array) -> pa.Array:
    slices = slice_by_budget(edges.value_lengths().to_numpy(), _EDGES_PER_SLICE)
    zone_area, overlap_area = np.hstack(
        [_compute_overlap_areas(edges[row_slice]) for row_slice in slices]
    )
    return pa.array(
        np.divide(
            overlap_area, zone_area, out=np.zeros(len(zone_area)), where=zone_area > 0
        ).clip(max=1)
    )


def compute_area_shares(
    zones: DataFrame, zone_key: str, regions: DataFrame, region_key: str
) -> DataFrame:
    """Return both keys, the region's attributes and `area_share` for each pair with intersecting bounding boxes.

    Both inputs must have a non-null `geometry`. The share is relative to the zone's area, and 0 if that is zero.
    """
    zone_boxes, region_checkpoint = run_concurrently(
        zones.sparkSession,
        lambda: Boxes.of(
            zones.select(zone_key, edge_list().alias("edges"), *bounds()), _CELL_DEGREES
        ),
        lambda: checkpoint_with_stats(
            regions.select("*", edge_list().alias("region_edges"), *bounds()).drop(
                "geometry"
            ),
            n_edges=expr("coalesce(sum(size(region_edges)), 0)"),
        ),
    )
    pairs_df = bbox_join(
        zone_boxes,
        Boxes.of(
            region_checkpoint.rows.select(region_key, *BBOX_COLUMNS), _CELL_DEGREES
        ),
    )
    pairs_df = pairs_df.select("a.*", f"b.{region_key}")
    pairs_df = lookup_join(
        pairs_df,
        region_checkpoint.rows.drop(*BBOX_COLUMNS),
        [region_key],
        size=region_checkpoint.figures["n_edges"],
    )

    def tag_edges(edges: str, is_second: bool) -> str:
        return f"transform({edges}, e -> struct({is_second} AS second, e.x1, e.y1, e.x2, e.y2))"

    edges_in_lat_range = "filter(region_edges, e -> greatest(e.y1, e.y2) > min_lat AND least(e.y1, e.y2) < max_lat)"
    # Clipping to the zone's latitude range preserves the region's boundary there and an even edge count per slab.
    y1, y2 = (f"least(greatest(e.{field}, min_lat), max_lat)" for field in ("y1", "y2"))
    x1, x2 = (
        f"e.x1 + coalesce(try_divide({y} - e.y1, e.y2 - e.y1), 0) * (e.x2 - e.x1)"
        for y in (y1, y2)
    )
    clipped_edges = f"transform({edges_in_lat_range}, e -> struct({x1} AS x1, {y1} AS y1, {x2} AS x2, {y2} AS y2))"
    combined_edges = expr(
        f"concat({tag_edges('edges', False)}, {tag_edges(clipped_edges, True)})"
    )
    area_share = arrow_udf(_compute_area_shares_batch, "double").asNondeterministic()(
        combined_edges
    )
    return pairs_df.select(
        zone_key, *regions.drop("geometry").columns, area_share.alias("area_share")
    )
