"""Aggregate points over many overlapping zones without materializing the zone-point pairs.

When both layers are skewed towards one city, a spatial join produces too many pairs. Instead, points are
pre-aggregated by location and partitioned into blocks, and each zone is replicated to the blocks its bounding
box overlaps. Each block builds a k-d tree with totals per node. A node that none of the zone's edges intersects
is entirely inside or outside, so the cost scales with the zone's perimeter rather than the points it contains.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline
from pyspark.sql.types import StructField, StructType

from carereach.functions.arrays import (
    columns_to_matrix,
    slice_by_budget,
    pack_lists,
    index_within_run,
    list_parent_indices,
    unpack_edges,
)
from carereach.functions.geometry import bounds
from carereach.operators.blocks import (
    BLOCK_COLUMN,
    BLOCK_LIST_TYPE,
    partition_points,
    cogroup_by_block,
)
from carereach.operators.site_search import SiteGroups, build_tree_aggregates

_POSITION_COLUMNS = ("longitud", "latitud")
_GROUP_SIZE = 8
_EDGES_PER_SLICE = 5000


def _find_uncrossed_nodes(
    tree: SiteGroups, edge_zone: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (zone, node) pairs for the largest subtrees that no edge of the zone intersects.

    Intersected leaves are expanded into individual points, which are numbered after the tree's nodes.
    """
    zone, pair = np.unique(edge_zone, return_inverse=True)
    node = np.ones_like(zone)
    edge = np.arange(len(pair))
    results = []
    for level in range(len(tree.members).bit_length()):
        if level:
            edge = np.tile(edge, 2)
            pair = np.concatenate([pair, pair + len(zone)])
            zone = np.tile(zone, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
        x1, y1, x2, y2 = edges.take(edge, axis=1)
        (west, south), (east, north) = tree.low.take(
            node[pair], axis=1
        ), tree.high.take(node[pair], axis=1)
        south_term = (x2 - x1) * (south - y1)
        north_term = (x2 - x1) * (north - y1)
        disjoint = (
            (y1 > north)
            | (y2 < south)
            | (np.minimum(x1, x2) > east)
            | (np.maximum(x1, x2) < west)
        )
        disjoint |= np.minimum(south_term, north_term) > (y2 - y1) * (east - x1)
        disjoint |= np.maximum(south_term, north_term) < (y2 - y1) * (west - x1)
        edge, pair = edge[~disjoint], pair[~disjoint]
        intersected = np.bincount(pair, minlength=len(zone)) > 0
        results.append((zone[~intersected], node[~intersected]))
        pair = (intersected.cumsum() - 1)[pair]
        zone = zone[intersected]
        node = node[intersected]
    members = tree.members[node - len(tree.members)]
    results.append(
        (zone.repeat(members.shape[1]), 2 * len(tree.members) + members.ravel())
    )
    return tuple(map(np.concatenate, zip(*results)))


def _is_covered(
    zone: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    edge_zone: np.ndarray,
    edges: np.ndarray,
) -> np.ndarray:
    """Return whether each point is inside its zone or on its boundary. Edges test only points in their y range."""
    order = np.lexsort((y, zone))
    sorted_keys = (zone + 1j * y)[order]
    starts = np.searchsorted(sorted_keys, edge_zone + 1j * edges[1], "left")
    edge = np.arange(len(starts)).repeat(
        np.searchsorted(sorted_keys, edge_zone + 1j * edges[3], "right") - starts
    )
    point, (x1, y1, x2, y2) = order[starts[edge] + index_within_run(edge)], edges.take(
        edge, axis=1
    )
    x, y = x[point], y[point]
    orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    covered = (
        np.bincount(point[(orientation > 0) & (y < y2)], minlength=len(zone)) % 2 == 1
    )
    covered[
        point[
            (orientation == 0) & (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2))
        ]
    ] = True
    return covered


def _block_totals(
    geometries: pa.Array, positions: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each zone's sums of covered `amounts` and its lowest covered point index (the point count if none)."""
    tree = SiteGroups.of(positions, _GROUP_SIZE)
    n_points = positions.shape[1]
    pad_width = ((0, 0), (0, tree.members.size - n_points))
    amounts = np.pad(amounts, pad_width)
    node_x, node_y = np.hstack([tree.low, np.pad(positions, pad_width)])
    node_sums = np.hstack(
        [build_tree_aggregates(amounts[:, tree.members].sum(axis=2), np.add), amounts]
    )
    node_first = np.append(
        build_tree_aggregates(tree.members.min(axis=1)[None], np.minimum),
        np.arange(tree.members.size),
    )

    sums = np.zeros((len(amounts), len(geometries)), amounts.dtype)
    first = np.full(len(geometries), n_points)
    polygons = geometries.flatten()
    ring_zone = list_parent_indices(geometries)[list_parent_indices(polygons)]
    for batch in slice_by_budget(
        np.bincount(ring_zone, polygons.flatten().value_lengths().to_numpy()),
        _EDGES_PER_SLICE,
    ):
        edge_zone, edges = unpack_edges(geometries[batch])
        zone, node = _find_uncrossed_nodes(tree, edge_zone, edges)
        covered = _is_covered(zone, node_x[node], node_y[node], edge_zone, edges)
        np.minimum.at(first[batch], zone[covered], node_first[node[covered]])
        for zone_totals, node_totals in zip(sums, node_sums):
            np.add.at(zone_totals[batch], zone[covered], node_totals[node[covered]])
    return sums, first


def aggregate_by_zone(
    zones: DataFrame,
    key: str,
    points: DataFrame,
    sums: Sequence[str],
    first: Sequence[str],
) -> DataFrame:
    """Sum the `sums` columns over the points each zone covers, omitting zones that cover none.

    The result also has a `first` struct with the `first` columns of the covered point that sorts lowest by them.
    """
    agg_exprs = [
        *(expr(f"sum({name}) AS {name}") for name in sums),
        expr(f"min(struct({', '.join(first)})) AS first"),
    ]
    locations, block_tree = partition_points(
        points.groupBy(*_POSITION_COLUMNS)
        .agg(*agg_exprs)
        .select(*_POSITION_COLUMNS, *sums, "first.*"),
        _POSITION_COLUMNS,
    )

    def find_overlapping_blocks(*bbox: pa.Array) -> pa.Array:
        zone, block = block_tree.overlapping(
            columns_to_matrix(bbox[::2]), columns_to_matrix(bbox[1::2])
        )
        return pack_lists(zone, len(bbox[0]), {BLOCK_COLUMN: block})

    def aggregate_block(block_zones: pa.Table, block_points: pa.Table) -> pa.Table:
        if not len(block_zones) or not len(block_points):
            return block_points.select([*first, *sums])[:0].append_column(
                key, block_zones[key][:0]
            )
        block_points = block_points.sort_by([(name, "ascending") for name in first])
        positions, amounts = (
            columns_to_matrix(block_points.select(list(names)).columns)
            for names in (_POSITION_COLUMNS, sums)
        )
        totals, first_idx = _block_totals(
            block_zones["geometry"].combine_chunks(), positions, amounts
        )
        any_covered = first_idx < len(block_points)
        columns = [
            *block_points.select(list(first)).take(first_idx[any_covered]).columns,
            *totals[:, any_covered],
        ]
        return pa.table(
            [*columns, block_zones[key].filter(any_covered)], [*first, *sums, key]
        )

    replicated_zones = zones.select(
        key,
        "geometry",
        inline(arrow_udf(find_overlapping_blocks, BLOCK_LIST_TYPE)(*bounds())),
    )
    fields = [*locations.select(*first, *sums).schema, zones.schema[key]]
    schema = StructType([StructField(field.name, field.dataType) for field in fields])
    partial_totals = cogroup_by_block(
        replicated_zones,
        locations,
        aggregate_block,
        schema,
        weight="size(flatten(flatten(geometry)))",
    )
    return partial_totals.groupBy(key).agg(*agg_exprs)
