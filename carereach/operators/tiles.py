"""Split shapes into tiles, one per grid cell, that support exact point-in-polygon tests within the cell.

A shape covers a point that lies on one of its rings, or inside by the even-odd rule: a ray cast east from
the point crosses an odd number of edges. A tile evaluates this using only the edges near its cell:

* The cell is divided into 8 x 8 patches. The 64-bit `near` mask marks patches that overlap an edge's bounding
  box, and `inside` marks the remaining patches that are inside the shape. These masks resolve most points.
* Points in `near` patches are ray-cast against the tile's `edges`.
* Edges entirely east of the cell's column form chains, and whether the ray crosses a chain an odd number
  of times depends only on the y coordinates of its endpoints. Chains end where edges exit the column to the
  east, so it is enough to count those exits above the ray. Exits of edges entirely north of the cell
  are above every ray, so they are precomputed as the tile's `parity`.

The `inside` mask is derived from the same count of exits to the north, taken per column of patches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from carereach.functions.arrays import (
    pack_lists,
    index_within_run,
    run_start_mask,
    unpack_edges,
)
from carereach.functions.geometry import side
from carereach.operators.grid import COARSENING_FACTOR, MAX_SPAN_CELLS

_PATCHES_PER_SIDE = 8

_TILES_TYPE = """
    array<struct<cell_size:double, cell_x:bigint, cell_y:bigint, near:bigint, inside:bigint, parity:int,
                 edges:array<struct<x1:double, y1:double, x2:double, y2:double, exit_y:double>>>>"""

# Each patch maps to bit 8 * row + column. Entry n masks the first n patches of row 0 and column 0, respectively.
_COLUMN_PREFIX_MASKS = np.array([(1 << n) - 1 for n in range(9)], dtype=np.uint64)
_ROW_PREFIX_MASKS = np.array(
    [sum(1 << 8 * row for row in range(n)) for n in range(9)], dtype=np.uint64
)


def _range_mask(
    prefix_masks: np.ndarray, start: np.ndarray | int, stop: np.ndarray
) -> np.ndarray:
    return (
        prefix_masks[np.clip(stop, 0, _PATCHES_PER_SIDE)]
        ^ prefix_masks[np.clip(start, 0, _PATCHES_PER_SIDE)]
    )


def _segment_bounds(
    low: np.ndarray, high: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum corners of the bounding box of each run of boxes."""
    return np.minimum.reduceat(low, starts, axis=1), np.maximum.reduceat(
        high, starts, axis=1
    )


def _select_cell_sizes(
    low: np.ndarray, high: np.ndarray, min_cell_size: float
) -> np.ndarray:
    """Return the smallest grid cell size at which each box spans at most `MAX_SPAN_CELLS` cells."""
    required_size = (
        (high / MAX_SPAN_CELLS - low / MAX_SPAN_CELLS)
        .max(axis=0)
        .clip(min=min_cell_size)
    )
    return min_cell_size * COARSENING_FACTOR ** np.ceil(
        (np.log2(required_size) - np.log2(min_cell_size)) / np.log2(COARSENING_FACTOR)
    )


def _build_tile_masks(
    n_tiles: int, tile: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute `near`, `inside` and `parity` per tile from edge bounding boxes in tile-local patch coordinates."""
    (west, south), (east, north) = low, high
    near, local_parity, exit_parity = np.zeros((3, n_tiles), dtype=np.uint64)
    np.bitwise_or.at(
        near,
        tile,
        _range_mask(_COLUMN_PREFIX_MASKS, west, east + 1)
        * _range_mask(_ROW_PREFIX_MASKS, south, north + 1),
    )
    exit_mask = _range_mask(_COLUMN_PREFIX_MASKS, west, east) * (south >= 0)
    np.bitwise_xor.at(
        local_parity, tile, exit_mask * _range_mask(_ROW_PREFIX_MASKS, 0, south)
    )
    np.bitwise_xor.at(exit_parity, tile, exit_mask)
    # A closed ring exits a column an even number of times, so the parity up to a tile equals the parity north of it.
    north_parity = np.bitwise_xor.accumulate(exit_parity)
    inside = (local_parity ^ (north_parity * _ROW_PREFIX_MASKS[-1])) & ~near
    return (
        near.view(np.int64),
        inside.view(np.int64),
        (north_parity >> (_PATCHES_PER_SIDE - 1)).astype(np.int32),
    )


def _tile_geometries(geometries: pa.Array, min_cell_size: float) -> pa.Array:
    """Return the list of tiles for each geometry in a batch. Two-row arrays hold x and y."""
    row, edges = unpack_edges(geometries)
    starts = np.flatnonzero(run_start_mask(row))
    edge_shape = run_start_mask(row).cumsum() - 1
    boxes = np.stack(
        [np.minimum(edges[:2], edges[2:]), np.maximum(edges[:2], edges[2:])]
    )
    cell_size = _select_cell_sizes(*_segment_bounds(*boxes, starts), min_cell_size)
    low, high = (
        np.floor(boxes / (cell_size / _PATCHES_PER_SIDE)[edge_shape])
        .clip(-(2.0**62), 2.0**62)
        .astype(np.int64)
    )

    # Enumerate the cells in each shape's bounding box in column-major order, south to north.
    min_cell, max_cell = _segment_bounds(
        low // _PATCHES_PER_SIDE, high // _PATCHES_PER_SIDE, starts
    )
    shape_span = max_cell - min_cell + 1
    tile_shape = np.arange(len(starts)).repeat(shape_span.prod(axis=0))
    cell_x, cell_y = min_cell[:, tile_shape] + np.divmod(
        index_within_run(tile_shape), shape_span[1, tile_shape]
    )

    # Replicate each edge to every cell that its bounding box intersects.
    edge_span = high // _PATCHES_PER_SIDE - low // _PATCHES_PER_SIDE + 1
    edge = np.arange(len(row)).repeat(edge_span.prod(axis=0))
    cell = low[:, edge] // _PATCHES_PER_SIDE + np.divmod(
        index_within_run(edge), edge_span[1, edge]
    )
    x_offset, y_offset = cell - min_cell[:, edge_shape[edge]]
    tile = (
        np.flatnonzero(run_start_mask(tile_shape))[edge_shape[edge]]
        + x_offset * shape_span[1, edge_shape[edge]]
        + y_offset
    )
    south_west, north_east = (
        corner[:, edge] - cell * _PATCHES_PER_SIDE for corner in (low, high)
    )
    near, inside, parity = _build_tile_masks(
        len(tile_shape), tile, south_west, north_east
    )

    order = np.argsort(tile, kind="stable")
    non_empty = (near | inside) != 0
    x1, y1, x2, y2 = edges.take(edge[order], axis=1)
    exit_y = np.where(
        north_east[0, order] >= _PATCHES_PER_SIDE, np.where(x1 > x2, y1, y2), -np.inf
    )
    edge_fields = {"x1": x1, "y1": y1, "x2": x2, "y2": y2, "exit_y": exit_y}
    tile_fields = {
        "cell_size": cell_size[tile_shape[non_empty]],
        "cell_x": cell_x[non_empty],
        "cell_y": cell_y[non_empty],
        "near": near[non_empty],
        "inside": inside[non_empty],
        "parity": parity[non_empty],
        "edges": pack_lists(
            non_empty.cumsum()[tile[order]] - 1, non_empty.sum(), edge_fields
        ),
    }
    return pack_lists(row[starts][tile_shape[non_empty]], len(geometries), tile_fields)


def tile_shapes(shapes: DataFrame, min_cell_size: float) -> DataFrame:
    """Explode shapes into one row per grid cell they touch, replacing `geometry` with the tile columns."""

    def build_tiles(geometries: pa.Array) -> pa.Array:
        return _tile_geometries(geometries, min_cell_size)

    tiled = shapes.withColumn(
        "geometry", arrow_udf(build_tiles, _TILES_TYPE).asNondeterministic()("geometry")
    )
    return tiled.selectExpr("* EXCEPT (geometry)", "inline(geometry)")


def _patch_bit_set_sql(mask: str, lon: str, lat: str) -> str:
    """Return a SQL predicate testing whether `mask` has the bit set for the patch containing a point in the cell."""
    column, row = (
        f"pmod(floor({coord} / cell_size * {_PATCHES_PER_SIDE}D), {_PATCHES_PER_SIDE}L)"
        for coord in (lon, lat)
    )
    return f"getbit({mask}, int({_PATCHES_PER_SIDE}L * {row} + {column})) = 1Y"


def covers_point_sql(lon: str, lat: str, border: bool = True) -> str:
    """Return a SQL point-in-polygon predicate for a point in a tile's cell. Points on a ring evaluate to `border`."""
    orientation = side("e", lon, lat)
    crossings = f"""
        aggregate(edges, parity, (n, e) -> n + IF(e.exit_y > {lat}, 1, 0) + CASE
            WHEN {lat} < e.y1 OR {lat} > e.y2 THEN 0
            WHEN {orientation} > 0D THEN IF({lat} < e.y2, 1, 0)
            WHEN {orientation} = 0D AND {lon} >= least(e.x1, e.x2) AND {lon} <= greatest(e.x1, e.x2) THEN int(NULL)
            ELSE 0 END)"""
    is_near, is_inside = (
        _patch_bit_set_sql(mask, lon, lat) for mask in ("near", "inside")
    )
    return f"IF({is_near}, coalesce({crossings} % 2 = 1, {border}), {is_inside})"
