"""Sum values over a circular neighbourhood of each grid cell.

The grid is processed in tiles, each with a halo of one radius from its neighbours. A tile holds at most
one row per cell, so its size is bounded by geometry regardless of data density.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GRID_CELL_COLUMNS = ("square_x", "square_y")
_TILE_SIDE = 160


def with_disc_sums(
    cells: DataFrame, value_cols: Sequence[str], radius: int
) -> DataFrame:
    """Add `<value>_in_reach`, the sum over dx**2 + dy**2 <= radius**2. `cells` must be unique on `GRID_CELL_COLUMNS`."""

    def sum_tile(tile: pa.Table) -> pa.Table:
        x, y = (
            tile[f"square_{axis}"].to_numpy()
            - tile[f"tile_{axis}"].to_numpy() * _TILE_SIDE
            for axis in "xy"
        )
        raster = np.zeros(
            (len(value_cols), _TILE_SIDE + 2 * radius, _TILE_SIDE + 2 * radius)
        )
        raster[:, x + radius, y + radius] = [
            tile[name].to_numpy() for name in value_cols
        ]
        in_tile = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < _TILE_SIDE)
        x, y, tile = (
            x[in_tile],
            y[in_tile],
            tile.filter(in_tile).drop_columns(["tile_x", "tile_y"]),
        )
        # Sum each disc as horizontal strips. Widening them incrementally never subtracts, so empty discs stay exactly 0.
        strip_sums = raster[:, radius : radius + _TILE_SIDE].copy()
        half_width = 0
        sums = np.zeros((len(value_cols), len(tile)))
        for dy in sorted(range(-radius, radius + 1), key=abs, reverse=True):
            while half_width < math.isqrt(radius**2 - dy**2):
                half_width += 1
                for start in (radius - half_width, radius + half_width):
                    strip_sums += raster[:, start : start + _TILE_SIDE]
            sums += strip_sums[:, x, y + radius + dy]
        for name, total in zip(value_cols, sums):
            tile = tile.append_column(f"{name}_in_reach", pa.array(total))
        return tile

    tiled = cells
    for axis in "xy":
        tile_bounds = (
            f"floor((square_{axis} + {offset}) / {_TILE_SIDE})"
            for offset in (-radius, radius)
        )
        tiled = tiled.selectExpr(
            "*", f"explode(sequence({', '.join(tile_bounds)})) AS tile_{axis}"
        )
    schema = ", ".join(
        [
            *map(" ".join, cells.dtypes),
            *(f"{name}_in_reach double" for name in value_cols),
        ]
    )
    return tiled.groupBy("tile_x", "tile_y").applyInArrow(sum_tile, schema)
