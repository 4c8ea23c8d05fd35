"""Point-in-polygon joins, implemented as an equi-join between grid cells and polygon tiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from carereach.operators.grid import CELL_COLUMNS, with_cells
from carereach.operators.lookup import lookup_join
from carereach.operators.tiles import covers_point_sql, tile_shapes
from carereach.runtime import checkpoint, checkpoint_with_stats

TILE_COLUMNS = (*CELL_COLUMNS, "near", "inside", "parity", "edges")


class PolygonIndex:
    """A spatial index that tiles a polygon layer once and can be reused across joins.

    `shapes` has a well-formed or null `geometry` and the attributes that the joins should add. `min_cell_size`
    is in degrees and must be a power of two; about ten edge lengths works well. It affects performance only,
    never results. The tiles are broadcast if their measured size allows; otherwise a shuffle join is used.
    """

    def __init__(self, shapes: DataFrame, min_cell_size: float):
        tiles = checkpoint_with_stats(
            tile_shapes(shapes, min_cell_size),
            sizes=collect_set("cell_size"),
            edges=expr("sum(size(edges))"),
        )
        self._tiles = tiles.rows
        self._sizes = sorted(tiles.figures["sizes"]) or [min_cell_size]
        self._weight = tiles.size + (tiles.figures["edges"] or 0)

    def covered(
        self,
        points: DataFrame,
        lon: str = "longitud",
        lat: str = "latitud",
        border: bool = True,
    ) -> DataFrame:
        """Return one row per point and covering shape. If `border` is false, boundary points do not match."""
        point_cells = with_cells(points, self._sizes, lon, lat)
        return self._join(
            point_cells, "inner", covers_point_sql(lon, lat, border)
        ).drop(*TILE_COLUMNS)

    def locate(
        self, points: DataFrame, lon: str = "longitud", lat: str = "latitud"
    ) -> DataFrame:
        """Left-join variant of `covered`: each unmatched point is returned once, with null attributes."""
        if len(self._sizes) == 1:
            return self._join(
                with_cells(points, self._sizes, lon, lat),
                "left",
                covers_point_sql(lon, lat),
            ).drop(*TILE_COLUMNS)
        points = checkpoint(points)
        return self.covered(points, lon, lat).unionByName(
            self.uncovered(points, lon, lat), allowMissingColumns=True
        )

    def uncovered(
        self, points: DataFrame, lon: str = "longitud", lat: str = "latitud"
    ) -> DataFrame:
        """Return the points that are not covered by any shape."""
        for cell_size in self._sizes:
            points = self._join(
                with_cells(points, [cell_size], lon, lat),
                "left_anti",
                covers_point_sql(lon, lat),
            ).drop(*CELL_COLUMNS)
        return points

    def _join(self, point_cells: DataFrame, how: str, condition: str) -> DataFrame:
        return lookup_join(
            point_cells, self._tiles, CELL_COLUMNS, how, condition, self._weight
        )
