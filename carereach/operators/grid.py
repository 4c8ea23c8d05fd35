"""A square longitude/latitude grid that turns spatial predicates into equi-joins.

Cell sizes are powers of two, which keeps arithmetic on cell boundaries exact. Shapes too large for the
finest grid are assigned to a coarser one, so that none spans more than `MAX_SPAN_CELLS` cells per axis.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr

from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint_with_stats

CELL_COLUMNS = ("cell_size", "cell_x", "cell_y")
BBOX_COLUMNS = ("min_lon", "max_lon", "min_lat", "max_lat")
MAX_SPAN_CELLS = 32
COARSENING_FACTOR = 8


def _cell_size(min_cell_size: float) -> Column:
    """Return the `cell_size` column for rows with `BBOX_COLUMNS`."""
    required_sizes = [
        f"max_{axis} / {MAX_SPAN_CELLS} - min_{axis} / {MAX_SPAN_CELLS}"
        for axis in ("lon", "lat")
    ]
    level = f"ceil((ln(greatest({', '.join(required_sizes)}, {min_cell_size!r}D)) - ln({min_cell_size!r}D)) / ln({COARSENING_FACTOR}))"
    return expr(f"{min_cell_size!r}D * pow({COARSENING_FACTOR}, {level}) AS cell_size")


def _explode_sizes_sql(cell_sizes: Sequence[float]) -> str:
    literals = ", ".join(f"{size!r}D" for size in cell_sizes)
    return literals if len(cell_sizes) == 1 else f"explode(array({literals}))"


def with_cells(
    points: DataFrame, cell_sizes: Sequence[float], lon: str, lat: str
) -> DataFrame:
    """Return one row per point and cell size, with the `CELL_COLUMNS` of the cell containing the point."""
    exploded = points.selectExpr("*", f"{_explode_sizes_sql(cell_sizes)} AS cell_size")
    return exploded.selectExpr(
        "*",
        f"floor({lon} / cell_size) AS cell_x",
        f"floor({lat} / cell_size) AS cell_y",
    )


class Boxes(NamedTuple):
    """Checkpointed rows with `BBOX_COLUMNS`, their cell sizes and an upper bound on the cells they span per grid."""

    rows: DataFrame
    sizes: set[float]
    n_cells: int

    @classmethod
    def of(cls, df: DataFrame, min_cell_size: float) -> "Boxes":
        """Assign each row a cell size of at least `min_cell_size` degrees and checkpoint the result."""
        cells_spanned = "((max_lon / cell_size - min_lon / cell_size + 2) * (max_lat / cell_size - min_lat / cell_size + 2))"
        checkpointed = checkpoint_with_stats(
            df.select("*", _cell_size(min_cell_size)),
            sizes=collect_set("cell_size"),
            cells=expr(f"sum({cells_spanned})"),
        )
        return cls(
            checkpointed.rows,
            set(checkpointed.figures["sizes"]) or {min_cell_size},
            int(checkpointed.figures["cells"] or 0),
        )


def bbox_join(left: Boxes, right: Boxes, on: Sequence[str] = ()) -> DataFrame:
    """Join rows with intersecting bounding boxes and equal `on` columns, returning them as structs `a` and `b`.

    To avoid duplicates, a pair is matched only on the coarser of its two grids, and only in the cell
    containing the lower-left corner of the intersection.
    """
    cell_sizes = sorted(left.sizes | right.sizes)

    def explode_to_cells(boxes: Boxes, alias: str) -> DataFrame:
        df = boxes.rows.selectExpr(
            *on,
            f"struct(*) AS {alias}",
            f"{_explode_sizes_sql(cell_sizes)} AS cell_size",
        )
        df = df.filter(f"cell_size >= {alias}.cell_size")
        for cell_col, axis in (("cell_x", "lon"), ("cell_y", "lat")):
            cell_bounds = f"floor({alias}.min_{axis} / cell_size), floor({alias}.max_{axis} / cell_size)"
            df = df.selectExpr("*", f"explode(sequence({cell_bounds})) AS {cell_col}")
        return df

    condition = """
        a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat
        AND cell_size = greatest(a.cell_size, b.cell_size)
        AND cell_x = floor(greatest(a.min_lon, b.min_lon) / cell_size)
        AND cell_y = floor(greatest(a.min_lat, b.min_lat) / cell_size)"""
    max_right_rows = right.n_cells * len(cell_sizes)
    return lookup_join(
        explode_to_cells(left, "a"),
        explode_to_cells(right, "b"),
        [*on, *CELL_COLUMNS],
        "inner",
        condition,
        max_right_rows,
    ).drop(*CELL_COLUMNS)
