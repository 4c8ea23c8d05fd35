"""Build a graph connecting points within a given distance, without enumerating all pairs.

Points are bucketed into grid cells small enough that all points in a cell are within that distance. Each cell
becomes a graph node, and two nearby cells share an edge if any pair of their points is in range. That check is
a nearest-neighbour query, so the cost scales with the number of points rather than their density.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from carereach.operators.lookup import lookup_join
from carereach.operators.nearest import SiteIndex
from carereach.runtime import checkpoint

# Just under 1/sqrt(2), so a cell's diagonal is within the distance and neighbours are at most two cells away.
_CELL_SIZE_RATIO = 0.7
_HALF_NEIGHBOURHOOD_OFFSETS = [
    (dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if (dx, dy) <= (0, 0)
]


def build_proximity_graph(
    points: DataFrame, key: str, distance_m: float, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the points with a `node` column, and the edges (`a`, `b`) between nodes.

    Two points are in the same connected component if and only if a path with hops of at most `distance_m`
    joins them through points with the same `by` values. A node's ID is the minimum `key` of its points.
    """
    cell_size = distance_m * _CELL_SIZE_RATIO
    cell_key = [*by, "square_x", "square_y"]
    points = checkpoint(
        points.selectExpr(
            "*",
            f"floor(easting_m / {cell_size}D) AS square_x",
            f"floor(northing_m / {cell_size}D) AS square_y",
        )
    )
    cells_df = points.groupBy(*cell_key).agg(F.min(key).alias("node"))
    cells_df = checkpoint(
        cells_df.withColumn("square_no", monotonically_increasing_id())
    )

    offsets_sql = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in _HALF_NEIGHBOURHOOD_OFFSETS
    )
    exploded_df = cells_df.selectExpr("*", f"inline(array({offsets_sql}))").selectExpr(
        *by,
        "square_x + dx AS square_x",
        "square_y + dy AS square_y",
        "dx = 0 AND dy = 0 AS own",
        "node",
        "square_no",
    )
    neighbours_df = exploded_df.groupBy(*cell_key).agg(
        expr("min(node) FILTER (WHERE own) AS node"),
        expr("min(square_no) FILTER (WHERE own) AS square_no"),
        expr("collect_list(square_no) FILTER (WHERE NOT own) AS later_squares"),
    )
    assigned_df = lookup_join(
        points, neighbours_df.filter("node IS NOT NULL"), cell_key
    )

    index = SiteIndex(assigned_df, ["node"], limit=distance_m, layer="square_no")
    probes_df = index.sites.selectExpr(
        "node", "easting_m", "northing_m", "explode(later_squares) AS square_no"
    )
    edges_df = (
        index.with_nearest(probes_df)
        .selectExpr("node AS a", "nearest.node AS b")
        .dropna()
        .distinct()
    )
    return (
        index.sites.drop("square_x", "square_y", "square_no", "later_squares"),
        edges_df,
    )
