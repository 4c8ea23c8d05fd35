"""Column expressions for polygons and their edges.

A `geometry` column is an array of polygons. A polygon is an array of closed rings, the exterior ring followed by
any holes, and a ring is an array of `(lon, lat)` vertices. An edge runs from `(x1, y1)` to `(x2, y2)`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from carereach.functions.text import is_finite

POINT_TYPE = "struct<lon:double,lat:double>"
GEOMETRY_TYPE = f"array<array<array<{POINT_TYPE}>>>"
EDGE_COLUMNS = ("x1", "y1", "x2", "y2")

_RING_EDGES_SQL = """
    CAST(arrays_zip(slice(ring.lon, 1, size(ring) - 1), slice(ring.lat, 1, size(ring) - 1),
                    slice(ring.lon, 2, size(ring) - 1), slice(ring.lat, 2, size(ring) - 1))
         AS array<struct<x1:double,y1:double,x2:double,y2:double>>)"""


def well_formed_geometry() -> Column:
    """Return the geometry if no array is empty and all rings are closed and finite with 4+ vertices, else null."""
    is_valid_ring = f"""
        size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1)
        AND forall(ring, vertex -> {is_finite("vertex.lon")} AND {is_finite("vertex.lat")})"""
    return expr(
        f"""
        IF(size(geometry) > 0
           AND forall(geometry, rings -> size(rings) > 0 AND forall(rings, ring -> {is_valid_ring})), geometry, NULL)"""
    )


def geometry_part_counts() -> list[Column]:
    """Return `n_polygons`, `n_holes` and `n_vertices` (including closing vertices), all 0 for a null geometry."""
    count_exprs = {
        "n_polygons": "size(geometry)",
        "n_holes": "size(flatten(geometry)) - size(geometry)",
        "n_vertices": "size(flatten(flatten(geometry)))",
    }
    return [
        expr(f"IF(geometry IS NULL, 0, {sql}) AS {name}")
        for name, sql in count_exprs.items()
    ]


def bounds() -> list[Column]:
    """Return the bounding box as `min_lon`, `max_lon`, `min_lat` and `max_lat`."""
    return [
        expr(f"array_{agg}(flatten(flatten(geometry)).{axis}) AS {agg}_{axis}")
        for axis in ("lon", "lat")
        for agg in ("min", "max")
    ]


def edge_list() -> Column:
    """Return the edges of all rings as a single array."""
    return expr(f"flatten(transform(flatten(geometry), ring -> {_RING_EDGES_SQL}))")


def explode_rings(df: DataFrame) -> DataFrame:
    """Explode to one row per ring, replacing `geometry` with `polygon_no`, `ring_no` (0 is the exterior) and `ring`."""
    other_cols = [name for name in df.columns if name != "geometry"]
    polygons_df = df.selectExpr(
        *other_cols, "posexplode(geometry) AS (polygon_no, rings)"
    )
    return polygons_df.selectExpr(
        *other_cols, "polygon_no", "posexplode(rings) AS (ring_no, ring)"
    )


def explode_edges(df: DataFrame) -> DataFrame:
    """Explode to one row per edge, indexed by `edge_no` in its ring. Each non-closing vertex starts one edge."""
    edges_df = explode_rings(df).selectExpr(
        "*", f"posexplode({_RING_EDGES_SQL}) AS (edge_no, edge)"
    )
    return edges_df.selectExpr("* EXCEPT (ring, edge)", "edge.*")


def normalize_edge_direction(edges_df: DataFrame) -> DataFrame:
    """Orient edges northward, or eastward if horizontal, so that they are independent of ring winding order."""
    is_ordered = "y1 < y2 OR (y1 = y2 AND x1 <= x2)"
    swapped_cols = dict(zip(EDGE_COLUMNS, ("x2", "y2", "x1", "y1")))
    return edges_df.withColumns(
        {
            name: expr(f"IF({is_ordered}, {name}, {other})")
            for name, other in swapped_cols.items()
        }
    )


def side(edge: str, x: str, y: str) -> str:
    """Return SQL for a point's orientation to an edge struct: positive if left, negative if right, 0 if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def along(edge: str, x: str, y: str) -> str:
    """Return SQL for a point's projection onto an edge: 0 at the start, 1 at the end, null for a zero-length edge."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    return f"try_divide(({x} - {edge}.x1) * {dx} + ({y} - {edge}.y1) * {dy}, {dx} * {dx} + {dy} * {dy})"


def edge_distance(edge: str, x: str, y: str) -> str:
    """Return SQL for the shortest distance from a point to an edge."""
    fraction = f"least(1, greatest(0, {along(edge, x, y)}))"
    return f"""hypot({x} - {edge}.x1 - {fraction} * ({edge}.x2 - {edge}.x1),
                     {y} - {edge}.y1 - {fraction} * ({edge}.y2 - {edge}.y1))"""


def edges_cross(edge_a: str, edge_b: str) -> str:
    """Return a SQL predicate for whether two edges intersect at a single point interior to both."""
    return " AND ".join(
        f"sign({side(line, f'{edge}.x1', f'{edge}.y1')}) * sign({side(line, f'{edge}.x2', f'{edge}.y2')}) < 0"
        for line, edge in ((edge_a, edge_b), (edge_b, edge_a))
    )
