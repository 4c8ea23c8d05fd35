"""Vertex- and edge-based polygon operations: adjacency, self-intersection, overlap, size and border distance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carereach.functions.geometry import (
    EDGE_COLUMNS,
    edge_distance,
    edges_cross,
    explode_edges,
    normalize_edge_direction,
)
from carereach.functions.projection import UTM_COLUMNS, is_projectable, to_utm
from carereach.operators.covering import PolygonIndex
from carereach.operators.dedupe import top_n_per_key
from carereach.operators.grid import Boxes, bbox_join
from carereach.operators.nearest import SiteIndex

_EDGE_CELL_DEGREES = 2.0**-6
_SAMPLE_SPACING_M = 2000.0
_MAX_DISTANCE_M = 2.5e7
_TIE_TOLERANCE_M = 0.001


def neighbours(shapes: DataFrame, key: str) -> DataFrame:
    """Return pairs of shapes that share a vertex (`<key>_a` < `<key>_b`), with shared vertex and edge counts.

    All vertices and edges along a border belong to the same set of shapes, so they are pre-aggregated by
    that set. This generates only pairs that appear in the result.
    """
    vertex = "struct(x1, y1, x1 AS x2, y1 AS y2)"
    edge = (
        "least(struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2))"
    )
    elements = explode_edges(shapes.select(key, "geometry")).selectExpr(
        key, f"inline(array({vertex}, {edge}))"
    )
    shared = (
        elements.groupBy(*EDGE_COLUMNS)
        .agg(expr(f"sort_array(collect_set({key})) AS owners"))
        .filter("size(owners) > 1")
    )
    borders = shared.groupBy("owners").agg(
        expr("count_if(x1 = x2 AND y1 = y2) AS n_vertices"),
        expr("count_if(x1 != x2 OR y1 != y2) AS n_edges"),
    )
    pairs = borders.selectExpr(
        "*", f"posexplode(owners) AS (place, {key}_a)"
    ).selectExpr("*", f"explode(slice(owners, place + 2, size(owners))) AS {key}_b")
    return pairs.groupBy(f"{key}_a", f"{key}_b").agg(
        expr("sum(n_vertices) AS n_shared_vertices"),
        expr("sum(n_edges) AS n_shared_edges"),
    )


def build_edge_boxes(shapes: DataFrame, group_key: str) -> Boxes:
    """Build bounding boxes of each group's distinct edges, oriented north, for `find_candidate_edge_pairs`."""
    edges = (
        normalize_edge_direction(explode_edges(shapes.select(group_key, "geometry")))
        .select(group_key, *EDGE_COLUMNS)
        .distinct()
    )
    edge_bounds = edges.filter("x1 != x2 OR y1 != y2").selectExpr(
        "*",
        "least(x1, x2) AS min_lon",
        "greatest(x1, x2) AS max_lon",
        "y1 AS min_lat",
        "y2 AS max_lat",
    )
    return Boxes.of(edge_bounds, _EDGE_CELL_DEGREES)


def find_candidate_edge_pairs(edges: Boxes, group_key: str) -> DataFrame:
    """Return the unique pairs of edges within a group whose bounding boxes intersect, as structs `a` and `b`."""
    return bbox_join(edges, edges, [group_key]).filter("a < b")


def self_crossing(shapes: DataFrame, key: str) -> DataFrame:
    """Return the keys of self-intersecting shapes. Edges that only touch do not count."""
    return (
        find_candidate_edge_pairs(build_edge_boxes(shapes, key), key)
        .filter(edges_cross("a", "b"))
        .select(key)
        .distinct()
    )


def count_overlapping_shapes(
    shapes: DataFrame, key: str, index: PolygonIndex
) -> DataFrame:
    """Count the other shapes with a vertex strictly inside each indexed shape as `n_intruders`, omitting zeros."""
    vertices = explode_edges(shapes.select(key, "geometry")).selectExpr(
        f"{key} AS intruder", "x1", "y1"
    )
    interior_vertices = index.covered(vertices, "x1", "y1", border=False)
    return interior_vertices.groupBy(key).agg(
        expr("count(DISTINCT intruder) AS n_intruders")
    )


def _project_edges(edges: DataFrame) -> DataFrame:
    return to_utm(to_utm(edges, "x1", "y1", ("x1", "y1")), "x2", "y2", ("x2", "y2"))


def compute_area_and_perimeter(shapes: DataFrame, key: str) -> DataFrame:
    """Compute `area_km2` (excluding holes) and `perimeter_km` for shapes whose vertices can all be projected."""
    edges = _project_edges(explode_edges(shapes.select(key, "geometry")))
    rings = edges.groupBy(key, "polygon_no", "ring_no").agg(
        expr("abs(sum((y2 - y1) * (x1 + x2))) / 2 AS area"),
        expr("sum(hypot(x2 - x1, y2 - y1)) AS perimeter"),
        expr("count(x1) = count(*) AS projected"),
    )
    sizes = rings.groupBy(key).agg(
        expr("sum(IF(ring_no = 0, area, -area)) / 1e6 AS area_km2"),
        expr("sum(perimeter) / 1000 AS perimeter_km"),
        expr("every(projected) AS projected"),
    )
    return sizes.filter("projected").drop("projected")


class BorderIndex:
    """A spatial index over a layer's projected edges for nearest-border lookups.

    Edges are indexed by sample points at their endpoints and at short intervals between. If the nearest point is
    not a sample, it is the foot of a perpendicular within half an interval of one, which bounds the search radius.
    """

    def __init__(self, shapes: DataFrame):
        self._attributes = shapes.drop("geometry").columns
        edges = explode_edges(shapes).filter(
            f"{is_projectable('x1', 'y1')} AND {is_projectable('x2', 'y2')}"
        )
        edges = _project_edges(
            top_n_per_key(
                normalize_edge_direction(edges), EDGE_COLUMNS, self._attributes
            )
        )
        edges_with_steps = edges.selectExpr(
            "*", f"floor(hypot(x2 - x1, y2 - y1) / {_SAMPLE_SPACING_M}D) + 1 AS n_steps"
        )
        sample_points = edges_with_steps.selectExpr(
            "*", "explode(sequence(0, n_steps)) AS step"
        ).selectExpr(
            *self._attributes,
            *EDGE_COLUMNS,
            "x1 + (x2 - x1) * step / n_steps AS easting_m",
            "y1 + (y2 - y1) * step / n_steps AS northing_m",
        )
        slack = math.sqrt(
            (_SAMPLE_SPACING_M / 2) ** 2 + 2 * _TIE_TOLERANCE_M * _MAX_DISTANCE_M
        )
        self._markers = SiteIndex(
            sample_points, [*self._attributes, *EDGE_COLUMNS], slack=slack
        )

    def with_nearest(self, points: DataFrame) -> DataFrame:
        """Add `border_km`, the distance to the nearest edge, and that shape's attributes to projected points.

        Distances within one millimetre are ties, broken by the lowest attribute values.
        """
        distance_m = edge_distance("e", *UTM_COLUMNS)
        shape_attributes = (
            f"struct({', '.join(f'e.{name}' for name in self._attributes)})"
        )
        candidates = f"transform(neighbours, e -> struct({distance_m} AS metres, {shape_attributes} AS owner)) AS gaps"
        nearest_shape = f"array_min(filter(gaps, gap -> gap.metres <= least_m + {_TIE_TOLERANCE_M}D).owner) AS owner"
        return (
            self._markers.with_neighbours(points)
            .selectExpr(
                "*", candidates, "array_min(gaps.metres) AS least_m", nearest_shape
            )
            .selectExpr(*points.columns, "owner.*", "least_m / 1000 AS border_km")
        )
