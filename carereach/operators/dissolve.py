"""Dissolve each group's shapes into their union, including overlapping and self-intersecting shapes.

Edges are split at every intersection. A segment is on the union's boundary if the group covers exactly
one side of it, which is tested with two probe points and a point-in-polygon join. Only the boundary
segments, which make up the result, are collected per group and assembled into rings.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from carereach.functions.geometry import (
    EDGE_COLUMNS,
    along,
    edges_cross,
    normalize_edge_direction,
    side,
)
from carereach.operators.covering import PolygonIndex
from carereach.operators.grid import Boxes
from carereach.operators.topology import build_edge_boxes, find_candidate_edge_pairs
from carereach.runtime import run_concurrently

# In degrees. A vertex within the tolerance of an edge lies on it; probe points are offset well beyond that.
_TOLERANCE_DECIMALS = 11
_TOUCH_TOLERANCE = 10.0**-_TOLERANCE_DECIMALS
_PROBE_OFFSET = 10 * _TOUCH_TOLERANCE

_Vertex = tuple[float, float]
_RINGS_TYPE = pa.list_(
    pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())]))
)
_UNION_TYPE = pa.struct(
    {
        "geometry": pa.list_(_RINGS_TYPE),
        "bridged_gaps": _RINGS_TYPE,
        "stray_holes": _RINGS_TYPE,
    }
)


def _pieces(edges: Boxes, group_col: str) -> DataFrame:
    """Split each edge into segments wherever another edge of its group crosses it or ends on it."""
    start_side = side("b", "a.x1", "a.y1")
    end_side = side("b", "a.x2", "a.y2")
    fraction = f"{start_side} / ({start_side} - {end_side})"
    x, y = (
        f"round(a.{axis}1 + {fraction} * (a.{axis}2 - a.{axis}1), {_TOLERANCE_DECIMALS})"
        for axis in "xy"
    )
    pairs = find_candidate_edge_pairs(edges, group_col).selectExpr(
        group_col,
        f"IF({edges_cross('a', 'b')}, struct({x} AS x, {y} AS y), NULL) AS crossing",
        "stack(2, a, b, b, a) AS (e, other)",
    )
    endpoints = (f"struct(other.x{end} AS x, other.y{end} AS y)" for end in (1, 2))
    candidates = pairs.selectExpr(
        group_col, "e", f"stack(3, crossing, {', '.join(endpoints)}) AS cut"
    )
    position = along("e", "cut.x", "cut.y")
    on_edge = f"abs({side('e', 'cut.x', 'cut.y')}) <= {_TOUCH_TOLERANCE!r}D * (abs(e.x2 - e.x1) + abs(e.y2 - e.y1))"
    split_points = (
        candidates.where(f"{on_edge} AND {position} > 0 AND {position} < 1")
        .groupBy(group_col, *(f"e.{name}" for name in EDGE_COLUMNS))
        .agg(expr(f"sort_array(collect_set(struct({position}, cut))).cut AS cuts"))
    )
    vertices = "concat(array(struct(x1 AS x, y1 AS y)), coalesce(cuts, array()), array(struct(x2 AS x, y2 AS y)))"
    paths = edges.rows.join(
        split_points, [group_col, *EDGE_COLUMNS], "left"
    ).selectExpr(group_col, f"{vertices} AS stops")
    segments = paths.selectExpr(
        "*", "explode(sequence(1, size(stops) - 1)) AS i"
    ).selectExpr(
        group_col,
        "stops[i - 1].x AS x1",
        "stops[i - 1].y AS y1",
        "stops[i].x AS x2",
        "stops[i].y AS y2",
    )
    return normalize_edge_direction(segments)


def _extract_boundary_edges(
    segments: DataFrame, group_col: str, index: PolygonIndex
) -> DataFrame:
    """Return the segments covered on exactly one side, each as an `edge` oriented with the union on its left."""
    offset_scale = f"hand * {_PROBE_OFFSET!r}D / hypot(x2 - x1, y2 - y1)"
    probes = segments.selectExpr(
        f"{group_col} AS piece_group", *EDGE_COLUMNS, "explode(array(1, -1)) AS hand"
    ).selectExpr(
        "*",
        f"(x1 + x2) / 2 - {offset_scale} * (y2 - y1) AS longitud",
        f"(y1 + y2) / 2 + {offset_scale} * (x2 - x1) AS latitud",
    )
    covered_sides = (
        index.covered(probes)
        .where(f"piece_group = {group_col}")
        .groupBy(group_col, *EDGE_COLUMNS)
        .agg(expr("min(hand) + max(hand) AS hands"))
    )
    oriented_edge = "IF(hands > 0, struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2))"
    return covered_sides.where("hands != 0").selectExpr(
        group_col, f"{oriented_edge} AS edge"
    )


def _turn_angle(previous: _Vertex, current: _Vertex, next_vertex: _Vertex) -> float:
    (ax, ay), (bx, by) = (current[0] - previous[0], current[1] - previous[1]), (
        next_vertex[0] - current[0],
        next_vertex[1] - current[1],
    )
    return math.atan2(ax * by - ay * bx, ax * bx + ay * by)


def _trace_rings(
    edges: pa.StructArray, bridged_gaps: list[list[_Vertex]]
) -> Iterator[np.ndarray]:
    """Traverse the edges, taking the leftmost turn at each junction and yielding a ring when a vertex is revisited."""
    adjacency = defaultdict(list)
    for x1, y1, x2, y2 in zip(
        *(field.to_numpy().tolist() for field in edges.flatten())
    ):
        adjacency[x1, y1].append((x2, y2))
    for start in list(adjacency):
        path, path_index = [start], {start: 0}
        while len(path) > 1 or adjacency[start]:
            current, successors = path[-1], adjacency[path[-1]]
            if len(successors) > 1 and len(path) > 1:
                successors.sort(key=lambda vertex: _turn_angle(*path[-2:], vertex))
            if successors:
                next_vertex = successors.pop()
            else:
                # Gaps only come from slivers thinner than the probe offset. Bridge the gap and record it.
                open_vertices = [
                    start,
                    *(vertex for vertex, remaining in adjacency.items() if remaining),
                ]
                next_vertex = min(
                    open_vertices, key=lambda vertex: math.dist(vertex, current)
                )
                bridged_gaps.append([current, next_vertex])
            if next_vertex not in path_index:
                path_index[next_vertex] = len(path)
                path.append(next_vertex)
                continue
            yield np.array([*path[path_index[next_vertex] :], next_vertex])
            while path[-1] != next_vertex:
                del path_index[path.pop()]


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def _contains_ring(shell: np.ndarray, hole: np.ndarray) -> bool:
    x, y = (shell - hole[:2].mean(axis=0)).T
    is_upward = y[1:] > y[:-1]
    is_left = x[:-1] * y[1:] > x[1:] * y[:-1]
    return bool((((y[:-1] > 0) != (y[1:] > 0)) & (is_upward == is_left)).sum() % 2)


def _to_vertex_lists(rings: list[np.ndarray]) -> list[list[_Vertex]]:
    return [list(map(tuple, ring.tolist())) for ring in rings]


def assemble_polygons(edges: pa.StructArray) -> dict[str, list]:
    """Build polygons: counter-clockwise rings are shells, clockwise rings are holes in the smallest enclosing shell."""
    bridged_gaps, orphan_holes = [], []
    rings = sorted(
        ((_signed_area(ring), ring) for ring in _trace_rings(edges, bridged_gaps)),
        key=lambda pair: pair[0],
    )
    polygons = [[ring] for area, ring in rings if area > 0]
    for hole in (ring for area, ring in rings if area < 0):
        next(
            (polygon for polygon in polygons if _contains_ring(polygon[0], hole)),
            orphan_holes,
        ).append(hole)
    geometry = [_to_vertex_lists(polygon) for polygon in reversed(polygons)]
    return {
        "geometry": geometry,
        "bridged_gaps": bridged_gaps,
        "stray_holes": _to_vertex_lists(orphan_holes),
    }


def _assemble_polygons_batch(borders: pa.Array) -> pa.Array:
    return pa.array(
        [assemble_polygons(border.values) for border in borders], _UNION_TYPE
    )


def dissolve(shapes: DataFrame, group_col: str, min_cell_size: float) -> DataFrame:
    """Return the `geometry` and `area_deg2` of each group's union, omitting groups with no area.

    Slivers thinner than the probe offset can leave gaps in a boundary. `bridged_gaps` lists the segments added to
    close them, and `stray_holes` the holes with no enclosing shell; both are empty for a valid result.
    `min_cell_size` is the cell size for the shapes' `PolygonIndex`. `shapes` is read twice.
    """
    edges, index = run_concurrently(
        shapes.sparkSession,
        lambda: build_edge_boxes(shapes, group_col),
        lambda: PolygonIndex(shapes.select(group_col, "geometry"), min_cell_size),
    )
    boundary_edges = _extract_boundary_edges(
        _pieces(edges, group_col), group_col, index
    ).repartition(group_col)
    boundaries = boundary_edges.groupBy(group_col).agg(
        expr("sort_array(collect_list(edge)) AS edges")
    )
    dissolved = boundaries.withColumn(
        "found",
        arrow_udf(_assemble_polygons_batch, from_arrow_type(_UNION_TYPE))("edges"),
    )
    trapezoid = "(ring[i].lat - ring[i - 1].lat) * (ring[i].lon + ring[i - 1].lon - 2 * ring[0].lon) / 2"
    area = f"""
        aggregate(flatten(geometry), 0D, (total, ring) ->
            aggregate(sequence(1, size(ring) - 1), total, (area, i) -> area + {trapezoid}))"""
    return dissolved.select(group_col, "found.*").selectExpr(
        group_col, f"{area} AS area_deg2", *_UNION_TYPE.names
    )
