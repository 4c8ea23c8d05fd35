"""Brute-force reference implementations for testing the geometry and graph operators."""

from collections.abc import Iterable

import numpy as np


def exact_projection(lon: float, lat: float) -> tuple[float, float]:
    """Project to UTM zone 18S by analytic continuation of the meridian arc to the point's complex latitude."""
    flattening = 1 / 298.257223563
    e = np.sqrt(flattening * (2 - flattening))
    phi = np.radians(lat)
    isometric_lat = (
        np.arcsinh(np.tan(phi))
        - e * np.arctanh(e * np.sin(phi))
        + 1j * np.radians(lon + 75)
    )
    for _ in range(30):
        phi = np.arctan(np.sinh(isometric_lat + e * np.arctanh(e * np.sin(phi))))
    nodes, weights = np.polynomial.legendre.leggauss(40)
    arc = (
        6378137
        * (1 - e**2)
        * phi
        / 2
        * (weights @ (1 - (e * np.sin(phi * (nodes + 1) / 2)) ** 2) ** -1.5)
    )
    return 500_000 + 0.9996 * arc.imag, 10_000_000 + 0.9996 * arc.real


def extract_edges(geometry: list) -> np.ndarray:
    """Return the geometry's edges as rows of (x1, y1, x2, y2)."""
    edges = [
        (*a, *b)
        for polygon in geometry
        for ring in polygon
        for a, b in zip(ring, ring[1:])
    ]
    return np.array(edges, dtype=float).reshape(-1, 4)


def classify_points(
    geometry: list, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: points on the boundary, and points inside by northward ray casting (even-odd rule)."""
    x1, y1, x2, y2 = extract_edges(geometry).T[:, :, None]
    x, y = points.T
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    on_edge = (
        (cross_product == 0) & ((x - x1) * (x - x2) <= 0) & ((y - y1) * (y - y2) <= 0)
    )
    crosses_edge = ((x1 > x) != (x2 > x)) & ((cross_product < 0) == (x2 > x1))
    return on_edge.any(axis=0), crosses_edge.sum(axis=0) % 2 == 1


def covered(geometry: list, points: np.ndarray) -> np.ndarray:
    return np.logical_or(*classify_points(geometry, points))


def distance_matrix(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances, with one row per point and one column per site."""
    return np.sqrt(((points[:, None] - sites[None]) ** 2).sum(axis=2))


def distance_to_segment(point: tuple, start: tuple, end: tuple) -> float:
    offset = complex(*point) - complex(*start)
    segment = complex(*end) - complex(*start)
    return abs(
        offset - (min(1, max(0, (offset / segment).real)) * segment if segment else 0)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
