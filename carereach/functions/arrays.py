"""Convert list columns between Arrow and flat NumPy arrays for vectorized batch processing."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def columns_to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric columns as the rows of a matrix. Nulls become NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy())


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of row indices, followed by one array per field."""
    return list_parent_indices(lists), *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def unpack_edges(geometries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's row index and a matrix with rows x1, y1, x2, y2, oriented so that y1 <= y2."""
    polygons = geometries.flatten()
    ring_indices, *coords = unpack_lists(polygons.flatten())
    vertices = np.stack(coords)
    starts = np.flatnonzero(ring_indices[:-1] == ring_indices[1:])
    is_southward = vertices[1, starts] > vertices[1, starts + 1]
    edges = np.vstack(
        [
            vertices.take(starts + is_southward, axis=1),
            vertices.take(starts + ~is_southward, axis=1),
        ]
    )
    return (
        list_parent_indices(geometries)[list_parent_indices(polygons)][
            ring_indices[starts]
        ],
        edges,
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split rows into consecutive slices with a total size of about `budget` each, to limit memory usage."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(sizes.cumsum() // budget)), len(sizes)]
        )
    ]


def pack_lists(
    row_indices: np.ndarray, n_rows: int, fields: dict[str, np.ndarray | pa.Array]
) -> pa.Array:
    """Build `n_rows` lists of structs from flat field arrays, which must be sorted by row index."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(row_indices, minlength=n_rows))]
    )
    elements = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal keys."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def index_within_run(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal keys."""
    positions = np.arange(len(keys[0]))
    return positions - np.maximum.accumulate(positions * run_start_mask(*keys))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each group i into `counts[i]` elements and return their group indices and zero-based offsets."""
    group_indices = np.arange(len(counts)).repeat(counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (counts.cumsum() - counts)[group_indices],
    )
