"""Task-local nearest-neighbour search for a batch of points, using a k-d tree built with NumPy.

Coordinates are arrays with one row per axis. Sites are recursively split at the median into small leaves.
Nodes are numbered like a binary heap: 1 is the root, and node n has children 2n and 2n + 1. A query searches
the point's own leaf first, then crosses only the splitting planes within the resulting search radius.
"""

from typing import NamedTuple

import numpy as np

from carereach.functions.arrays import index_within_run


def _split_keys(coordinates: np.ndarray) -> np.ndarray:
    """Return sort keys per axis. Complex numbers sort by real part first, so the imaginary part breaks ties."""
    return coordinates + 1j * (coordinates[0] + coordinates[1] / np.pi)


def build_tree_aggregates(leaf_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Aggregate leaf values (one column per leaf) up the tree, returning one column per node in heap order."""
    levels = [leaf_values]
    while levels[0].shape[1] > 1:
        levels.insert(0, combine(levels[0][:, ::2], levels[0][:, 1::2]))
    return np.hstack([levels[0], *levels])


class SiteGroups(NamedTuple):
    """A balanced k-d tree of sites with equal-sized leaves and a bounding box per node.

    Attributes:
        members: site indices, one row per leaf.
        positions: site coordinates, indexed by axis, slot within the leaf, and leaf.
        axes, cuts: for each internal node, the split axis and the lowest sort key of its upper child.
        low, high: the minimum and maximum corners of each node's bounding box.
    """

    members: np.ndarray
    positions: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, sites: np.ndarray, leaf_size: int) -> "SiteGroups":
        """Build a tree from at least one site. To query k neighbours, `leaf_size` must be at least 4k."""
        n_sites = sites.shape[1]
        n_leaves = 1 << ((n_sites - 1) // leaf_size).bit_length()
        # Pad with duplicate sites so all leaves are the same size. Searches never return the duplicates.
        pad_indices = np.linspace(
            0, n_sites, -n_sites % n_leaves, endpoint=False
        ).astype(int)
        padded = np.hstack([sites, sites[:, pad_indices]])
        keys = _split_keys(padded)
        members = np.arange(padded.shape[1])[None]
        axes = np.zeros(n_leaves, dtype=int)
        cuts = np.zeros(n_leaves, dtype=complex)
        while (n_nodes := len(members)) < n_leaves:
            mid = members.shape[1] // 2
            split_axis = np.ptp(padded.take(members, axis=1), axis=2).argmax(axis=0)
            members = np.take_along_axis(
                members, keys[split_axis[:, None], members].argpartition(mid), axis=1
            )
            axes[n_nodes : 2 * n_nodes], cuts[n_nodes : 2 * n_nodes] = (
                split_axis,
                keys[split_axis, members[:, mid]],
            )
            members = members.reshape(2 * n_nodes, mid)
        positions = padded.take(members.T, axis=1)
        low = build_tree_aggregates(positions.min(axis=1), np.minimum)
        high = build_tree_aggregates(positions.max(axis=1), np.maximum)
        positions[:, members.T >= n_sites] = np.inf
        return cls(members, positions, axes, cuts, low, high)

    def widened(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "SiteGroups":
        """Return a copy with the bounding boxes of `leaves` expanded to include the given corners."""
        n_leaves = len(self.members)
        lows = self.low[:, n_leaves:].copy()
        highs = self.high[:, n_leaves:].copy()
        lows[:, leaves], highs[:, leaves] = np.minimum(
            lows[:, leaves], low
        ), np.maximum(highs[:, leaves], high)
        return self._replace(
            low=build_tree_aggregates(lows, np.minimum),
            high=build_tree_aggregates(highs, np.maximum),
        )

    def home(
        self, points: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return each point's leaf and, for each level of the descent, the sibling node and distance to the split."""
        keys = _split_keys(points).ravel()
        n_points = points.shape[1]
        point_idx = np.arange(n_points)
        node = np.ones(n_points, dtype=int)
        siblings = []
        for _ in range(len(self.members).bit_length() - 1):
            offset = keys[self.axes[node] * n_points + point_idx] - self.cuts[node]
            node = 2 * node + (
                np.where(offset.real == 0, offset.imag, offset.real) >= 0
            )
            siblings.append((node ^ 1, np.abs(offset.real)))
        return node - len(self.members), siblings

    def overlapping(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (box, leaf) index pairs, sorted by box, for every leaf that a point in the box could map to."""
        box = np.arange(low.shape[1])
        node = np.ones(low.shape[1], dtype=int)
        for _ in range(len(self.members).bit_length() - 1):
            axis = self.axes[node]
            split_value = self.cuts[node].real
            pair, child = np.nonzero(
                np.column_stack(
                    [low[axis, box] <= split_value, high[axis, box] >= split_value]
                )
            )
            box, node = box[pair], 2 * node[pair] + child
        return box, node - len(self.members)

    def in_reach(
        self, points: np.ndarray, k: int, slack: float, max_distance: float
    ) -> tuple[np.ndarray, ...]:
        """Return (point, leaf, search radius) for each leaf that could contain one of the point's neighbours."""
        own_leaf, siblings = self.home(points)
        distances = self._distances(points, own_leaf)
        upper_bound = (
            distances.min(axis=0)
            if k == 1
            else np.sort(distances, axis=0)[k - 1 :].min(axis=0, initial=np.inf)
        )
        radius = np.minimum(_with_slack(upper_bound, slack), max_distance)
        point, node = own_leaf[:0], own_leaf[:0]
        for sibling, split_distance in siblings:
            crossing = np.flatnonzero(split_distance <= radius)
            point = np.concatenate([point, point, crossing])
            node = np.concatenate([2 * node, 2 * node + 1, sibling[crossing]])
            coords = points.take(point, axis=1)
            low_offset = self.low.take(node, axis=1) - coords
            high_offset = coords - self.high.take(node, axis=1)
            # Every box contains at least k sites, so the distance to its farthest corner also bounds the radius.
            np.minimum.at(
                radius,
                point,
                _with_slack(_vector_norm(np.minimum(low_offset, high_offset)), slack),
            )
            in_radius = np.flatnonzero(
                _vector_norm(np.maximum(np.maximum(low_offset, high_offset), 0))
                <= radius[point]
            )
            point, node = point[in_radius], node[in_radius]
        point = np.concatenate([np.arange(len(own_leaf)), point])
        return (
            point,
            np.concatenate([own_leaf, node - len(self.members)]),
            radius[point],
        )

    def nearest(
        self, points: np.ndarray, k: int, slack: float, max_distance: float
    ) -> tuple[np.ndarray, ...]:
        """Return the k nearest sites within `max_distance` as (point, site, distance) arrays.

        A non-zero `slack` also includes all sites within hypot(k-th distance, slack), still capped by `max_distance`.
        Results are sorted by point, distance and site.
        """
        point, leaf, radius = self.in_reach(points, k, slack, max_distance)
        distances = self._distances(points.take(point, axis=1), leaf)
        slot, pair = np.divmod(
            np.flatnonzero(distances <= np.nan_to_num(radius)), len(point)
        )
        point = point[pair]
        site = self.members[leaf[pair], slot]
        distance = distances[slot, pair]
        order = np.lexsort((site, distance, point))
        point = point[order]
        site = site[order]
        distance = distance[order]
        offset_from_kth = (index_within_run(point) - (k - 1)).clip(min=0)
        kth_distance = distance[np.arange(len(point)) - offset_from_kth]
        keep_mask = (
            distance <= _with_slack(kth_distance, slack)
            if slack
            else offset_from_kth == 0
        )
        return point[keep_mask], site[keep_mask], distance[keep_mask]

    def _distances(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the distances from each point to the sites in its paired leaf, one column per point."""
        offsets = self.positions.take(leaves, axis=2)
        offsets -= points[:, None]
        return _vector_norm(offsets)


def _with_slack(distance: np.ndarray, slack: float) -> np.ndarray:
    return np.hypot(distance, slack) if slack else distance


def _vector_norm(offsets: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm along the first axis. Overwrites `offsets` to reduce memory traffic."""
    total, *other_axes = np.square(offsets, out=offsets)
    for squared in other_axes:
        total += squared
    return np.sqrt(total, out=total)
