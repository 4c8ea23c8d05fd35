"""Compute the geometric median of each group of points, weighted by `people`."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, greatest

from carereach.functions.arrays import run_start_mask, unpack_lists
from carereach.functions.projection import UTM_COLUMNS
from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint, checkpoint_with_stats

# A site has converged once its mean distance is provably within these tolerances of the optimum.
_RELATIVE_TOLERANCE = 5e-4
_ABSOLUTE_TOLERANCE_M = 0.5
# Grid resolution for each pass. From 128 upwards, the binning error is below the tolerance.
_CELLS_PER_DISTANCE = (16, 32, 64, 128, *[256] * 8)
_ELLIPSOID_ITERATIONS = 300


def _solve_geometric_medians(cells: pa.Array) -> pa.Array:
    """Return the geometric median of each list of weighted points and a lower bound on the optimal mean distance.

    Uses the ellipsoid method: the subgradient at the ellipse's centre rules out one half and bounds the possible
    improvement in the other. It does not require smoothness, so a median at an input point needs no special case.
    """
    group_ids, weights, *coords = unpack_lists(cells)
    points = np.stack(coords, axis=1)
    group_starts = np.flatnonzero(run_start_mask(group_ids))
    weights = weights / np.add.reduceat(weights, group_starts)[group_ids]
    centre, best_centre = np.zeros((2, len(cells), 2))
    shape_matrix = (
        np.eye(2)
        * (1 + np.maximum.reduceat(np.hypot(*coords), group_starts))[:, None, None]
    )
    upper_bound = np.full(len(cells), np.inf)
    lower_bound = np.zeros(len(cells))
    for _ in range(_ELLIPSOID_ITERATIONS):
        offsets = centre[group_ids] - points
        distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
        mean_distance = np.add.reduceat(weights * distances, group_starts)
        gradient = np.add.reduceat(
            offsets * (weights / np.maximum(distances, 1e-300))[:, None], group_starts
        )
        scaled_gradient = np.einsum("gij,gi->gj", shape_matrix, gradient)
        max_improvement = np.hypot(*scaled_gradient.T)
        best_centre[mean_distance < upper_bound] = centre[mean_distance < upper_bound]
        upper_bound = np.minimum(upper_bound, mean_distance)
        lower_bound = np.maximum(lower_bound, mean_distance - max_improvement)
        unconverged = (
            upper_bound - lower_bound
            > (_RELATIVE_TOLERANCE * lower_bound + _ABSOLUTE_TOLERANCE_M) / 50
        )
        if not unconverged.any():
            break
        direction = scaled_gradient[unconverged] / max_improvement[unconverged, None]
        step = np.einsum("gij,gj->gi", shape_matrix[unconverged], direction)
        centre[unconverged] -= step / 3
        shape_matrix[unconverged] = (
            (
                shape_matrix[unconverged]
                - (1 - 3**-0.5) * step[:, :, None] * direction[:, None, :]
            )
            * 2
            * 3**-0.5
        )
    return pa.StructArray.from_arrays(
        [*best_centre.T, lower_bound], names=["dx", "dy", "floor_m"]
    )


def _refine_sites(points: DataFrame, key: str, resolution: int) -> DataFrame:
    """Run one refinement pass over points joined to their group's current site.

    Returns each site's exact `mean_m`, a tightened lower bound `floor_m`, and the offset `move` to a better site.
    """
    site_cols = (key, "site_x", "site_y", "floor_m")
    offsets = points.selectExpr(
        *site_cols, "people", "easting_m - site_x AS dx", "northing_m - site_y AS dy"
    )
    with_cell_size = offsets.selectExpr(
        "*", f"pow(2, ceil(log2(greatest(abs(dx), abs(dy), 1)))) / {resolution} AS size"
    )
    cells = with_cell_size.groupBy(
        *site_cols, "size", expr("floor(dx / size)"), expr("floor(dy / size)")
    ).agg(
        expr("count(*) AS n_points"),
        expr("sum(people) AS people"),
        expr("sum(people * sqrt(dx * dx + dy * dy)) AS person_m"),
        expr("sum(people * dx) / sum(people) AS dx"),
        expr("sum(people * dy) / sum(people) AS dy"),
    )
    median_udf = arrow_udf(
        _solve_geometric_medians, "dx double, dy double, floor_m double"
    )
    groups = cells.repartition(key).groupBy(*site_cols)
    solved = groups.agg(
        expr("sum(n_points) AS n_points"),
        expr("sum(people) AS people"),
        expr("sum(person_m) / sum(people) AS mean_m"),
        median_udf(expr("sort_array(collect_list(struct(people, dx, dy)))")).alias(
            "move"
        ),
    )
    return solved.withColumn("floor_m", greatest("floor_m", "move.floor_m"))


def compute_median_sites(points: DataFrame, key: str) -> DataFrame:
    """Return, per key, `n_points`, `people`, the site that minimises the weighted mean distance, and that `mean_m`.

    A group's raw points are never collected. Each pass bins them into cells that grow with distance from the
    current site, so the cell count depends on the resolution rather than the group size. Binning can only
    lower the mean distance, so the cells give a lower bound as well as a better site. The same pass evaluates
    the current site exactly, and a group converges when the two values agree, usually on the second pass.
    """
    points = checkpoint(points.select(key, "people", *UTM_COLUMNS))
    centroid = (
        expr(f"sum(people * {axis}) / sum(people) AS site_{name}")
        for axis, name in zip(UTM_COLUMNS, "xy")
    )
    sites, n_unconverged, _ = checkpoint_with_stats(
        points.groupBy(key).agg(*centroid, expr("0D AS floor_m"))
    )
    is_converged = (
        f"mean_m <= floor_m * (1 + {_RELATIVE_TOLERANCE}D) + {_ABSOLUTE_TOLERANCE_M}D"
    )
    converged_dfs = []
    for resolution in _CELLS_PER_DISTANCE:
        refined = _refine_sites(
            lookup_join(points, sites, [key], "inner", size=n_unconverged),
            key,
            resolution,
        )
        checkpointed = checkpoint_with_stats(
            refined, n_open=expr(f"count_if(NOT {is_converged})")
        )
        converged_dfs.append(checkpointed.rows.filter(is_converged))
        if not (n_unconverged := checkpointed.figures["n_open"]):
            medians = reduce(DataFrame.unionByName, converged_dfs)
            return medians.selectExpr(
                key,
                "n_points",
                "people",
                "site_x AS easting_m",
                "site_y AS northing_m",
                "mean_m",
            )
        sites = checkpointed.rows.filter(f"NOT {is_converged}").selectExpr(
            key, "site_x + move.dx AS site_x", "site_y + move.dy AS site_y", "floor_m"
        )
    raise RuntimeError(
        f"The sites of {n_unconverged} groups could not be proven central."
    )
