"""Greedy maximum coverage: repeatedly select the site with the most unserved people within its service radius.

Selecting a site only lowers the gain of candidates within twice the radius. All selected sites are therefore
among the initial top few thousand candidates, and only that shortlist is updated. Sites more than twice the
radius apart serve disjoint populations, so one Spark job can evaluate several likely selections at once.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from carereach.functions.projection import UTM_COLUMNS
from carereach.runtime import checkpoint

_Site = tuple[int, int]
_SELECTED_SITES_SCHEMA = pa.schema(
    [
        ("pick_no", pa.int32()),
        *((name, pa.int64()) for name in (*UTM_COLUMNS, "n_points", "people")),
    ]
)


class _CandidateGrid(NamedTuple):
    """A grid of candidate sites, one at each cell centre, and their service radius."""

    spacing_m: int
    reach_m: int

    def centre(self, axis: str) -> str:
        return f"{self.spacing_m} * floor({axis} / {self.spacing_m}) + {self.spacing_m // 2}"

    def serves(self, x: str | int, y: str | int) -> str:
        dx = f"(easting_m - ({x}))"
        dy = f"(northing_m - ({y}))"
        return f"({dx} * {dx} + {dy} * {dy} <= {self.reach_m**2})"

    def gains(self, locations: DataFrame, *group_cols: str) -> DataFrame:
        """Sum the points and people in `locations` that each cell centre would serve."""
        margin = self.spacing_m * math.floor(self.reach_m / self.spacing_m + 0.5)
        for name, axis in zip(("site_x", "site_y"), UTM_COLUMNS):
            nearby_centres = f"sequence({self.centre(axis)} - {margin}, {self.centre(axis)} + {margin}, {self.spacing_m})"
            locations = locations.selectExpr(
                "*", f"explode({nearby_centres}) AS {name}"
            )
        served_by_site = locations.filter(self.serves("site_x", "site_y")).groupBy(
            *group_cols, "site_x", "site_y"
        )
        return served_by_site.agg(
            expr("sum(n_points) AS n_points"), expr("sum(people) AS people")
        )

    def independent(self, sites: Iterable[_Site], max_sites: int) -> list[_Site]:
        """Select, in order, up to `max_sites` sites whose service areas do not overlap."""
        selected = []
        for site in sites:
            if len(selected) < max_sites and all(
                math.dist(site, other) > 2 * self.reach_m for other in selected
            ):
                selected.append(site)
        return selected

    def losses(
        self, unserved: DataFrame, sites: list[_Site]
    ) -> dict[_Site, dict[_Site, list[int]]]:
        """For each of the non-overlapping `sites`, return the gain that nearby centres lose if it is selected."""
        cases = " ".join(
            f"WHEN {self.serves(*site)} THEN {site_index}"
            for site_index, site in enumerate(sites)
        )
        served = unserved.selectExpr("*", f"CASE {cases} END AS number").filter(
            "number IS NOT NULL"
        )
        losses = {site: {} for site in sites}
        for site_index, x, y, *loss in self.gains(served, "number").collect():
            losses[sites[site_index]][x, y] = loss
        return losses


def greedy_cover(
    points: DataFrame, n_sites: int, reach_m: int, spacing_m: int
) -> DataFrame:
    """Select up to `n_sites` sites and return each with the number of points and people it newly serves.

    `points` needs projected coordinates and a `people` column. Candidates are the centres of the non-empty
    grid cells of side `spacing_m`. Ties are broken by lowest easting, then lowest northing.
    """
    grid = _CandidateGrid(spacing_m, reach_m)
    unserved = checkpoint(
        points.groupBy(*UTM_COLUMNS).agg(
            expr("count(*) AS n_points"), expr("sum(people) AS people")
        )
    )
    candidates = (
        unserved.selectExpr(*map(grid.centre, UTM_COLUMNS))
        .toDF("site_x", "site_y")
        .distinct()
    )
    ranked = (
        grid.gains(unserved)
        .join(candidates, ["site_x", "site_y"])
        .orderBy(desc("people"), "site_x", "site_y")
    )
    max_affected_per_site = (2 * (2 * reach_m // spacing_m) + 1) ** 2
    shortlist = {
        (x, y): np.array(gain)
        for x, y, *gain in ranked.limit(n_sites * max_affected_per_site).collect()
    }

    selected, losses = [], {}
    while len(selected) < n_sites and shortlist:
        sites_by_gain = sorted(shortlist, key=lambda site: (-shortlist[site][1], site))
        best_site = sites_by_gain[0]
        if best_site not in losses:
            losses = grid.losses(
                unserved, grid.independent(sites_by_gain, n_sites - len(selected))
            )
        selected.append(
            dict(
                zip(
                    _SELECTED_SITES_SCHEMA.names,
                    (len(selected) + 1, *best_site, *shortlist[best_site]),
                )
            )
        )
        unserved = unserved.filter(f"NOT {grid.serves(*best_site)}")
        updated_gains = (
            (site, gain - losses[best_site].get(site, 0))
            for site, gain in shortlist.items()
        )
        shortlist = {site: gain for site, gain in updated_gains if gain.any()}
    return points.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _SELECTED_SITES_SCHEMA)
    )
