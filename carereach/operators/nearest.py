"""Exact nearest-neighbour join between points and sites, with no maximum search radius required.

Sites within the broadcast limit are broadcast, so the points are not shuffled. Larger site tables are
partitioned into spatial blocks. Each point is then replicated to the few blocks that may contain a site
closer than its nearest sampled sites, and the per-block results are merged.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, monotonically_increasing_id
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from carereach.functions.arrays import columns_to_matrix, pack_lists, index_within_run
from carereach.functions.projection import UTM_COLUMNS
from carereach.operators.blocks import (
    BLOCK_COLUMN,
    BLOCK_LIST_TYPE,
    partition_points,
    cogroup_by_block,
)
from carereach.operators.dedupe import top_n_per_key
from carereach.operators.site_search import SiteGroups
from carereach.runtime import get_broadcast_row_limit, checkpoint, checkpoint_with_stats

_GROUP_SIZE = 16
_POINTS_PER_BATCH = 10_000
# Spacing between layers on an extra axis, far larger than any distance on Earth.
_LAYER_OFFSET = 2.0**32


class _SearchParams(NamedTuple):
    k: int
    slack: float
    limit: float


def _build_site_groups(
    sites: pa.Table, axes: list[str], columns: list[str], params: _SearchParams
) -> tuple:
    """Build the site groups for one task, as plain tuples that any executor can unpickle."""
    sites = sites.sort_by([(name, "ascending") for name in columns[:1] or axes])
    positions = columns_to_matrix(sites.select(axes).columns)
    keep_idx = np.arange(len(sites))
    if not params.slack:
        position_order = np.lexsort(positions)
        keep_idx = np.sort(
            position_order[index_within_run(*positions[:, position_order]) < params.k]
        )
    groups = (
        SiteGroups.of(positions.take(keep_idx, axis=1), max(_GROUP_SIZE, 4 * params.k))
        if len(keep_idx)
        else ()
    )
    return tuple(groups), {
        name: sites[name].combine_chunks().take(keep_idx) for name in columns
    }


def _find_nearest_sites(
    site_data: tuple, axes: Sequence[pa.Array], params: _SearchParams
) -> pa.Array:
    """Return a list of the nearest sites for each point."""
    groups, attributes = site_data
    points = columns_to_matrix(axes)
    valid_idx = np.flatnonzero(np.isfinite(points).all(axis=0))
    point_idx, site_idx, distance = valid_idx[:0], valid_idx[:0], np.empty(0)
    if groups:
        point_idx, site_idx, distance = SiteGroups(*groups).nearest(
            points.take(valid_idx, axis=1), *params
        )
    fields = {"distance": distance} | {
        name: values.take(site_idx) for name, values in attributes.items()
    }
    return pack_lists(valid_idx[point_idx], points.shape[1], fields)


class _BroadcastSites:
    def __init__(
        self,
        sites: DataFrame,
        axes: list[str],
        columns: list[str],
        params: _SearchParams,
    ):
        self._search = params
        self._shared = sites.sparkSession.sparkContext.broadcast(
            _build_site_groups(sites.toArrow(), axes, columns, params)
        )

    def attach(
        self,
        points: DataFrame,
        coord_exprs: list[str],
        output_col: str,
        result_type: ArrayType,
    ) -> DataFrame:
        broadcast_sites = self._shared
        params = self._search

        def nearest_sites(*axes: pa.Array) -> pa.Array:
            return _find_nearest_sites(broadcast_sites.value, axes, params)

        # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
        nearest_udf = arrow_udf(nearest_sites, result_type).asNondeterministic()
        return points.withColumn(output_col, nearest_udf(*map(F.expr, coord_exprs)))


class _BlockedSites:
    def __init__(
        self,
        sites: DataFrame,
        axes: list[str],
        columns: list[str],
        params: _SearchParams,
    ):
        deduped_df = (
            sites
            if params.slack
            else top_n_per_key(sites, axes, columns[:1] or axes, params.k)
        )
        partitioned_df, blocks = partition_points(deduped_df, axes, params.k)
        self._sites = checkpoint(partitioned_df)
        block_ids, *bounds = (
            self._sites.groupBy(BLOCK_COLUMN)
            .agg(*map(F.min, axes), *map(F.max, axes))
            .toArrow()
            .columns
        )
        self._blocks = blocks.widened(
            block_ids.to_numpy(), *np.split(columns_to_matrix(bounds), 2)
        )
        self._axes = axes
        self._columns = columns
        self._search = params

    def attach(
        self,
        points: DataFrame,
        coord_exprs: list[str],
        output_col: str,
        result_type: ArrayType,
    ) -> DataFrame:
        blocks = self._blocks
        axes = self._axes
        columns = self._columns
        params = self._search

        def find_candidate_blocks(*coords: pa.Array) -> pa.Array:
            point_idx, block_ids, _ = blocks.in_reach(
                columns_to_matrix(coords), *params
            )
            return pack_lists(
                point_idx,
                len(coords[0]),
                {BLOCK_COLUMN: block_ids[point_idx.argsort(kind="stable")]},
            )

        def search_block(probes: pa.Table, sites: pa.Table) -> pa.Table:
            site_data = _build_site_groups(
                sites if len(probes) else sites[:0], axes, columns, params
            )
            starts = range(0, max(len(probes), 1), _POINTS_PER_BATCH)
            batches = (
                probes.slice(start, _POINTS_PER_BATCH).select(axes).columns
                for start in starts
            )
            matches = pa.chunked_array(
                [_find_nearest_sites(site_data, batch, params) for batch in batches]
            )
            return pa.table({"_point": probes["_point"], "found": matches})

        points = checkpoint(points.withColumn("_point", monotonically_increasing_id()))
        coords_df = points.selectExpr(
            "_point", *(f"{expr} AS {axis}" for expr, axis in zip(coord_exprs, axes))
        ).dropna()
        probes_df = coords_df.select(
            "*", inline(arrow_udf(find_candidate_blocks, BLOCK_LIST_TYPE)(*axes))
        )
        schema = StructType(
            [StructField("_point", LongType()), StructField("found", result_type)]
        )
        block_matches_df = cogroup_by_block(
            probes_df, self._sites, search_block, schema
        )
        merged_df = block_matches_df.groupBy("_point").agg(
            F.expr("sort_array(flatten(collect_list(found))) AS found")
        )
        top_k_sql = f"slice(found, 1, {params.k})"
        if params.slack:
            top_k_sql = f"filter(found, site -> site.distance <= hypot(element_at({top_k_sql}, -1).distance, {params.slack!r}D))"
        return points.join(
            merged_df.selectExpr("_point", f"{top_k_sql} AS {output_col}"),
            "_point",
            "left",
        ).drop("_point")


class SiteIndex:
    """A spatial index of sites, built once and reusable across nearest-neighbour joins.

    Args:
        sites: rows with finite `coordinates`. They are checkpointed and exposed as `self.sites`.
        columns: the site columns to return. Distance ties are broken by the first column, ascending.
        k: the number of sites to find for each point.
        slack: if positive, also return every site within hypot(distance of the k-th, slack).
        limit: the maximum search distance.
        coordinates: two or more coordinate columns, with the same names in sites and points.
        layer: a column of integers below 2**53; a point only matches sites in the same layer.
    """

    def __init__(
        self,
        sites: DataFrame,
        columns: Sequence[str] = (),
        k: int = 1,
        slack: float = 0.0,
        limit: float = math.inf,
        coordinates: Sequence[str] = UTM_COLUMNS,
        layer: str | None = None,
    ):
        self._position = list(coordinates)
        if layer:
            self._position.append(f"{layer} * {_LAYER_OFFSET!r}D")
            limit = min(limit, _LAYER_OFFSET / 2)
        self.sites, n_sites, _ = checkpoint_with_stats(sites)
        axes = [f"_axis_{i}" for i in range(len(self._position))]
        selected_df = self.sites.selectExpr(
            *columns, *(f"{expr} AS {axis}" for expr, axis in zip(self._position, axes))
        )
        fields = [
            StructField(name, selected_df.schema[name].dataType) for name in columns
        ]
        self._result = ArrayType(
            StructType([StructField("distance", DoubleType()), *fields])
        )
        strategy_cls = (
            _BroadcastSites
            if n_sites <= get_broadcast_row_limit(sites.sparkSession)
            else _BlockedSites
        )
        self._strategy = strategy_cls(
            selected_df, axes, list(columns), _SearchParams(k, slack, limit)
        )

    def with_neighbours(
        self, points: DataFrame, output_col: str = "neighbours"
    ) -> DataFrame:
        """Add an array of matching sites, nearest first, each a struct of `distance` and the site columns.

        The array is empty or null if a point has no coordinates or no site in range.
        """
        return self._strategy.attach(points, self._position, output_col, self._result)

    def with_nearest(self, points: DataFrame, output_col: str = "nearest") -> DataFrame:
        """Add the nearest site as a struct of `distance` and the site columns; null if there is none."""
        return self.with_neighbours(points, output_col).withColumn(
            output_col, F.expr(f"get({output_col}, 0)")
        )
