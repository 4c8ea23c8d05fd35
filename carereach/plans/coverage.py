"""Coverage and distance-to-facility metrics by settlement, district, region and map tile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, expr, percentile_approx

from carereach.functions.projection import to_utm, web_mercator_tile
from carereach.functions.text import explode_area_levels
from carereach.jobs import job
from carereach.operators.disc_sums import GRID_CELL_COLUMNS, with_disc_sums
from carereach.operators.lookup import lookup_join
from carereach.operators.ranking import (
    quintile_class_sql,
    quintile_label_sql,
    with_global_rank,
)
from carereach.operators.scoring import RATE_BASE
from carereach.plans import inputs
from carereach.plans.distances import load_settlement_distances
from carereach.plans.inputs import REMOTE_THRESHOLD_KM
from carereach.plans.layers import load_located_settlements
from carereach.runtime import checkpoint, checkpoint_with_stats

MAP_ZOOM_LEVELS = (5, 8, 11)
PERCENTILES = (50, 90, 99)
# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


@job
def beyond_threshold(
    spark: SparkSession, data_dir: str, threshold_km: float = REMOTE_THRESHOLD_KM
) -> DataFrame:
    """Count the settlements and people in each district that are more than `threshold_km` from the nearest facility."""
    located = load_located_settlements(spark, data_dir).dropna(
        subset=["ubigeo", "dist_nearest_km"]
    )
    is_remote = f"dist_nearest_km > {threshold_km}"
    return located.groupBy("ubigeo").agg(
        expr("count(*) AS n_settlements"),
        expr(f"count_if({is_remote}) AS n_beyond"),
        expr(f"count_if({is_remote}) / count(*) AS share_beyond"),
        expr(f"sum(IF({is_remote}, people, 0)) AS people_beyond"),
        expr("max(dist_nearest_km) AS max_dist_km"),
    )


@job
def population_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative population share by distance to a facility, in 1 km bins, per region and nationally."""
    populated = load_located_settlements(spark, data_dir).filter(
        "people > 0 AND dist_nearest_km IS NOT NULL"
    )
    area_settlements = populated.select(
        "objectid",
        "people",
        expr("ceil(dist_nearest_km) AS km"),
        explode_area_levels("region"),
    )
    area_settlements = (
        area_settlements.filter("area IS NOT NULL").drop("level").distinct()
    )
    distance_bins = area_settlements.groupBy("area", "km").agg(
        expr("sum(people) AS people")
    )
    running_total = "sum(people) OVER (PARTITION BY area ORDER BY km)"
    return distance_bins.selectExpr(
        "*",
        f"{running_total} AS people_within",
        f"{running_total} / sum(people) OVER (PARTITION BY area) AS share_within",
    )


@job
def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail distances per district, per region and nationally, using mergeable quantile sketches."""
    located = load_located_settlements(spark, data_dir).dropna(
        subset=["ubigeo", "dist_nearest_km"]
    )
    quantiles_expr = percentile_approx(
        "dist_nearest_km",
        [percent / 100 for percent in PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    by_area = located.select(
        "dist_nearest_km", explode_area_levels("district", "region")
    ).groupBy("level", "area")
    area_quantiles = by_area.agg(
        expr("count(*) AS n_rows"), quantiles_expr.alias("estimates")
    )
    exploded = area_quantiles.selectExpr(
        "*", f"inline(arrays_zip(array{PERCENTILES}, estimates)) AS (percent, dist_km)"
    )
    return exploded.select("level", "area", "percent", "n_rows", "dist_km")


@job
def settlement_distance_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank settlements by descending distance, rounded to the nearest metre, and assign exact quintiles."""
    distances = checkpoint_with_stats(
        load_settlement_distances(spark, data_dir)
        .select("objectid", "dist_km")
        .dropna()
    )
    rounded = distances.rows.selectExpr("*", "floor(dist_km * 1000 + 0.5D) AS metres")
    ranked = with_global_rank(rounded, [desc("metres"), asc("objectid")], "remote_rank")
    label_expr = quintile_label_sql(
        quintile_class_sql("remote_rank", f"{distances.size}L")
    )
    return ranked.selectExpr(
        "objectid", "dist_km", "remote_rank", f"{label_expr} AS quintile"
    )


@job
def access_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settlements and their distances into web map tiles so that a map can render the full dataset.

    Settlements are aggregated once at the maximum zoom level, then rolled up to the lower levels.
    """
    max_zoom = max(MAP_ZOOM_LEVELS)
    settlements = load_settlement_distances(spark, data_dir, "longitud", "latitud")
    max_zoom_tiles = settlements.groupBy(*web_mercator_tile(max_zoom)).agg(
        expr("count(*) AS n_settlements"),
        expr("sum(people) AS people"),
        expr("sum(dist_km) AS total_km"),
        expr("max(dist_km) AS max_dist_km"),
    )
    parent_tile_exprs = [
        expr(f"shiftright({name}, {max_zoom} - zoom) AS {name}")
        for name in ("tile_x", "tile_y")
    ]
    by_tile = max_zoom_tiles.selectExpr(
        "*", f"explode(array{MAP_ZOOM_LEVELS}) AS zoom"
    ).groupBy("zoom", *parent_tile_exprs)
    return by_tile.agg(
        expr("sum(n_settlements) AS n_settlements"),
        expr("sum(people) AS people"),
        expr("sum(total_km) / sum(n_settlements) AS mean_dist_km"),
        expr("max(max_dist_km) AS max_dist_km"),
    )


@job
def floating_catchment_access(
    spark: SparkSession, data_dir: str, reach_km: int = REMOTE_THRESHOLD_KM
) -> DataFrame:
    """Compute facilities per 10,000 people for each settlement, sharing each facility among everyone within `reach_km`.

    Uses the two-step floating catchment area (2SFCA) method on a 1 km grid and ignores district boundaries.
    """
    cell_exprs = (
        "floor(easting_m / 1000) AS square_x",
        "floor(northing_m / 1000) AS square_y",
    )
    settlements = checkpoint(
        inputs.usable_settlements(spark, data_dir).selectExpr(
            "objectid", "people", *cell_exprs
        )
    )
    demand = settlements.selectExpr(*GRID_CELL_COLUMNS, "people", "0 AS facilities")
    supply = to_utm(inputs.facilities(spark, data_dir)).selectExpr(
        *cell_exprs, "0L AS people", "1 AS facilities"
    )
    agg_exprs = expr("sum(people) AS people"), expr("sum(facilities) AS facilities")
    cell_totals = with_disc_sums(
        demand.unionByName(supply).groupBy(*GRID_CELL_COLUMNS).agg(*agg_exprs),
        ["people"],
        reach_km,
    )
    supply_ratios = cell_totals.selectExpr(
        *GRID_CELL_COLUMNS,
        "facilities",
        "coalesce(try_divide(facilities, people_in_reach), 0) AS share",
    )
    rates = with_disc_sums(supply_ratios, ["facilities", "share"], reach_km).selectExpr(
        *GRID_CELL_COLUMNS,
        "bigint(facilities_in_reach) AS n_in_reach",
        f"{RATE_BASE} * share_in_reach AS fac_per_10k",
    )
    return lookup_join(settlements, rates, GRID_CELL_COLUMNS).select(
        "objectid", "n_in_reach", "fac_per_10k"
    )
