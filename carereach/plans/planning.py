"""Facility planning jobs: catchments, closure impact, remote settlement clustering and site selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carereach.functions.projection import UTM_COLUMNS
from carereach.jobs import job
from carereach.operators.components import with_component_aggregates
from carereach.operators.greedy_cover import greedy_cover
from carereach.operators.median_site import compute_median_sites
from carereach.operators.proximity import build_proximity_graph
from carereach.plans import inputs
from carereach.plans.distances import load_settlement_distances
from carereach.plans.inputs import REMOTE_THRESHOLD_KM
from carereach.plans.layers import Locator

CANDIDATE_SPACING_M = 5000


def _load_remote_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    remote = load_settlement_distances(spark, data_dir).filter(
        f"dist_km IS NULL OR dist_km > {REMOTE_THRESHOLD_KM}"
    )
    return remote.select("objectid", "people", *UTM_COLUMNS)


@job
def facility_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settlements by nearest facility, including how many people live outside that facility's district."""
    locator = Locator.load(spark, data_dir, "row_no", "ubigeo")
    settlements = inputs.usable_settlements(spark, data_dir).select(
        "objectid", "people", "longitud", "latitud", *UTM_COLUMNS
    )
    with_facility = locator.facility_index.with_nearest(settlements).select(
        "*", "nearest.*"
    )
    by_settlement = locator.district_index.locate(with_facility).groupBy(
        "objectid", "people", "row_no", "distance"
    )
    assignments = by_settlement.agg(expr("any(polygon_ubigeo = ubigeo) AS local"))
    catchments = assignments.groupBy("row_no").agg(
        expr("count(*) AS n_settlements"),
        expr("sum(people) AS people"),
        expr("sum(IF(local, 0, people)) AS outside_people"),
        expr("avg(distance) / 1000 AS mean_dist_km"),
        expr("max(distance) / 1000 AS max_dist_km"),
    )
    facilities = locator.facility_index.sites.select("row_no", "ubigeo")
    return facilities.join(catchments, "row_no", "left").fillna(
        0, ["n_settlements", "people", "outside_people"]
    )


@job
def closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify critical facilities by computing the extra travel distance if each one were closed individually."""
    index = inputs.facility_index(inputs.facilities(spark, data_dir), "row_no", k=2)
    neighbours = index.with_neighbours(
        inputs.usable_settlements(spark, data_dir).select("people", *UTM_COLUMNS)
    )
    reassignments = neighbours.filter("size(neighbours) > 0").selectExpr(
        "people",
        "neighbours[0].row_no AS row_no",
        "neighbours[0].distance / 1000 AS now_km",
        "get(neighbours, 1).distance / 1000 AS then_km",
    )
    return reassignments.groupBy("row_no").agg(
        expr("count(*) AS n_settlements"),
        expr("sum(people * (then_km - now_km)) AS added_person_km"),
        expr("max(then_km - now_km) AS max_added_km"),
        expr(
            f"sum(people * int(now_km <= {REMOTE_THRESHOLD_KM}) * int(then_km > {REMOTE_THRESHOLD_KM})) AS newly_remote_people"
        ),
    )


@job
def remote_settlement_clusters(
    spark: SparkSession, data_dir: str, link_km: float = 5
) -> DataFrame:
    """Cluster remote settlements by single linkage with a `link_km` threshold, ignoring district boundaries."""
    settlements, edges = build_proximity_graph(
        _load_remote_settlements(spark, data_dir), "objectid", link_km * 1000
    )
    agg_exprs = (
        "min(objectid) AS cluster_id",
        "count(*) AS cluster_size",
        "sum(people) AS cluster_people",
    )
    clustered = with_component_aggregates(
        settlements.select("objectid", "people", "node"),
        "node",
        edges,
        *map(expr, agg_exprs),
    )
    return clustered.drop("people", "node")


@job
def new_facility_sites(
    spark: SparkSession, data_dir: str, n_sites: int = 10
) -> DataFrame:
    """Greedily select new facility sites, maximising the additional remote population covered at each step."""
    unserved = _load_remote_settlements(spark, data_dir).filter("people > 0")
    selected_sites = greedy_cover(
        unserved, n_sites, REMOTE_THRESHOLD_KM * 1000, CANDIDATE_SPACING_M
    )
    return selected_sites.withColumnRenamed("n_points", "n_settlements")


@job
def district_median_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's population-weighted geometric median, the site that minimises mean distance to residents."""
    populated = inputs.usable_settlements(spark, data_dir).filter("people > 0")
    covered = inputs.district_index(inputs.districts(spark, data_dir)).covered(
        populated
    )
    district_settlements = covered.selectExpr(
        "polygon_ubigeo AS ubigeo", "objectid", "people", *UTM_COLUMNS
    ).filter("ubigeo IS NOT NULL")
    return compute_median_sites(district_settlements.distinct(), "ubigeo").selectExpr(
        "ubigeo",
        "n_points AS n_settlements",
        "people",
        *UTM_COLUMNS,
        "mean_m / 1000 AS mean_km",
    )
