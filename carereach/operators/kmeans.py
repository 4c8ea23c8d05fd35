"""Lloyd's k-means from a given initial assignment, so the result is reproducible and never worse than that assignment.

MLlib's KMeans does not accept initial centroids from Python, and its random initialisation depends on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_MAX_ITERATIONS = 300


def _nearest_centroid_sql(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    """Return SQL for a struct of the `squared` distance to the nearest centroid and that centroid's index, `number`."""
    centroid_literals = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distance = " + ".join(
        f"({name} - centre[{axis}]) * ({name} - centre[{axis}])"
        for axis, name in enumerate(features)
    )
    return f"array_min(transform(array({centroid_literals}), (centre, i) -> struct({squared_distance} AS squared, i AS number)))"


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, initial_cluster_sql: str
) -> DataFrame:
    """Add a `cluster` column with k non-empty clusters, or fewer if there are fewer than k distinct points.

    `initial_cluster_sql` assigns the rows to at most k initial clusters. Iteration stops when no assignment
    changes. Each iteration is one aggregation over `df`, so pass a checkpointed DataFrame.
    """
    has_distinct_points = " OR ".join(f"min({name}) < max({name})" for name in features)
    farthest_point = ", ".join(f"max_by({name}, now.squared)" for name in features)
    aggregations = [
        expr(f"array({', '.join(f'avg({name})' for name in features)}) AS centre"),
        expr(
            f"IF({has_distinct_points}, array(max(now.squared), {farthest_point}), NULL) AS outlier"
        ),
        expr("count_if(now.number != earlier.number) AS n_moved"),
    ]
    current_sql = previous_sql = (
        f"struct(0D AS squared, {initial_cluster_sql} AS number)"
    )
    previous_has_all_clusters = False
    for iteration in range(_MAX_ITERATIONS):
        assigned = df.selectExpr(
            *features, f"{current_sql} AS now", f"{previous_sql} AS earlier"
        )
        clusters = sorted(assigned.groupBy("now.number").agg(*aggregations).collect())
        if not clusters or (
            previous_has_all_clusters
            and not any(cluster.n_moved for cluster in clusters)
        ):
            return df.selectExpr("*", f"{previous_sql}.number AS cluster")
        # Reseed empty clusters with the points farthest from their centroids.
        outliers = sorted(
            (cluster.outlier for cluster in clusters if cluster.outlier), reverse=True
        )
        new_centroids = [position for _, *position in outliers[: k - len(clusters)]]
        previous_has_all_clusters = iteration > 0 and not new_centroids
        previous_sql = current_sql
        current_sql = _nearest_centroid_sql(
            features, [cluster.centre for cluster in clusters] + new_centroids
        )
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} passes.")
