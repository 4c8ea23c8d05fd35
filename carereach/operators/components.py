"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is contracted into the node with the lowest hash in its closed neighbourhood. This
shrinks any graph, including chains and stars, by a constant factor. Once the remaining edge count fits in a
single task, that task computes the components in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint_with_stats, task_rows


def label_in_memory(links: pa.Table) -> pa.Table:
    """Label each `node` with the smallest node in its `component`. The edges (`a`, `b`) must fit in one task."""
    nodes, edges = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"node": nodes, "component": nodes[parent]})


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with an arbitrary representative of its `component`, given edges between integers `a` and `b`.

    Nodes that have only self-loops are omitted.
    """
    links, n_links, _ = checkpoint_with_stats(links.select("a", "b").filter("a != b"))
    contractions = []
    while n_links > task_rows(links.sparkSession):
        neighbourhoods = links.selectExpr(
            "explode(array(a, b)) AS node", "array(a, b) AS ends"
        )
        neighbourhoods = neighbourhoods.selectExpr("node", "explode(ends) AS other")
        min_hash_neighbour = expr(
            f"min_by(other, xxhash64(other, {len(contractions)})) AS leader"
        )
        leaders, n_nodes, _ = checkpoint_with_stats(
            neighbourhoods.groupBy("node").agg(min_hash_neighbour)
        )
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            joined = lookup_join(
                links,
                leaders.withColumnRenamed("node", endpoint),
                [endpoint],
                size=n_nodes,
            )
            links = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        remaining = links.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        links, n_links, _ = checkpoint_with_stats(remaining.distinct())

    labels = links.groupBy().applyInArrow(
        label_in_memory, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        propagated = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = propagated.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def with_component_aggregates(
    df: DataFrame, node_col: str, links: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add `aggregates` computed over all rows whose `node_col` is in the same connected component.

    `df` is read twice, so pass a checkpointed DataFrame.
    """
    labels = connected_components(links).withColumnRenamed("node", node_col)
    labelled = lookup_join(df, labels, [node_col]).withColumn(
        "component", coalesce("component", node_col)
    )
    return lookup_join(
        labelled, labelled.groupBy("component").agg(*aggregates), ["component"]
    ).drop("component")
