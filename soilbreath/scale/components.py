"""Connected components of a graph of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize, materialize_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its smallest reachable node, as `component`.

    `edges` must contain each (`node`, `other`) pair in both directions. Each iteration merges every
    component into its smallest neighbour and contracts the graph, so long chains converge quickly.
    """
    edges = edges.select("node", "other")
    labels = edges.selectExpr("node", "node AS component").distinct()
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy("node").agg(F.least("node", F.min("other")).alias("parent"))
        )
        labels = materialize(_replace_with_parent(labels, "component", roots, "node"))
        contracted_edges = _replace_with_parent(
            _replace_with_parent(edges, "node", roots, "other"), "other", roots, "node"
        )
        edges = materialize(contracted_edges.filter("node <> other").distinct())
    return labels


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, halving the tree depth on each iteration."""
    parents = materialize_lookup(parents)
    while True:
        updated_parents = materialize_lookup(
            _replace_with_parent(
                parents.withColumn("former", F.col("parent")), "parent", parents, "node"
            )
        )
        parents = updated_parents.drop("former")
        if updated_parents.filter("parent <> former").isEmpty():
            return parents


def _replace_with_parent(
    df: DataFrame, node_col: str, parents: DataFrame, position_col: str
) -> DataFrame:
    parent_lookup = parents.selectExpr(f"node AS {node_col}", "parent AS _target")
    return (
        join_lookup(df, parent_lookup, [node_col], position_col, "left")
        .withColumn(node_col, F.coalesce("_target", node_col))
        .drop("_target")
    )
