"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from shipseal.operators.joins import lookup
from shipseal.scratch import materialize_with_counts


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following ``edges`` (node, parent; one row per node) to an id with no parent.

    Returns node, root and depth. Root and depth are null for a node that is in a cycle or leads into one.
    Each iteration doubles the distance covered (pointer jumping), so a chain of n edges takes about log2(n) iterations.
    """
    unresolved = edges.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("done"),
    )
    resolved = unresolved.limit(0)
    while True:
        next_hops = unresolved.union(resolved).select(
            col("node").alias("ancestor"), struct("*").alias("next")
        )
        advanced = lookup(unresolved, next_hops, "ancestor").select(
            "node",
            coalesce("next.ancestor", "ancestor").alias("ancestor"),
            (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
            coalesce("next.done", lit(True)).alias("done"),
        )
        state, counts = materialize_with_counts(
            advanced, arrived=col("done"), walking=~col("done")
        )
        resolved = resolved.union(state.filter("done"))
        unresolved = state.filter("not done")
        # The unresolved node nearest a root always resolves, so if none did, all remaining paths end in cycles.
        if not counts["arrived"] or not counts["walking"]:
            roots = resolved.select("node", col("ancestor").alias("root"), "depth")
            return roots.unionByName(
                unresolved.select("node"), allowMissingColumns=True
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (a, b) to the smallest node in its connected component, as (node, root).

    The smallest node itself gets no row. Each iteration links every node to its smallest neighbour and contracts the
    resulting trees, so the graph at least halves every two iterations and no adjacency list is ever collected.
    """
    parent_edges = edges.select(col("a").alias("node"), col("b").alias("parent")).limit(
        0
    )
    while True:
        oriented_edges = edges.filter("a != b").select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges, counts = materialize_with_counts(
            oriented_edges.distinct(), edges=lit(True)
        )
        if not counts["edges"]:
            return find_roots(parent_edges).select("node", "root")
        roots = find_roots(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        parent_edges = parent_edges.union(roots.select("node", "root"))
        for endpoint in ("a", "b"):
            edges = lookup(
                edges, roots.select(col("node").alias(endpoint), "root"), endpoint
            )
            edges = edges.withColumn(endpoint, coalesce("root", endpoint)).drop("root")
