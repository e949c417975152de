"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.operators.groups import measure
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    ``edges`` must be materialized, with each edge pointing from a ``node`` to a smaller ``parent``.
    In each iteration a node keeps only its smallest parent, hooks its other parents onto that one, and
    then jumps to its grandparent, halving path lengths. Every iteration is materialized, so losing an
    executor recomputes at most one. The smallest node of a component has no row in the result.
    """
    node, parent = F.col("node"), F.col("parent")
    while True:
        node_stats = measure(
            edges.groupBy(node).agg(
                F.min(parent).alias("least"),
                F.max(parent).alias("most"),
                F.count("*").alias("load"),
            ),
            n_forked="count_if(least < most)",
        )
        pointers = node_stats.df.select(node, F.col("least").alias("parent"))
        child_counts = pointers.groupBy(parent).agg(F.count("*").alias("load"))
        grandparents = materialize_lookup(
            child_counts.join(pointers.toDF("parent", "grandparent"), "parent")
        )
        if not grandparents.n_rows and not node_stats.facts["n_forked"]:
            return pointers
        next_edges = skew_aware_join(pointers, grandparents, "parent", node)
        next_edges = next_edges.select(
            node, F.coalesce("grandparent", parent).alias("parent")
        )
        if node_stats.facts["n_forked"]:
            multi_parent_nodes = materialize_lookup(
                node_stats.df.filter("least < most")
            )
            hook_edges = skew_aware_join(
                edges, multi_parent_nodes, "node", parent, "inner"
            ).filter("parent != least")
            next_edges = next_edges.union(hook_edges.select(parent, "least").distinct())
        edges = materialize(next_edges)
