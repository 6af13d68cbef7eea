"""Local and distributed union-find. The root of a component is its smallest node."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.storage.lookup import join_lookup
from spendlens.storage.scratch import materialize, scratch_scope


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of ``left[i]`` and ``right[i]``.

    ``roots`` maps each node to its current root and is updated in place.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``node`` linked to another by a ``(node, other)`` edge.

    Edges are directed from the larger endpoint to the smaller. Each iteration redirects a node's
    lowest edge to its grandparent (path compression) and moves its other edges to the parents of
    their endpoints (union). The edge count never grows, and the number of iterations is logarithmic
    in the longest path. Lookups are salted to handle skew from very large components.
    """
    with scratch_scope(links.sparkSession) as keep:
        while True:
            edges = materialize(
                links.filter("node != other")
                .selectExpr(
                    "greatest(node, other) AS child", "least(node, other) AS parent"
                )
                .distinct()
            )
            nodes = materialize(
                edges.selectExpr("explode(array(child, parent)) AS node", "parent")
                .groupBy("node")
                .agg(expr("min(parent) AS lowest"), expr("count(*) AS line_count"))
            )
            if not nodes.filter("lowest < node AND line_count > 1").count():
                return keep(nodes.selectExpr("node", "lowest AS component_id"))
            for endpoint in ("child", "parent"):
                parents = nodes.toDF(endpoint, f"above_{endpoint}", "line_count")
                edges = join_lookup(
                    edges, parents.drop("line_count"), [endpoint], parents
                )
            links = edges.selectExpr(
                "if(parent = above_child, child, above_child) AS node",
                "above_parent AS other",
            )
