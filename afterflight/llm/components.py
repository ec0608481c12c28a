"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from afterflight.functions.sql import aggregate_by
from afterflight.plans.joins import join_lookup, estimate_table_bytes
from afterflight.plans.staging import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest id in its component, as ``root``.

    Root nodes are omitted from the result. Each iteration connects a node and its smaller neighbours to the smallest
    of them, then applies one step of pointer jumping. These are the two star operations of Kiveris et al. (2014).
    Only minima are aggregated, so no task has to collect the neighbours of a high-degree node.
    """
    pairs_df = edge_list.toDF("one", "other").filter("one != other")
    edges_df = pairs_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        parents_df = materialize(
            aggregate_by(edges_df, ["node"], {"parent": "min(root)"})
        )
        size_bytes = estimate_table_bytes(parents_df)
        joined_df = join_lookup(
            join_lookup(edges_df, parents_df, ["node"], size_bytes),
            parents_df.toDF("parent", "grandparent"),
            ["parent"],
            size_bytes,
        )
        updated_df = joined_df.selectExpr(
            "IF(root = parent, node, root) AS node",
            "coalesce(grandparent, parent) AS root",
            "root != parent OR grandparent IS NOT NULL AS moved",
        )
        edges_df = materialize(
            aggregate_by(updated_df, ["node", "root"], {"moved": "bool_or(moved)"})
        )
        if not edges_df.filter("moved").count():
            return edges_df.drop("moved")
