"""Connected components by hooking and shortcutting (algorithm A of Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermart.functions.sql import columns
from ledgermart.operators.joins import lookup_with_row_count, lookup
from ledgermart.sources.scratch import discard, materialize, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the output of ``label_components`` with each component's ``size``."""
    labels = label_components(edges)
    return lookup(
        labels,
        materialize(labels.groupBy("component").agg(*columns("count(*) AS size"))),
        ["component"],
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each integer ``node`` of the undirected edges (``a``, ``b``) with the smallest ID in its ``component``.

    In each iteration a node takes its smallest neighbour as parent and then shortcuts to its grandparent, while
    its other edges are rewired to the parents of their endpoints. The edge count never grows, and even a chain
    converges in O(log n) iterations. The loop ends when every component is a star.
    """
    edges = _canonicalize_edges(edges)
    while True:
        parents, metrics = materialize_measured(
            _assign_parents(edges),
            "count(*) AS nodes",
            "count_if(unsettled) AS unsettled",
        )
        if not metrics["unsettled"]:
            discard(edges)
            return parents.selectExpr("node", "parent AS component")
        with_parents = edges
        for endpoint in "ab":
            endpoint_parents = parents.selectExpr(
                f"node AS {endpoint}", f"parent AS above_{endpoint}"
            )
            with_parents = lookup_with_row_count(
                with_parents, endpoint_parents, metrics["nodes"], [endpoint], like=edges
            )
        previous_edges = edges
        edges = _canonicalize_edges(
            with_parents.selectExpr("if(b = above_a, a, above_a) AS a", "above_b AS b")
        )
        discard(previous_edges, parents)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    )


def _assign_parents(edges: DataFrame) -> DataFrame:
    """Assign each node a parent, flagging it ``unsettled`` if it has a smaller neighbour and at least one other."""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", "b AS lesser", "a <> b AS leads_away"
    )
    unsettled_expr = "min(lesser) < node AND count_if(leads_away) > 1 AS unsettled"
    return endpoints.groupBy("node").agg(
        *columns("min(lesser) AS parent", unsettled_expr)
    )
