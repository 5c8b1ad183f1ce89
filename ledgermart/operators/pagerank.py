"""Weighted PageRank with a guaranteed relative error bound for every node.

A sink (a node without outgoing edges) distributes its score evenly to all nodes. Like teleportation, this adds
the same ``base`` to every node, so the scores are proportional to the solution of
``score = base + damping * contributions`` for any base. Convergence criterion: if one more iteration changes no
score by more than ``e * base``, every score is within relative error ``e`` of the solution.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgermart.functions.sql import columns, comma_join, literal
from ledgermart.operators.joins import lookup
from ledgermart.operators.sizes import get_shuffle_partitions
from ledgermart.session import create_child_session
from ledgermart.sources.scratch import (
    discard,
    materialize,
    materialize_measured,
    reopen,
)

_STEPS_PER_CYCLE = 8
# Later cycles skip extrapolation, since plain iteration is guaranteed to converge.
_EXTRAPOLATED_CYCLES = 6
_MIN_LINKS_PER_TASK = 40_000
_FULL_TASK_LINKS = 500_000
_NODE = ("node", "is_sink", "shards")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` in the edges (``source``, ``target``, positive ``weight``).

    Links are partitioned once, with high-out-degree nodes sharded across tasks, so an iteration shuffles only
    partial sums per node. After each cycle of iterations the scores are materialized and extrapolated.
    """
    weights = edges.groupBy("source", "target").agg(
        *columns("double(sum(weight)) AS weight")
    )
    weights, link_stats = materialize_measured(weights, "count(*) AS links")
    num_partitions = _choose_partition_count(edges.sparkSession, link_stats["links"])
    nodes, node_stats = materialize_measured(
        _build_nodes(
            weights,
            links_per_shard=max(
                _MIN_LINKS_PER_TASK, link_stats["links"] // (2 * num_partitions)
            ),
        ),
        "count(*) AS nodes",
        "count_if(is_sink) AS sinks",
        "max(shards) > 1 AS sharded",
    )
    if not node_stats["nodes"]:
        return nodes.selectExpr("node", "0D AS score")

    # Disable AQE: every iteration has the same plan shape and must preserve the links' partitioning.
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
    }
    session = create_child_session(edges.sparkSession, settings)
    weights = reopen(weights, session)
    nodes = reopen(nodes, session)
    key = ["node", "shard"] if node_stats["sharded"] else ["node"]
    links = _build_links(weights, nodes).repartition(*key).persist()
    scores = nodes.selectExpr(*_NODE, "1D AS score")
    total_score = node_stats["nodes"]
    sink_score = node_stats["sinks"]
    checkpoints = []
    try:
        for cycle in count():
            base = ((1 - damping) * total_score + damping * sink_score) / node_stats[
                "nodes"
            ]
            scores = scores.selectExpr(*_NODE, f"score / {literal(base)} AS score")
            for _ in range(_STEPS_PER_CYCLE):
                scores = _step(scores, links, key, damping)
            checkpoint, score_expr, delta_expr = _extrapolate_scores(
                scores, plain=cycle >= _EXTRAPOLATED_CYCLES
            )
            discard(*checkpoints)
            checkpoints, scores = [checkpoint], checkpoint.selectExpr(
                *_NODE, f"{score_expr} AS score", f"{delta_expr} AS move"
            )
            # Normalising by the total can compound the largest positive and negative errors.
            total_score, sink_score, error = scores.selectExpr(
                "sum(score)",
                "sum(if(is_sink, score, 0))",
                "greatest(max(move), 0) - least(min(move), 0)",
            ).first()
            if error <= tolerance / (1 + tolerance):
                return reopen(checkpoint, edges.sparkSession).selectExpr(
                    "node", f"({score_expr}) / {literal(total_score)} AS score"
                )
    finally:
        links.unpersist()


def _choose_partition_count(spark: SparkSession, links: int) -> int:
    """Use more partitions than cores only once they are full, since every task adds driver overhead per iteration."""
    single_wave_tasks = min(
        spark.sparkContext.defaultParallelism, links // _MIN_LINKS_PER_TASK
    )
    return min(
        get_shuffle_partitions(spark),
        max(1, single_wave_tasks, links // _FULL_TASK_LINKS),
    )


def _build_nodes(weights: DataFrame, links_per_shard: int) -> DataFrame:
    """Return each node with its total outgoing weight (``sent``) and the number of ``shards`` for its links."""
    endpoints = weights.selectExpr(
        "stack(2, source, weight, 1, target, 0D, 0) AS (node, sent, links)"
    )
    shards_expr = f"int(sum(links) DIV {links_per_shard}) + 1 AS shards"
    return endpoints.groupBy("node").agg(
        *columns("sum(sent) AS sent", "sum(links) = 0 AS is_sink", shards_expr)
    )


def _build_links(weights: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge with its ``share`` of the source's score, plus a zero-weight self-loop for every node."""
    edges = lookup(
        weights.withColumnRenamed("source", "node"), nodes, ["node"], "inner"
    ).selectExpr(
        "node",
        "pmod(hash(target), shards) AS shard",
        "target",
        "weight / sent AS share",
        "false AS own",
    )
    return edges.unionByName(
        nodes.selectExpr(
            "node", "0 AS shard", "node AS target", "0D AS share", "true AS own"
        )
    )


def _step(
    scores: DataFrame, links: DataFrame, key: list[str], damping: float
) -> DataFrame:
    """Run one PageRank iteration with base 1, adding a column for the score delta.

    Each node's self-loop passes its other columns through, which saves a join.
    """
    passthrough_cols = [
        name for name in scores.columns if name not in ("node", "score")
    ]
    if "shard" in key:
        scores = scores.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    score_expr = f"1 + {literal(damping)} * sum(score * share)"
    return (
        links.join(scores.hint("shuffle_hash"), key)
        .groupBy(*columns("target AS node"))
        .agg(
            *columns(
                *(f"max(if(own, {name}, NULL)) AS {name}" for name in passthrough_cols),
                f"{score_expr} - max(if(own, score, NULL)) AS move_{len(passthrough_cols)}",
                f"{score_expr} AS score",
            )
        )
    )


def _extrapolate_scores(scores: DataFrame, plain: bool) -> tuple[DataFrame, str, str]:
    """Materialize the cycle and return it with SQL expressions for the extrapolated score and its delta.

    Reduced-rank extrapolation (Eddy, 1979) picks the combination of the cycle's iterates with the smallest
    delta, which roughly halves the number of iterations.
    """
    delta_cols = [name for name in scores.columns if name.startswith("move_")]
    gram_matrix = comma_join(
        f"array({comma_join(f'sum({min(a, b)} * {max(a, b)})' for b in delta_cols)})"
        for a in delta_cols
    )
    checkpoint = materialize(scores)
    # Collecting these sums as observed metrics during the write would make each task send back their expressions too.
    gram_matrix = np.array(checkpoint.selectExpr(f"array({gram_matrix})").first()[0])
    weights = np.identity(len(delta_cols))[-1]
    if not plain and gram_matrix[-1, -1] > 0:
        weights = np.linalg.solve(
            gram_matrix + 1e-12 * np.diag(gram_matrix.diagonal()),
            np.ones(len(delta_cols)),
        )
        weights /= weights.sum()

    def combine_deltas(factors: np.ndarray) -> str:
        return " + ".join(
            f"{literal(factor)} * {delta_col}"
            for factor, delta_col in zip(factors.tolist(), delta_cols)
        )

    correction_weights = weights.cumsum() - weights
    return (
        checkpoint,
        f"score - ({combine_deltas(correction_weights)})",
        combine_deltas(weights),
    )
