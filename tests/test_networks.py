"""Compare graph analyses with single-machine reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from ledgermart import schemas
from ledgermart.operators import pagerank, reachability
from ledgermart.operators.components import connected_components
from ledgermart.plans import ledger_sql, networks
from tests.helpers import assert_same_rows, read_table, collect_rows, run_sql


def components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def compute_reference_arrivals(edges, origins):
    arrivals = dict.fromkeys(origins, date.min)
    changed = True
    while changed:
        changed = False
        for source, target, edge_date in edges:
            if (
                arrivals.get(source, date.max)
                <= edge_date
                < arrivals.get(target, date.max)
            ):
                arrivals[target], changed = edge_date, True
    return [
        (node, node in origins, None if node in origins else arrival)
        for node, arrival in arrivals.items()
    ]


def assert_is_pagerank(scores_df, edges):
    index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    adjacency = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        adjacency[index[source], index[target]] += float(weight)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.identity(len(index)) - 0.85 * transition,
        np.full(len(index), 0.15 / len(index)),
    )
    rows = collect_rows(scores_df)
    assert len(rows) == len(index) and sum(score for _, score in rows) == pytest.approx(
        1
    )
    assert dict(rows) == pytest.approx(
        {node: expected[n] for node, n in index.items()}, rel=1e-3
    )


def test_account_components(spark, sample_dir):
    edges = [
        (row["credit_account_rk"], row["debet_account_rk"])
        for row in read_table(sample_dir, schemas.POSTINGS)
    ]
    assert_same_rows(networks.account_components(spark, sample_dir), components(edges))


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(8).sample(range(-(2**62), 2**62 - 1), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 200)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        components(edges),
    )


def test_client_identity_groups(spark, odd_dir):
    clients_by_match_key = defaultdict(list)
    for row in read_table(odd_dir, schemas.CLIENTS):
        normalized_id = (row["client_id"] or "").strip(" ").encode().upper()
        for match_key in (
            ("self", row["client_rk"]),
            row["account_rk"],
            normalized_id or None,
        ):
            if match_key is not None and row["client_rk"] is not None:
                clients_by_match_key[match_key].append(row["client_rk"])
    edges = [
        (a, b)
        for clients in clients_by_match_key.values()
        for a in clients
        for b in clients
    ]
    assert_same_rows(networks.client_identity_groups(spark, odd_dir), components(edges))


def test_account_flow_rank(spark, odd_dir):
    sql = """SELECT account_rk, other_account_rk, amount_rub FROM legs
        WHERE side = 'debet' AND amount_rub > 0 AND account_rk <> other_account_rk"""
    assert_is_pagerank(
        networks.account_flow_rank(spark, odd_dir),
        run_sql(ledger_sql.build_query(sql), odd_dir)[1],
    )


def test_pagerank_handles_hub_node_closed_cycles_and_chain(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "_MIN_LINKS_PER_TASK", 100)
    edges = [(0, leaf, float(leaf)) for leaf in range(1, 300)] + [
        (n, n + 1, 1.0) for n in range(299, 315)
    ]
    edges += [
        (315, 400, 1e-8),
        (400, 401, 1e9),
        (401, 400, 2.0),
        (500, 501, 1.0),
        (501, 502, 1.0),
        (502, 500, 1.0),
    ]
    assert_is_pagerank(
        pagerank.pagerank(
            spark.createDataFrame(edges, "source int, target int, weight double")
        ),
        edges,
    )


def test_pagerank_caps_small_partitions_at_core_count(spark, settings, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    original_step = pagerank._step
    partition_counts = set()

    def step_spy(scores, links, *args):
        partition_counts.add(links.rdd.getNumPartitions())
        return original_step(scores, links, *args)

    settings("spark.sql.shuffle.partitions", str(3 * num_cores))
    monkeypatch.setattr(pagerank, "_MIN_LINKS_PER_TASK", 1)
    monkeypatch.setattr(pagerank, "_step", step_spy)
    edges = [(0, leaf, float(leaf)) for leaf in range(1, 4 * num_cores)]
    assert_is_pagerank(
        pagerank.pagerank(
            spark.createDataFrame(edges, "source int, target int, weight double")
        ),
        edges,
    )
    assert partition_counts == {num_cores}


def test_blacklist_funds_trace(spark, odd_dir):
    edges = [
        (row["debet_account_rk"], row["credit_account_rk"], row["oper_date"])
        for row in read_table(odd_dir, schemas.POSTINGS)
        if 0 < (row["debet_amount"] or 0) < 1e15
        and Decimal(repr(row["debet_amount"])) >= Decimal("5e-9")
    ]
    origins = {
        row["account_rk"]
        for row in read_table(odd_dir, schemas.CLIENTS)
        if row["black_list_flag"]
    } - {None}
    assert_same_rows(
        networks.blacklist_funds_trace(spark, odd_dir),
        compute_reference_arrivals(edges, origins),
    )


def broken_chain_with_branches(chain, start):
    rng = random.Random(9)
    edges = [
        (a, b, start + timedelta(n // 20))
        for n, (a, b) in enumerate(zip(chain, chain[1:]))
    ]
    edges[125] = (*edges[125][:2], start)
    edges += [
        (
            rng.choice(chain),
            rng.randint(1000, 1040),
            start + timedelta(rng.randint(0, 7)),
        )
        for _ in range(60)
    ]
    return edges + [(a, b, start + timedelta(30)) for a, b, _ in edges[:100:7]]


def chain_in_both_directions(chain, start):
    return [
        edge
        for a, b in zip(chain, chain[1:])
        for edge in ((a, b, start), (b, a, start))
    ]


@pytest.mark.parametrize(
    "shape", [broken_chain_with_branches, chain_in_both_directions]
)
def test_reachability_converges_in_few_iterations_on_long_paths(
    spark, monkeypatch, shape
):
    chain = random.Random(9).sample(range(1000), 140)
    edges = shape(chain, date(2018, 1, 1))
    calls = []
    original_improving = reachability._improving
    monkeypatch.setattr(
        reachability,
        "_improving",
        lambda *dfs: calls.append(1) or original_improving(*dfs),
    )
    arrivals_df = reachability.find_earliest_arrivals(
        spark.createDataFrame(edges, "source int, target int, day date"),
        spark.createDataFrame([(chain[0],)], "node int"),
        plain_passes=1,
    )
    assert_same_rows(arrivals_df, compute_reference_arrivals(edges, {chain[0]}))
    assert len(calls) <= 10


def test_reachability_writes_only_updated_nodes_per_iteration(spark, monkeypatch):
    row_counts = []
    original_materialize = reachability.materialize_measured

    def materialize_spy(df, *aggregates):
        materialized_df, metrics = original_materialize(
            df, *aggregates, "count(*) AS rows"
        )
        row_counts.append(metrics["rows"])
        return materialized_df, metrics

    monkeypatch.setattr(reachability, "materialize_measured", materialize_spy)
    chain_df = spark.range(11).selectExpr(
        "id AS source", "id + 1 AS target", "DATE '2018-01-01' AS day"
    )
    assert (
        reachability.find_earliest_arrivals(
            chain_df, spark.range(1).toDF("node")
        ).count()
        == 12
    )
    assert row_counts == [1] * 11 + [0]
