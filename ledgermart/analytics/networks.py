"""Graph analytics on accounts and clients."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from ledgermart.functions.money import from_double
from ledgermart.functions.sql import columns
from ledgermart.operators.components import connected_components
from ledgermart.operators.joins import lookup
from ledgermart.operators.pagerank import pagerank
from ledgermart.operators.reachability import find_earliest_arrivals


def account_components(postings: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the posting graph, labelled by the smallest account key."""
    edges = postings.selectExpr("debet_account_rk AS a", "credit_account_rk AS b")
    return connected_components(edges).toDF(
        "account_rk", "component_rk", "component_size"
    )


def account_flow_rank(legs: DataFrame) -> DataFrame:
    """Compute each account's PageRank to within 0.1%, over debit-to-credit edges weighted by rouble amount."""
    edges = legs.filter(
        "side = 'debet' AND amount_rub > 0 AND account_rk <> other_account_rk"
    ).selectExpr(
        "account_rk AS source",
        "other_account_rk AS target",
        "double(amount_rub) AS weight",
    )
    return pagerank(edges).toDF("account_rk", "score")


def blacklist_funds_trace(postings: DataFrame, clients: DataFrame) -> DataFrame:
    """Find the accounts that funds from blacklisted clients could have reached, with the earliest arrival date."""
    transfers = postings.filter(f"{from_double('debet_amount')} > 0").selectExpr(
        "debet_account_rk AS source", "credit_account_rk AS target", "oper_date AS day"
    )
    blacklisted = clients.filter(
        "black_list_flag AND account_rk IS NOT NULL"
    ).selectExpr("account_rk AS node")
    return find_earliest_arrivals(transfers, blacklisted).toDF(
        "account_rk", "is_source", "reached_date"
    )


def client_identity_groups(clients: DataFrame) -> DataFrame:
    """Group clients that share an account or a business ID, directly or transitively.

    Each client is linked only to the smallest client key for each of its identifiers, so a placeholder value
    shared by millions adds one edge per client rather than one per pair.
    """
    normalized_client_id = (
        f"translate(trim(client_id), '{ascii_lowercase}', '{ascii_uppercase}')"
    )
    identifiers = f"array('account ' || string(account_rk), 'number ' || nullif({normalized_client_id}, ''))"
    valid_clients = clients.filter("client_rk IS NOT NULL")
    client_identifiers = valid_clients.selectExpr(
        "client_rk AS a", f"explode({identifiers}) AS mark"
    ).filter("mark IS NOT NULL")
    representatives = (
        client_identifiers.groupBy("mark")
        .agg(*columns("min(a) AS b", "min(a) < max(a) AS shared"))
        .filter("shared")
    )
    edges = lookup(client_identifiers, representatives, ["mark"], "inner").selectExpr(
        "a", "b"
    )
    self_loops = valid_clients.selectExpr("client_rk AS a", "client_rk AS b")
    return connected_components(edges.unionByName(self_loops)).toDF(
        "client_rk", "group_rk", "group_size"
    )
