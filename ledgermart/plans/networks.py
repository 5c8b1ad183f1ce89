"""Plans for graph analytics on accounts and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import networks
from ledgermart.marts.ledger import Ledger
from ledgermart.schemas import CLIENTS, POSTINGS
from ledgermart.sources.snapshot import TableSourceLike, open_tables


def account_components(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find the connected components of accounts linked by postings."""
    return networks.account_components(open_tables(spark, data).read(POSTINGS))


def account_flow_rank(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute each account's centrality in the money flow graph."""
    return networks.account_flow_rank(Ledger.at(spark, data).legs(sides=["debet"]))


def blacklist_funds_trace(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find the accounts that funds from blacklisted clients could have reached, with the earliest arrival at each."""
    return networks.blacklist_funds_trace(
        *map(open_tables(spark, data).read, (POSTINGS, CLIENTS))
    )


def client_identity_groups(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find clients registered under multiple keys."""
    return networks.client_identity_groups(open_tables(spark, data).read(CLIENTS))
