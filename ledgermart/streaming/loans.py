"""Incremental updates to the loan holiday mart from independent streams of deals and holidays."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.marts.loans import build_loan_holiday_info
from ledgermart.operators.frames import union_all
from ledgermart.operators.joins import semi_join
from ledgermart.operators.merge import substitute
from ledgermart.schemas import BOOLEAN, DEALS, HOLIDAYS, LOAN_MART, PRODUCTS, Field
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import (
    StreamBatch,
    Warehouse,
    get_candidate_partitions,
)
from ledgermart.streaming.state import StreamState

_HOLIDAY_FIELDS = [
    field for field in HOLIDAYS.fields if field.name not in DEALS.columns
]
_INPUTS_TABLE = replace(
    DEALS,
    name="inputs",
    fields=(*DEALS.fields, *_HOLIDAY_FIELDS, Field("is_deal", BOOLEAN)),
    load=None,
)


def maintain_loan_mart(
    warehouse: Warehouse, deals: DataFrame, holidays: DataFrame
) -> DataStreamWriter:
    """Incrementally update the loan holiday mart, regardless of which side of the join arrives first.

    A late holiday must retract its deal's previously unmatched row, which a stream-stream join cannot do.
    Both inputs are therefore stored as state, and each micro-batch rebuilds only the deal versions it affects.
    """
    state = StreamState(warehouse, LOAN_MART.name)
    state_table = state.table(_INPUTS_TABLE)
    warehouse.prepare(LOAN_MART)

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        incoming_df = materialize(batch_df)
        if not warehouse.has_applied(state_table, batch):
            warehouse.amend(
                state_table,
                incoming_df,
                lambda existing_df: existing_df.unionByName(incoming_df),
                batch,
            )
        affected_df = semi_join(
            warehouse.read(
                state_table, get_candidate_partitions(state_table, incoming_df)
            ),
            incoming_df,
            state_table.key,
        )
        mart_df = build_loan_holiday_info(
            affected_df.filter("is_deal").selectExpr(*DEALS.columns),
            affected_df.filter("NOT is_deal").selectExpr(*HOLIDAYS.columns),
            warehouse.read(PRODUCTS),
        )
        changes_df = incoming_df.withColumnRenamed(
            "effective_from_date", "deal_from_date"
        )
        warehouse.amend(
            LOAN_MART,
            changes_df,
            lambda existing_df: substitute(
                existing_df, changes_df, mart_df, LOAN_MART.key
            ),
        )

    combined_df = union_all(
        [
            deals.selectExpr("*", "true AS is_deal"),
            holidays.selectExpr("*", "false AS is_deal"),
        ]
    )
    return state.writer(combined_df, process_batch)
