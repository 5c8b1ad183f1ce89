"""Find and remove duplicate versions in the client table and repair its history.

``row_no`` represents a row's physical position and is the final tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermart.functions.sql import over
from ledgermart.operators.dedup import deduplicate, latest_first, rank_duplicates
from ledgermart.operators.temporal import VersionColumns
from ledgermart.schemas import CLIENTS

CLIENT_VERSIONS = VersionColumns(
    "client_rk", "effective_from_date", "effective_to_date"
)
LATEST_END_FIRST = (*latest_first("effective_to_date"), "row_no")


def find_duplicates(clients: DataFrame) -> DataFrame:
    """Return all rows with a duplicate non-null key, ranked by ``dup_num`` with the ``keep_latest`` row first."""
    return rank_duplicates(clients, CLIENTS.key, LATEST_END_FIRST).orderBy(
        *CLIENTS.key, "dup_num"
    )


def keep_first(clients: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the first row in physical order."""
    return deduplicate(clients, CLIENTS.key, ["row_no"])


def keep_latest(clients: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the row with the latest end date. Open-ended versions count as the latest."""
    return deduplicate(clients, CLIENTS.key, LATEST_END_FIRST)


def repair_history(clients: DataFrame) -> DataFrame:
    """Drop null keys, deduplicate with ``keep_latest`` and resolve overlapping versions.

    A version that overlaps the next one is closed the day before that one starts and flagged ``repaired``.
    """
    next_start = (
        f"lead(effective_from_date) {over(['client_rk'], 'effective_from_date')}"
    )
    versions = keep_latest(clients.dropna(subset=list(CLIENTS.key))).selectExpr(
        "*", f"{next_start} AS next_start"
    )
    overlaps_next = (
        "next_start IS NOT NULL AND (effective_to_date < next_start) IS NOT TRUE"
    )
    end_date_expr = f"if({overlaps_next}, date_sub(next_start, 1), effective_to_date) AS effective_to_date"
    return versions.selectExpr(
        *(
            end_date_expr if name == "effective_to_date" else name
            for name in clients.columns
        ),
        f"{overlaps_next} AS repaired",
    )
