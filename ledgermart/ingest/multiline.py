"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines. However, a line can only preserve, toggle
or set the quote state, and these transitions compose. Each chunk is therefore scanned independently, and one
summary row per chunk determines the initial state of the next. A file never has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermart.functions.csv_text import has_unclosed_quote
from ledgermart.functions.sql import preceding_window, columns, over, cumulative_window
from ledgermart.ingest.records import FILE_KEYS, LINE_KEYS, by_separator
from ledgermart.sources.scratch import discard, materialize

CHUNK_LINES = 100_000

_CHUNK_KEYS = [*FILE_KEYS, "chunk"]
# The last line in a range that ends a record, for each possible initial quote state.
_LAST_RECORD_END_AGGS = {
    "closed_outside": "max(if(coalesce(sets, flips), NULL, line_no))",
    "closed_inside": "max(if(coalesce(sets, NOT flips), NULL, line_no))",
}
_LAST_RECORD_END = "if(inside, closed_inside, closed_outside)"


def join_quoted_lines(lines_df: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Merge each record's lines into a single row, keeping the first line number.

    If a file ends inside quotes, its last record is truncated to its first line and flagged as ``unclosed``.
    """
    prev_end_exprs = (
        f"{agg} {preceding_window(_CHUNK_KEYS, 'line_no')} AS {name}"
        for name, agg in _LAST_RECORD_END_AGGS.items()
    )
    scanned_df = materialize(
        _compose_transitions(
            _compute_quote_transitions(lines_df, chunk_lines), _CHUNK_KEYS, "line_no"
        ).selectExpr("*", *prev_end_exprs)
    )
    # Use the last line number of the previous record as each record's grouping key.
    keyed_df = scanned_df.join(
        _compute_chunk_states(scanned_df), _CHUNK_KEYS
    ).selectExpr(
        *lines_df.columns,
        f"coalesce({_LAST_RECORD_END}, closed_before) AS follows",
        "(line_no <= last) IS NOT TRUE AS unclosed",
    )
    parts_expr = "sort_array(collect_list(if(unclosed, NULL, struct(line_no, line_bytes)))) AS parts"
    grouped_df = keyed_df.groupBy(*FILE_KEYS, "follows", "unclosed").agg(
        *columns(
            "min(line_no) AS line_no",
            "min_by(line_bytes, line_no) AS first_line",
            parts_expr,
        )
    )
    concat_expr = (
        r"binary(array_join(transform(parts, part -> string(part.line_bytes)), '\n'))"
    )
    content_expr = f"if(size(parts) > 1, {concat_expr}, first_line) AS line_bytes"
    records_df = materialize(
        grouped_df.selectExpr(*LINE_KEYS, content_expr, "unclosed")
    )
    discard(scanned_df)
    return records_df


def _compute_quote_transitions(lines_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Add each line's ``chunk`` and quote state transition: a toggle (``flips``) or a fixed state (``sets``)."""

    def ends_inside_quotes(prefix: str) -> str:
        # Latin-1 decodes any byte sequence, and quotes and separators are identical in all supported encodings.
        text_expr = (
            f"concat('{prefix}', decode(coalesce(line_bytes, X''), 'ISO-8859-1'))"
        )
        return by_separator(lambda separator: has_unclosed_quote(text_expr, separator))

    end_states_df = lines_df.selectExpr(
        "*", f"{ends_inside_quotes('')} AS opens", ends_inside_quotes('"') + " AS stays"
    )
    return end_states_df.selectExpr(
        *lines_df.columns,
        f"line_no DIV {chunk_lines} AS chunk",
        "opens AND NOT stays AS flips",
        "if(opens = stays, opens, NULL) AS sets",
    )


def _compute_chunk_states(scanned_df: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state, and the last record boundary before the chunk and in its file."""
    transition_aggs = [
        f"max_by({name}, line_no) AS {name}" for name in ("flips", "sets")
    ]
    chunks_df = scanned_df.groupBy(*_CHUNK_KEYS).agg(
        *columns(
            *transition_aggs,
            *(f"{agg} AS {name}" for name, agg in _LAST_RECORD_END_AGGS.items()),
        )
    )
    inside_expr = (
        f"lag(coalesce(sets, flips), 1, false) {over(FILE_KEYS, 'chunk')} AS inside"
    )
    boundary_exprs = (
        f"max({_LAST_RECORD_END}) {preceding_window(FILE_KEYS, 'chunk')} AS closed_before",
        f"max({_LAST_RECORD_END}) {over(FILE_KEYS)} AS last",
    )
    return (
        _compose_transitions(chunks_df, FILE_KEYS, "chunk")
        .selectExpr("*", inside_expr)
        .selectExpr(*_CHUNK_KEYS, "inside", *boundary_exprs)
    )


def _compose_transitions(
    transitions_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Replace ``flips`` and ``sets`` with the group's cumulative transition through the current row."""
    window = cumulative_window(keys, order_by)
    parity_df = transitions_df.selectExpr(
        "* EXCEPT (flips)", f"count_if(flips) {window} % 2 = 1 AS flips"
    )
    return parity_df.selectExpr(
        "* EXCEPT (sets)", f"last(sets <> flips, true) {window} <> flips AS sets"
    )
