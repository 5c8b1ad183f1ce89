"""Column expressions shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

_SUM_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for n in count() if (name := f"_{base_name}_{n}") not in existing_names
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``rows`` as top-level columns, overwriting columns of the same name."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {name: col(temp_col)[name] for name in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def running_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array.

    Appending to an array copies it, so sums are computed in small blocks and then offset by the preceding blocks' total.
    """

    def compute_prefix_sums(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0)),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def compute_block_sums(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SUM_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: F.slice(
                compute_prefix_sums(F.slice(values, start, _SUM_BLOCK_SIZE)),
                2,
                _SUM_BLOCK_SIZE,
            ),
        )

    def apply_offsets(blocks: Column, offsets: Column) -> Column:
        return flatten(
            transform(
                blocks,
                lambda sums, i: transform(sums, lambda total: total + offsets[i]),
            )
        )

    def merge_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda sums: element_at(sums, -1))
        return let(
            compute_prefix_sums(totals), lambda offsets: apply_offsets(blocks, offsets)
        )

    return let(let(numbers, compute_block_sums), merge_blocks)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement_fn(span)``. Null text stays null.

    Spans are structs with a ``start`` and an exclusive ``end`` in code points, sorted by start. They may overlap.
    """

    def decode_slice(utf32_bytes: Column, start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width, so indexing needs no scan. Prepend a byte-order mark so one in the text is preserved.
        return decode(
            concat(
                lit(b"\0\0\xfe\xff"),
                utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def rebuild_text(utf32_bytes: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, gaps between spans occur exactly where an end precedes the next start.
        parts = transform(
            spans,
            lambda span, i: concat(
                decode_slice(utf32_bytes, ends[i], span["start"]), replacement_fn(span)
            ),
        )
        return concat(
            array_join(parts, ""),
            decode_slice(utf32_bytes, element_at(ends, -1), length(text)),
        )

    sorted_ends = array_prepend(
        sort_array(transform(spans, lambda span: span["end"].cast("int"))), 0
    )
    replaced_text = let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            sorted_ends, lambda ends: rebuild_text(utf32_bytes, ends)
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
