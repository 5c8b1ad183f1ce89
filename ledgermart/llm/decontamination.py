"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    col,
    concat,
    lit,
    size,
    sort_array,
    try_element_at,
    when,
)

from ledgermart.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_true_runs,
)
from ledgermart.llm.batches import (
    to_list_array,
    map_text_batches,
    prepare_workers,
    to_struct_array,
)
from ledgermart.llm.expressions import unique_column_name, replace_spans, expand_struct
from ledgermart.llm.fm_index import FmIndex
from ledgermart.llm.words import ASCII_NON_ALPHANUMERIC, Words
from ledgermart.sources.scratch import discard, materialize

_HITS_SCHEMA = """struct<
    n_words: long,
    item_ids: array<string>,
    spans: array<struct<first_word: int, end_word: int, start: int, end: int>>
>"""
_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = range(3)
# The search is vectorized across runs, so long items are split into multiple runs.
_WINDOWS_PER_RUN = 32


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    text: str = "text",
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate every match of ``window`` consecutive words from a benchmark item (``item_id``, ``text``).

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` forms a single window; an item with no words matches nothing. Every row of ``documents_df``,
    including duplicates, is returned with these columns, which overwrite existing columns of the same name:

    - ``n_words`` and ``n_hit``: the total and matched word counts. Both are 0 for null text.
    - ``item_ids``: the distinct IDs of matched items, as sorted strings. Items with a null ID match but are not listed.
    - ``spans``: the merged matches, as word offsets (``first_word``, ``end_word``) and code point offsets
      (``start``, ``end``), with exclusive ends.

    Documents are never shuffled: each task builds an FM-index per ``shard_bytes`` of text and searches it for
    the windows, skipping those ruled out by an earlier search. The benchmark is broadcast in blocks
    of about ``block_bytes``, with one pass per block.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = documents_df.sparkSession
    prepare_workers(spark)
    hits_col = unique_column_name(documents_df, "hits")
    block_hits_col = unique_column_name(documents_df, "more")

    def search_block(items: pa.Table) -> Column:
        broadcast_windows = spark.sparkContext.broadcast(_Windows.of(items, window))
        return map_text_batches(
            lambda texts: _search_shard(texts, broadcast_windows.value),
            _HITS_SCHEMA,
            col(text),
            size=shard_bytes,
        )

    blocks = _iter_benchmark_blocks(benchmark_df, block_bytes)
    result_df = documents_df.withColumn(hits_col, search_block(next(blocks)))
    materialized_dfs = []
    for items in blocks:
        previous_dfs = materialized_dfs
        materialized_dfs = [materialize(result_df)]
        discard(*previous_dfs)
        result_df = materialized_dfs[0].withColumn(block_hits_col, search_block(items))
        result_df = result_df.withColumn(
            hits_col, _merge_hits(col(hits_col), col(block_hits_col))
        ).drop(block_hits_col)
    n_hit = aggregate(
        col(hits_col)["spans"],
        lit(0),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return expand_struct(
        result_df, col(hits_col).withField("n_hit", n_hit.cast("long"))
    ).drop(hits_col)


def remove_contamination(annotated_df: DataFrame, text: str = "text") -> DataFrame:
    """Remove the ``spans`` found by ``find_contamination`` from each text. Texts without spans are unchanged."""
    return annotated_df.withColumn(
        text, replace_spans(col(text), col("spans"), lambda _: lit(""))
    )


@dataclass(frozen=True)
class _Windows:
    """Runs of sliding windows over ``words``, with a stride of one word.

    Run ``n`` has ``counts[n]`` windows of ``lengths[n]`` words from the item ``item_ids[items[n]]``. Its first
    window ends at ``ends[n]`` (exclusive).
    """

    words: pa.DictionaryArray
    ends: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Windows:
        words = Words.split(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window)
        run_counts = np.where(
            word_counts > 0, (word_counts - lengths) // _WINDOWS_PER_RUN + 1, 0
        )
        ends = (words.offsets[:-1] + lengths).repeat(run_counts) + concat_ranges(
            0, run_counts
        ) * _WINDOWS_PER_RUN
        window_counts = np.minimum(
            words.offsets[1:].repeat(run_counts) - ends + 1, _WINDOWS_PER_RUN
        )
        item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_indices = pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()
        encoded = pa.array(words.hashes()).dictionary_encode()
        return cls(
            encoded,
            ends,
            window_counts,
            lengths.repeat(run_counts),
            item_indices.repeat(run_counts),
            item_ids,
        )

    def possible_in(
        self, index: FmIndex, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the run IDs and end offsets of candidate windows, starting at each run's first match in ``index``.

        A backward search usually fails within a few words. Later windows containing those words cannot match
        either, so the search skips to the first window without them.
        """
        ends = self.ends.copy()
        limits = self.ends + self.counts
        active_runs = np.arange(len(ends))
        while len(active_runs):
            lengths = self.lengths[active_runs]
            skip_counts = (
                lengths - index.search(symbols, ends[active_runs], lengths).matched
            )
            ends[active_runs] += skip_counts
            active_runs = active_runs[
                (skip_counts > 0) & (ends[active_runs] < limits[active_runs])
            ]
        candidate_counts = np.maximum(limits - ends, 0)
        return lengths_to_run_ids(candidate_counts), concat_ranges(
            ends, candidate_counts
        )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items_df.selectExpr(
        "sum(octet_length(concat_ws('', item_id, text)))"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(num_blocks):
        yield items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()


def _search_shard(texts: pa.Array, windows: _Windows) -> pa.StructArray:
    words = Words.split(texts, ASCII_NON_ALPHANUMERIC)
    encoded = pa.array(words.hashes()).dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT
    )
    index = FmIndex(np.append(symbols, np.int32(_END_OF_SHARD)))

    symbol_lookup = pc.add(
        pc.index_in(windows.words.dictionary, encoded.dictionary), _FIRST_WORD
    ).fill_null(-1)
    query_symbols = symbol_lookup.take(windows.words.indices).to_numpy()
    run_ids, ends = windows.possible_in(index, query_symbols)
    lengths = windows.lengths[run_ids]
    rows, counts, _ = index.search(query_symbols, ends, lengths)
    matched_windows = np.flatnonzero(counts)
    # Identical windows share the same index rows, so deduplicate them to locate each phrase once.
    _, first_indices, window_phrases = np.unique(
        rows[matched_windows] << 32 | lengths[matched_windows],
        return_index=True,
        return_inverse=True,
    )
    unique_windows = matched_windows[first_indices]
    positions = index.locate(
        concat_ranges(rows[unique_windows], counts[unique_windows])
    )
    match_phrases = lengths_to_run_ids(counts[unique_windows])

    text_starts = words.offsets + np.arange(len(words.offsets))
    match_texts = np.searchsorted(text_starts, positions, side="right") - 1
    text_indices, item_indices = _match_texts_to_items(
        match_texts,
        match_phrases,
        window_phrases,
        windows.items[run_ids[matched_windows]],
    )
    return to_struct_array(
        n_words=np.diff(words.offsets),
        item_ids=to_list_array(
            np.bincount(text_indices, minlength=len(texts)),
            windows.item_ids.take(item_indices),
        ),
        spans=_merge_spans(
            words, text_starts, positions, lengths[unique_windows][match_phrases]
        ),
    )


def _match_texts_to_items(
    match_texts: np.ndarray,
    match_phrases: np.ndarray,
    window_phrases: np.ndarray,
    window_items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join matches (text, phrase) with windows (phrase, item) into sorted, distinct (text, item) index pairs."""

    def deduplicate_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(distinct(left << 32 | right), 1 << 32)

    text_indices, text_phrases = deduplicate_pairs(match_texts, match_phrases)
    item_phrases, item_indices = deduplicate_pairs(
        window_phrases[window_items >= 0], window_items[window_items >= 0]
    )
    starts = np.searchsorted(item_phrases, text_phrases)
    counts = np.searchsorted(item_phrases, text_phrases, side="right") - starts
    return deduplicate_pairs(
        text_indices.repeat(counts), item_indices[concat_ranges(starts, counts)]
    )


def _merge_spans(
    words: Words, text_starts: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    num_symbols = text_starts[-1]
    coverage_deltas = np.bincount(positions, minlength=num_symbols) - np.bincount(
        positions + lengths, minlength=num_symbols
    )
    starts, ends = np.array(find_true_runs(lengths_to_offsets(coverage_deltas) > 0)) - 1
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    # Subtract one separator per preceding text to convert symbol positions to word indices.
    start, end = words.code_points(
        text_indices,
        np.array(
            [words.starts[starts - text_indices], words.ends[ends - text_indices - 1]]
        ),
    )
    bounds = dict(
        first_word=starts - text_starts[text_indices],
        end_word=ends - text_starts[text_indices],
        start=start,
        end=end,
    )
    spans = to_struct_array(
        **{name: values.astype(np.int32) for name, values in bounds.items()}
    )
    return to_list_array(
        np.bincount(text_indices, minlength=len(text_starts) - 1), spans
    )


def _merge_hits(hits: Column, block_hits: Column) -> Column:
    """Merge the item IDs and spans matched by two benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        rightmost_span = when(span["end"] > last_span["end"], span).otherwise(last_span)
        extended_span = last_span.withField(
            "end_word", rightmost_span["end_word"]
        ).withField("end", rightmost_span["end"])
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(
            span["first_word"] <= last_span["end_word"], merged_spans
        ).otherwise(array_append(acc, span))

    spans = aggregate(
        sort_array(concat(hits["spans"], block_hits["spans"])),
        F.slice(block_hits["spans"], 1, 0),
        merge_span,
    )
    item_ids = sort_array(array_union(hits["item_ids"], block_hits["item_ids"]))
    return hits.withField("item_ids", item_ids).withField("spans", spans)
