"""Tests comparing the FM-index and decontamination with brute-force reference implementations."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermart.llm import plans
from ledgermart.llm.decontamination import find_contamination, remove_contamination
from ledgermart.llm.fm_index import FmIndex, build_suffix_array
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    read_sample_rows,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(1, 5), max_size=200)


def compute_reference_hits(text, items, window=10):
    """Return the word count, matched word count, matching item IDs and matched code point spans for ``text``."""

    def tokenize(raw_text):
        return tuple(
            word.encode().lower() for word in WORD_PATTERN.findall(raw_text or "")
        )

    words = tokenize(text)
    matches = list(WORD_PATTERN.finditer(text or ""))
    hit_positions = set()
    item_ids = set()
    positions_by_word = defaultdict(list)
    for pos, word in enumerate(words):
        positions_by_word[word].append(pos)
    for item_id, item in items:
        item = tokenize(item)
        for ngram in filter(
            None, (item[n : n + window] for n in range(max(len(item) - window, 0) + 1))
        ):
            for pos in (
                pos
                for pos in positions_by_word[ngram[0]]
                if words[pos : pos + len(ngram)] == ngram
            ):
                hit_positions.update(range(pos, pos + len(ngram)))
                item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None})), spans


def collect_hits(hits_df):
    return [
        (r.n_words, r.n_hit, r.item_ids, [(span.start, span.end) for span in r.spans])
        for r in collect_sorted_by_id(hits_df)
    ]


@given(SYMBOLS)
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


@given(SYMBOLS, st.lists(st.integers(1, 6), min_size=1, max_size=4), st.integers(1, 20))
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_rate):
    index = FmIndex(np.array([*symbols, 0]), sample_rate)
    query = np.array([symbol if symbol in symbols else -1 for symbol in pattern])
    length = np.array([len(pattern)])
    [row], [count], [match_length] = index.search(query, length, length)
    expected = [
        pos
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected
    assert match_length == sum(
        bytes(pattern[pos:]) in bytes(symbols) for pos in range(len(pattern))
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}], ids=["whole", "in_blocks"]
)
def test_overlapping_hits_in_random_texts_match_reference(spark, sizes):
    rng = random.Random(1)

    def generate_text(n_words):
        vocabulary = ["a", "A", "é", "É", "😀b", "7"]
        separators = [" ", ", ", "_", "\n"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(n_words)
        )

    items = [
        *((n % 12, generate_text(rng.randint(2, 7))) for n in range(15)),
        (None, "7 7"),
        (20, None),
        (21, " - "),
    ]
    texts = [*(generate_text(rng.randint(0, 40)) for _ in range(150)), None, "", "..."]
    hits_df = find_contamination(
        create_documents_df(spark, texts),
        spark.createDataFrame(items * 2, ITEMS_SCHEMA),
        window=3,
        **sizes,
    )
    assert collect_hits(hits_df) == [
        compute_reference_hits(text, items, window=3) for text in texts
    ]


@pytest.mark.parametrize("window", [1, 4, 10])
def test_skip_ahead_search_finds_ngrams_at_every_item_offset(spark, window):
    rng, items, texts = random.Random(3), [], []
    for pos in range(100):
        words = generate_words(rng, 99 + window)
        near_miss_pos = rng.randrange(100)
        items.append((pos, " ".join(words)))
        texts.append(
            " ".join(
                [
                    *words[near_miss_pos : near_miss_pos + window - 1],
                    "and",
                    *words[pos : pos + window],
                ]
            )
        )
    hits_df = find_contamination(
        create_documents_df(spark, texts),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        window=window,
    )
    assert collect_hits(hits_df) == [
        compute_reference_hits(text, items, window) for text in texts
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = create_documents_df(spark, ["one two", "three four"]).coalesce(1)
    assert (
        collect_hits(
            find_contamination(
                docs_df, spark.createDataFrame([(1, "two three")], ITEMS_SCHEMA)
            )
        )
        == [(2, 0, [], [])] * 2
    )


def test_long_repetitive_text_is_fully_scanned(spark):
    items_df = spark.createDataFrame(
        [(1, "la la the end"), (2, "la " * 12)], ITEMS_SCHEMA
    )
    hits_df = find_contamination(
        create_documents_df(spark, ["first " + "la " * 300_000 + "the end"]), items_df
    )
    assert collect_hits(hits_df) == [(300_003, 300_002, ["1", "2"], [(6, 900_013)])]


def test_removal_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, "Kept é. Test, QUESTION! Kept"),
        (1, "Kept é. Test, QUESTION! Kept"),
        (None, "clean"),
        (2, None),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'old' AS spans", "'own' AS _hits_0"
    )
    items_df = spark.createDataFrame([(1, "test question")], ITEMS_SCHEMA)
    cleaned_df = remove_contamination(find_contamination(docs_df, items_df))
    expected = [(1, "Kept é. ! Kept", "own")] * 2 + [
        (None, "clean", "own"),
        (2, None, "own"),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "_hits_0"), expected)
    assert "Exchange" not in get_query_plan(cleaned_df)
    assert find_contamination(docs_df.limit(0), items_df).count() == 0
    assert [
        row[1] for row in collect_hits(find_contamination(docs_df, items_df.limit(0)))
    ] == [0] * 4


def test_contamination_matches_reference_on_sample_data(spark, sample_dir):
    items = [tuple(item.values()) for item in read_sample_rows(sample_dir, "benchmark")]
    expected = []
    for document in read_sample_rows(sample_dir, "documents"):
        n_words, n_hit, item_ids, _ = compute_reference_hits(document["text"], items)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (document["doc_id"], n_words, n_hit, len(item_ids), digest, n_hit > 0)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        plans.benchmark_contamination(spark, sample_dir).drop("removal_spans"), expected
    )
