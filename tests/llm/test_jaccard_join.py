"""Test near-duplicate connected components against a brute-force all-pairs reference."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermart.llm import jaccard_join, plans
from ledgermart.llm.arrays import mix64
from ledgermart.llm.jaccard_candidates import compute_prefix_keys
from ledgermart.llm.jaccard_join import JaccardJoin
from ledgermart.llm.prefix_filter import PrefixFilter
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    generate_words,
    read_sample_rows,
)


def compute_reference_labels(sets, threshold):
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if (
            not sets[a].isdisjoint(sets[b])
            and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def get_shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return {words[n : n + width] for n in range(max(len(words) - width, 0) + 1)} - {()}


def compute_reference_components(texts, width, threshold):
    sets = [get_shingles(text, width) for text in texts]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            compute_reference_labels(sets, Fraction(str(threshold))),
        )
    )


def generate_near_duplicates(rng):
    """Generate texts by applying small edits to earlier ones, so that many pairs lie near any threshold."""
    texts = []
    for length, num_variants, vocab_size in [
        (2, 10, 3),
        (12, 30, 4),
        (40, 60, 30),
        (90, 150, 10**6),
        (700, 20, 500),
    ]:
        variants = [generate_words(rng, length, vocab_size)]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for pos in (
                rng.randrange(length) for _ in range(rng.randint(0, 1 + length // 50))
            ):
                words[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 2), vocab_size
                )
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    return rng.sample(texts, len(texts))


@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=12),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.integers(1, 4),
)
def test_prefix_filter_has_no_false_negatives(sets, threshold, num_orderings):
    arrays = [np.array(sorted(tokens), np.uint64) for tokens in sets]
    labels = PrefixFilter(threshold, num_orderings).connect(
        arrays, np.arange(len(sets))
    )
    assert labels.tolist() == compute_reference_labels(sets, threshold)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(3, 0.9, counter_bits=4, block_shingles=1500),
        JaccardJoin(1, 0.5, block_shingles=3000),
    ],
    ids=["usual", "few_counters_small_blocks", "single_words"],
)
def test_near_duplicate_components_match_reference(spark, join):
    texts = generate_near_duplicates(random.Random(join.width))
    assert_same_rows(
        join.components(create_documents_df(spark, texts)),
        compute_reference_components(texts, join.width, join.threshold),
    )


def test_links_include_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicates(random.Random(8))
    sets = [get_shingles(text, 5) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    pairs = [
        (a, b)
        for a, b in combinations(sorted(set(canonical_ids)), 2)
        if sets[a] & sets[b]
    ]
    links = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs]
    expected = [link for link in links if link[2] >= 0.8] + [
        (a, b, 1.0) for b, a in enumerate(canonical_ids) if a != b
    ]
    assert_same_rows(
        JaccardJoin(block_shingles=2000).links(create_documents_df(spark, texts)),
        expected,
    )


@given(
    st.integers(1, 3000),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
    st.floats(0, 1),
)
def test_sets_at_threshold_share_enough_prefix_keys_when_rarest_tokens_differ(
    union_size, threshold, split_ratio
):
    prefix_filter = PrefixFilter(threshold, 1)
    tokens = np.sort(mix64(np.arange(union_size, dtype=np.uint64) + union_size))
    diff_size = union_size - prefix_filter.least_overlap(union_size)
    pair = tokens[int(split_ratio * diff_size) :], np.delete(
        tokens, range(int(split_ratio * diff_size), diff_size)
    )
    (min_shared, keys), (other_min_shared, other_keys) = (
        compute_prefix_keys(ranked, prefix_filter, crowded=100) for ranked in pair
    )
    assert (
        len(np.intersect1d(keys, other_keys)) >= max(min_shared, other_min_shared) >= 1
    )


def test_threshold_is_inclusive_at_every_set_size(spark):
    rng, texts = random.Random(4), []
    for size in range(10, 400, 10):
        at_threshold = generate_words(rng, size + 2)
        below_threshold = generate_words(rng, size + 2)
        texts += map(
            " ".join,
            (
                at_threshold,
                at_threshold[size // 10 :],
                below_threshold,
                below_threshold[size // 10 + 1 :],
            ),
        )
    components_df = (
        JaccardJoin(3, 0.9)
        .components(create_documents_df(spark, texts))
        .select("doc_id", "component_id")
    )
    assert_same_rows(components_df, [(n, n - (n % 4 == 1)) for n in range(len(texts))])


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of document rows in the tiles passed to each `JaccardJoin._joined` call."""
    counts, original_join = [], JaccardJoin._joined

    def join_spy(self, tiles, texts):
        counts.append(tiles.count())
        return original_join(self, tiles, texts)

    monkeypatch.setattr(JaccardJoin, "_joined", join_spy)
    return counts


def test_large_near_duplicate_cluster_is_connected_without_pairwise_block_joins(
    spark, as_if_large, monkeypatch, tile_rows
):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_IDS", 0)
    shared_text = " ".join(generate_words(random.Random(5), 60))
    text_expr = f"CASE id % 3 WHEN 0 THEN '{shared_text}' WHEN 1 THEN '{shared_text} ' || id ELSE 'only ' || id END AS text"
    components_df = (
        JaccardJoin()
        .components(spark.range(15_000).selectExpr("id AS doc_id", text_expr))
        .drop("n_shingles")
    )
    assert_same_rows(
        components_df, [(n, n if n % 3 == 2 else 0) for n in range(15_000)]
    )
    assert sum(tile_rows) < 15_000


def test_exact_duplicates_share_a_component_at_every_group_size(spark, as_if_large):
    duplicates_df = spark.range(2500).selectExpr(
        "id AS doc_id", "'copy of ' || floor(sqrt(id)) AS text"
    )
    assert_same_rows(
        JaccardJoin().components(duplicates_df),
        [(n, 1, math.isqrt(n) ** 2) for n in range(2500)],
    )


def test_variants_similar_only_to_original_skip_pairwise_comparison(spark, tile_rows):
    rng = random.Random(9)
    original = generate_words(rng, 150)
    edits = [(rng.randint(2, 70), rng.randint(80, 147)) for _ in range(4000)]
    texts = [
        " ".join(
            str(n) if pos in positions else word for pos, word in enumerate(original)
        )
        for n, positions in enumerate(edits)
    ]
    components_df = JaccardJoin(3, 0.9).components(
        create_documents_df(spark, [*texts, " ".join(original)])
    )
    assert_same_rows(components_df.select("component_id"), [(0,)] * 4001)
    assert tile_rows[1] == 0


def test_documents_sharing_only_a_long_passage_skip_pairwise_comparison(
    spark, tile_rows
):
    rng = random.Random(10)
    passage = generate_words(rng, 200)
    texts = [
        " ".join(passage + generate_words(rng, rng.randint(30, 100)))
        for _ in range(4000)
    ]
    assert (
        JaccardJoin()
        .components(create_documents_df(spark, texts))
        .filter("doc_id <> component_id")
        .isEmpty()
    )
    assert tile_rows[1] == 0


def test_components_and_deduplication_handle_edge_cases(spark):
    long_doc_words = generate_words(random.Random(6), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two WORDS"),
        (5, "two\twords"),
        (6, "É"),
        (7, "é"),
        (None, "é"),
    ]
    rows += [(8, "twice"), (8, "twice"), (9, "é"), (9, "other"), (10, "other")]
    rows += [(11, " ".join(long_doc_words)), (12, " ".join(long_doc_words[9:]))]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS _id_0", "map(1, 2) AS label"
    )
    sizes = [0] * 3 + [1] * 10 + [199_996, 199_987]
    labels = [1, 2, 3, 4, 4, 6, 7, None, 8, 8, 7, 7, 7, 11, 11]
    assert_same_rows(
        JaccardJoin().components(documents_df),
        zip([row[0] for row in rows], sizes, labels),
    )

    deduplicated_df = JaccardJoin().deduplicate(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id"), zip(set(labels)))
    assert JaccardJoin().deduplicate(documents_df.limit(0)).count() == 0


def test_components_match_reference_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    reference = compute_reference_components([row["text"] for row in rows], 3, 0.9)
    expected = [
        (rows[n]["doc_id"], size, rows[label]["doc_id"]) for n, size, label in reference
    ]
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(plans.near_duplicate_components(spark, sample_dir), expected)
