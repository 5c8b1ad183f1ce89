"""Tests comparing scaled sketches with exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import expr

from ledgermart.llm.fingerprints import ScaledSketch, sketch_to_hex, sketch_from_hex
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.helpers import (
    PYTHON_OPERATOR_PATTERN,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
)

WORDS = generate_words(random.Random(3), 200_000)
SKETCHES = ScaledSketch()
EXACT = ScaledSketch(fraction=1)
A, B = "a", "b"


def sketch_pairs(spark, pairs, sketcher=SKETCHES):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "id int, one string, other string"
    )
    return pairs_df.select(
        "id", sketcher.of("one").alias("a"), sketcher.of("other").alias("b")
    )


def get_passage(start, end):
    return " ".join(WORDS[start:end])


def test_sketch_contains_exactly_the_hashes_within_threshold(spark):
    all_hashes = EXACT.of("text")
    row = (
        create_documents_df(spark, [get_passage(0, 5004)])
        .select(all_hashes, SKETCHES.of("text"), SKETCHES.merge(all_hashes))
        .first()
    )
    assert len(row[0]) == 5000 and len(row[1]) == pytest.approx(5000 / 8, rel=0.15)
    assert row[1] == row[2] == [value for value in row[0] if value <= 1 << 60]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text = get_passage(0, 199_000)
    pairs = [
        (get_passage(198_500, 199_000), long_text),
        (get_passage(198_000, 200_000), long_text),
        (get_passage(199_000, 200_000), long_text),
    ]
    scores_df = sketch_pairs(spark, pairs).select(
        "id", SKETCHES.containment(A, B), SKETCHES.resemblance(A, B)
    )
    assert [row[1] for row in collect_sorted_by_id(scores_df)] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
    ]
    assert all(row[2] < 0.01 for row in scores_df.collect())


def test_similarity_is_exact_without_sampling(spark):
    pair_df = sketch_pairs(spark, [(get_passage(0, 104), get_passage(50, 254))], EXACT)
    scores_df = pair_df.select(
        EXACT.containment(A, B), EXACT.containment(B, A), EXACT.resemblance(A, B)
    )
    assert scores_df.first() == (0.5, 0.25, 0.2)


def test_merged_sketches_equal_sketch_of_full_text(spark):
    bounds = [(0, 1000, 3000), *((start, start + 1, start + 6) for start in range(20))]
    parts_df = sketch_pairs(
        spark,
        [
            (get_passage(start, split + 4), get_passage(split, end))
            for start, split, end in bounds
        ],
    )
    expected = collect_sorted_by_id(
        sketch_pairs(
            spark, [(get_passage(start, end), None) for start, _, end in bounds]
        ).select("id", "a")
    )
    assert collect_sorted_by_id(parts_df.select("id", SKETCHES.merge(A, B))) == expected
    exploded_df = parts_df.filter("id = 0").selectExpr(
        "id", "explode(array(a, b, b)) AS sketch"
    )
    assert_same_rows(
        SKETCHES.merge_groups(exploded_df, ["id"], "sketch"),
        [(0, value) for value in expected[0].a],
    )


def test_handles_short_empty_and_null_texts(spark):
    cases = {
        ("Two  Wörds", "two\nWÖRDS"): 1,
        ("a b", "b a"): 0,
        (None, " "): 1,
        ("", "x"): 0,
        ("x", None): 0,
    }
    scores_df = sketch_pairs(spark, cases).select(
        "id", SKETCHES.containment(A, B), SKETCHES.resemblance(A, B)
    )
    assert [row[1:] for row in collect_sorted_by_id(scores_df)] == [
        (value, value) for value in cases.values()
    ]
    assert sketch_pairs(spark, []).count() == 0


def test_hex_encoding_round_trips_without_python_udfs(spark):
    text = expr("array_join(slice(sequence(1, 500), 1, 10 * id), ' ')")
    sketches_df = spark.range(50).select(SKETCHES.of(text).alias("a"))
    decoded_df = sketches_df.select(sketch_from_hex(sketch_to_hex(A)))
    assert_same_rows(decoded_df, sketches_df)
    assert not PYTHON_OPERATOR_PATTERN.search(get_query_plan(decoded_df))
