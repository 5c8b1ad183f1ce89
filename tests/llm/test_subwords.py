"""Test sampled subword segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ledgermart.llm import plans, subwords
from ledgermart.llm.piece_vocabulary import load_vocabulary
from ledgermart.llm.subwords import DEFAULT_MODEL, decode_pieces, sample_segmentations
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    read_sample_rows,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\nb\r\n\t\0",
    "<s></s><0x41>",
    "𐍈 ∰ 😀 漢字",
    "a▁b",
]
EDGE_CASE_TEXTS += ["x" * 20_000, "word " * 100_000]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def compute_segmentation_probabilities(processor, text, alpha):
    """Return the probability of every segmentation of `text`. All its characters must be in the vocabulary."""

    def enumerate_segmentations(suffix):
        splits = [
            (processor.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        ]
        return [
            (piece_id, *seg)
            for piece_id, tail in splits
            if piece_id != processor.unk_id()
            for seg in enumerate_segmentations(tail)
        ] or [()]

    log_probs = load_vocabulary(processor.serialized_model_proto()).log_probs
    weights = {
        seg: math.exp(alpha * log_probs[list(seg)].sum())
        for seg in enumerate_segmentations(processor.normalize(text))
    }
    return {seg: weight / sum(weights.values()) for seg, weight in weights.items()}


@pytest.mark.parametrize("text", ["the  cat", "in中文the,12cat..."])
def test_enumerates_lattice_when_sample_size_exceeds_segmentation_count(
    spark, processor, text
):
    expected = compute_segmentation_probabilities(processor, text, alpha=0.5)
    [row] = sample_segmentations(
        create_documents_df(spark, [text]), samples=len(expected) + 5
    ).collect()
    assert len(row.segmentations) == len(expected) > 50
    assert {
        tuple(seg.ids): math.exp(seg.log_prob) for seg in row.segmentations
    } == pytest.approx(expected)
    assert {seg.log_inclusion for seg in row.segmentations} == {0.0}


def test_splits_text_without_spaces_into_short_words(processor):
    words, counts = subwords._split_words(
        pa.array(["中文" * 1000]), load_vocabulary(processor.serialized_model_proto())
    )
    assert words.dictionary.cast(pa.string()).to_pylist() == [
        " ",
        "中",
        "文",
    ] and counts.tolist() == [2001]


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, processor):
    probs = compute_segmentation_probabilities(processor, "in it", alpha=0.1)
    num_rows = 20_000
    documents_df = spark.range(num_rows).selectExpr("id AS doc_id", "'in it' AS text")
    samples = (
        sample_segmentations(documents_df, samples=4, alpha=0.1)
        .toArrow()["segmentations"]
        .to_pylist()
    )
    assert all(len({tuple(seg["ids"]) for seg in sample}) == 4 for sample in samples)

    observed = Counter(
        (tuple(first["ids"]), tuple(second["ids"])) for first, second, *_ in samples
    )
    expected = {
        (a, b): num_rows * p * q / (1 - p)
        for a, p in probs.items()
        for b, q in probs.items()
        if a != b
    }
    chi_square = sum(
        (observed[pair] - count) ** 2 / count for pair, count in expected.items()
    )
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))

    estimates = Counter()
    for seg in (seg for sample in samples for seg in sample):
        estimates[tuple(seg["ids"])] += (
            math.exp(seg["log_prob"] - seg["log_inclusion"]) / num_rows
        )
    assert estimates == pytest.approx(probs, abs=0.005)


def test_every_sample_decodes_to_original_text(spark, processor):
    sampled_df = sample_segmentations(
        create_documents_df(spark, EDGE_CASE_TEXTS), samples=3
    )
    segmentations_df = sampled_df.selectExpr(
        "text AS original", "inline(segmentations)"
    )
    decoded = decode_pieces(segmentations_df).toArrow().to_pylist()
    assert {row["original"] for row in decoded} == set(EDGE_CASE_TEXTS)
    assert all(row["decodes_back"] for row in decoded)
    assert all(
        row["text"] == row["original"] == processor.decode(row["ids"])
        for row in decoded
    )
    assert all(
        np.isfinite(row["log_prob"]) and -np.inf < row["log_inclusion"] <= 0
        for row in decoded
    )


def test_decodes_sentencepiece_ids_nulls_and_invalid_bytes(spark, processor):
    cases = [
        (processor.encode(text, add_bos=True, add_eos=True), text)
        for text in EDGE_CASE_TEXTS[:6]
    ]
    cases += [(None, None), ([None, processor.piece_to_id("<0xFF>")], "\ufffd")]
    decoded_df = decode_pieces(
        spark.createDataFrame(cases, "ids array<long>, expected string")
    )
    assert [row.text for row in decoded_df.collect()] == [text for _, text in cases]


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark):
    def collect_samples(df, **options):
        return [
            row.segmentations
            for row in collect_sorted_by_id(sample_segmentations(df, **options))
        ]

    documents_df = create_documents_df(
        spark, ["some words that can be cut in a great many different ways " * 30] * 20
    )
    baseline = collect_samples(documents_df.coalesce(1))
    assert (
        baseline
        == collect_samples(documents_df.repartition(7))
        != collect_samples(documents_df, seed=1)
    )
    assert len({tuple(segmentations[0].ids) for segmentations in baseline}) == 20


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    documents_df = spark.createDataFrame(
        [(1, None), (2, ""), *[(None, "same text")] * 2], DOCUMENTS_SCHEMA
    )
    sampled_df = sample_segmentations(
        documents_df.selectExpr("*", "0 AS segmentations")
    )
    missing, empty, original, duplicate = (
        row.segmentations for row in collect_sorted_by_id(sampled_df)
    )
    assert (
        (missing, empty) == ([], [([], 0.0, 0.0, True)])
        and original == duplicate
        and len(original) == 2
    )
    assert (
        "Exchange" not in get_query_plan(sampled_df)
        and sample_segmentations(documents_df.limit(0)).count() == 0
    )


def test_segmentations_are_distinct_and_round_trip_on_sample_data(
    spark, sample_dir, processor
):
    rows = plans.sampled_segmentations(spark, sample_dir).collect()
    decoded = [
        (row.doc_id, processor.decode(seg.ids))
        for row in rows
        for seg in row.segmentations
    ]
    assert_same_rows(
        decoded,
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows(sample_dir, "documents")
        ]
        * 2,
    )
    assert all(first.ids != second.ids for _, (first, second) in rows)
