"""Tests comparing tokenization, counting and shared expressions with plain Python references."""

import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgermart.llm.batches import iter_text_slices
from ledgermart.llm.counting import count_buckets
from ledgermart.llm.expressions import replace_spans, running_sums
from ledgermart.llm.words import WHITE_SPACE, Words
from tests.llm.helpers import collect_sorted_by_id

TEXTS = st.lists(
    st.none() | st.text("aA\0é😀 \n", max_size=60) | st.text(max_size=20), min_size=1
)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(pa.array(texts, pa.string()), WHITE_SPACE)
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    assert np.diff(words.offsets).tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS, st.integers(1, 100))
def test_slices_cover_all_texts_once(texts, size):
    assert (
        sum(
            (
                texts[text_slice]
                for text_slice in iter_text_slices(pa.array(texts, pa.string()), size)
            ),
            [],
        )
        == texts
    )


def test_bucket_counts_are_summed_across_partitions(spark):
    texts_df = spark.range(100_000, numPartitions=5).selectExpr(
        "string(if(id % 4 = 0, id % 2048, 7)) AS text"
    )
    counts = count_buckets(
        texts_df, lambda batch: batch.cast(pa.int64()).to_numpy(), 2048
    )
    expected = np.bincount(
        [n % 2048 if n % 4 == 0 else 7 for n in range(100_000)], minlength=2048
    )
    assert counts.tolist() == expected.tolist()


def test_running_sums_carry_across_block_boundaries(spark):
    arrays = [
        random.Random(size).choices(range(9), k=size)
        for size in (1, 2, 127, 128, 129, 1000)
    ]
    sums_df = spark.createDataFrame(enumerate(arrays), "id int, a array<int>").select(
        "id", running_sums(col("a"))
    )
    assert [row[1] for row in collect_sorted_by_id(sums_df)] == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_replace_spans_uses_code_point_offsets_and_handles_overlaps(spark):
    cases = {
        ("😀a\ufeffbc", ((1, 2),)): "😀*\ufeffbc",
        ("\ufeffabcdefgh", ((1, 7), (2, 3), (4, 5))): "\ufeff***gh",
        ("abc", ((0, 1), (1, 3))): "**",
        ("abc", ()): "abc",
        (None, ()): None,
    }
    schema = "id int, text string, spans array<struct<start: int, end: int>>"
    df = spark.createDataFrame([(n, *case) for n, case in enumerate(cases)], schema)
    replaced_df = df.select(
        "id", replace_spans(col("text"), col("spans"), lambda _: lit("*"))
    )
    assert [row[1] for row in collect_sorted_by_id(replaced_df)] == list(cases.values())
