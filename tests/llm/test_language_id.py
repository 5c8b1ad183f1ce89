"""Test language identification: training, calibration and accuracy on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgermart.llm import plans
from ledgermart.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from ledgermart.llm.language_id import (
    CharNgramHasher,
    fit_language_model,
    identify_languages,
)
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.helpers import (
    collect_sorted_by_id,
    create_documents_df,
    read_sample_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_char_ngrams_are_counted_independently_per_text():
    texts = ["Abab, É!", None, "x", "😀 a"]
    normalized_texts = [" abab é ", " ", " x ", " a "]
    for text, (_, counts) in zip(
        normalized_texts, CharNgramHasher(bits=24).counts(pa.array(texts)), strict=True
    ):
        ngrams = Counter(
            f"{text}  "[pos : pos + n] for pos in range(len(text)) for n in (1, 2, 3)
        )
        assert sorted(counts) == sorted(ngrams.values())


def test_regularization_removes_noise_and_keeps_signal():
    rng = np.random.default_rng(0)
    examples = [
        Example(n % 3, np.array([n % 3, rng.integers(3, 300)]), np.ones(2, np.float32))
        for n in range(900)
    ]
    weights = Ftrl(l1=3.0).fit(examples, features=300, classes=3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert Ftrl(l1=0.0).fit(examples, 300, 3)[3:].any()
    assert (
        abs(Ftrl(l2=100.0).fit(examples, 300, 3)).max()
        < abs(Ftrl().fit(examples, 300, 3)).max()
    )


def test_calibration_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3)) * 2
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    predictions = collect_sorted_by_id(plans.document_languages(spark, data_dir))
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert len(predictions) == len(true_labels) and accuracy >= 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)

    corrupted_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    relabelled_df = plans.read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", corrupted_label_expr
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(plans.document_languages(spark, str(tmp_path)), predictions)


def test_handles_edge_cases_and_class_imbalance(spark):
    rows = [
        *((n, "the same old words", "en") for n in range(2000)),
        *[(None, "совсем другие слова", "ru")] * 3,
    ]
    rows += [(1, None, "de"), (2, "123", "de"), (3, "unlabelled", None)]
    model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA).selectExpr("*", "0 AS draw"),
        max_examples=20,
    )
    assert model.languages == ("en", "ru")

    texts = [
        None,
        "",
        "12 _ 😀",
        "OLD words",
        "OLD words",
        "слова",
        "the words " * 1000 + "другие слова " * 100_000,
    ]
    result_df = identify_languages(
        create_documents_df(spark, texts).selectExpr("*", "'old' AS score"), model
    )
    assert [row.lang_pred for row in collect_sorted_by_id(result_df)] == ["und"] * 3 + [
        "en"
    ] * 2 + ["ru"] * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in result_df.collect()
    )
    assert (
        "Exchange" not in get_query_plan(result_df)
        and identify_languages(result_df.limit(0), model).count() == 0
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "only", "en")], ("en", 1.0))]
)
def test_handles_empty_or_single_language_training_set(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert_same_rows(
        identify_languages(create_documents_df(spark, ["text"]), model).select(
            "lang_pred", "score"
        ),
        [expected],
    )
