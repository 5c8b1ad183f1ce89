"""Tests that each pipeline stage removes the expected synthetic documents injected into the sample corpus."""

import random

import pytest

import corpus_pipeline
from ledgermart.llm.plans import read_table
from ledgermart.llm.subwords import decode_pieces
from ledgermart.sources.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm.helpers import generate_words, read_sample_rows


@pytest.fixture(scope="module")
def planted(sample_dir):
    """Return synthetic texts keyed by case name, built from words sampled from the English sample documents."""
    words = " ".join(
        row["text"]
        for row in read_sample_rows(sample_dir, "documents")
        if row["lang"] == "en"
    ).split()
    rng = random.Random(7)
    question = read_sample_rows(sample_dir, "benchmark")[0]["text"]

    def generate_text(n_words=200):
        return " ".join(rng.choices(words, k=n_words))

    original = generate_text()
    footer = generate_text(12)
    return {
        "null": None,
        "no letters": "12 + 30",
        **{f"framed {n}": f"{generate_text()}\n{footer}" for n in range(6)},
        "only a footer": footer,
        "original": original,
        "copy": original,
        "near copy": f"{original} {generate_text(5)}",
        "quotes the benchmark": f"{generate_text()} {question} {generate_text()}",
    }


def test_each_stage_removes_expected_documents(spark, sample_dir, planted):
    sample_df = read_table(spark, sample_dir, "documents")
    rows = [
        (10**6 + n, text, None, "planted", len(text or ""), name)
        for n, (name, text) in enumerate(planted.items())
    ]
    docs_df = sample_df.selectExpr("*", "string(NULL) AS score")
    docs_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema)).selectExpr(
        "*", "score AS n_dropped", "score AS n_hit"
    )

    def collect_injected_texts(df):
        return dict(
            df.filter("score = n_dropped AND score = n_hit")
            .select("score", "text")
            .collect()
        )

    removed, dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        texts_before, docs_df = collect_injected_texts(docs_df), materialize(
            stage(spark, docs_df, sample_dir)
        )
        removed.append(texts_before.keys() - collect_injected_texts(docs_df).keys())
        assert docs_df.dtypes == dtypes
    assert removed == [
        {"null", "no letters"},
        {"only a footer"},
        {"copy", "near copy"},
        {"quotes the benchmark"},
    ]
    assert all(
        text == planted[name].partition("\n")[0]
        for name, text in collect_injected_texts(docs_df).items()
    )
    assert (
        docs_df.filter("n_chars <> length(text)").isEmpty()
        and docs_df.count() > 0.8 * sample_df.count()
    )

    encoded_df = corpus_pipeline.encode(spark, docs_df, sample_dir).selectExpr(
        "doc_id", "segmentations[0].ids AS ids"
    )
    assert_same_rows(
        decode_pieces(encoded_df).drop("ids"), docs_df.select("doc_id", "text")
    )


def test_keeps_one_intact_document_per_large_duplicate_group(spark):
    # The articles and their edits are synthetic.
    rng, size = random.Random(5), 120

    def generate_article():
        return "\n".join(
            " ".join(generate_words(rng, n_words)) for n_words in (6, 150, 70, 20)
        )

    def replace_random_word(text):
        return text.replace(rng.choice(text.split()), *generate_words(rng, 1))

    exact_dup_text = generate_article()
    near_dup_base = generate_article()
    texts = [
        *(generate_article() for _ in range(size)),
        *[exact_dup_text] * size,
        *(replace_random_word(near_dup_base) for _ in range(size)),
    ]
    rows = [
        (n, f"{text}\nAll about site {n % 4}", f"site {n % 4}")
        for n, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stripped_df = materialize(corpus_pipeline.strip_boilerplate(spark, docs_df, ""))
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, stripped_df, "")
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(n, texts[n]) for n in (*range(size), size, 2 * size)],
    )


@pytest.mark.parametrize("rows", [0, 20])
def test_pipeline_runs_end_to_end_on_empty_or_unlabeled_input(
    spark, sample_dir, tmp_path, rows
):
    null_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    docs_df = spark.range(rows).selectExpr(
        "id AS doc_id", "'text ' || id AS text", *null_columns
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, sample_dir, "benchmark").limit(rows).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"), zip(range(rows))
    )
