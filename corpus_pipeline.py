"""Corpus pipeline: language filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the source table directory. All stages except the last
preserve their input columns. See each stage's underlying operator for how it handles null columns, duplicate rows
and empty inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ledgermart.llm.boilerplate import drop_boilerplate_lines
from ledgermart.llm.decontamination import find_contamination
from ledgermart.llm.jaccard_join import JaccardJoin
from ledgermart.llm.language_id import (
    fit_language_model,
    has_letter,
    identify_languages,
)
from ledgermart.llm.plans import read_table
from ledgermart.llm.subwords import sample_segmentations
from ledgermart.sources.scratch import materialize, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own ``lang`` labels. If there are none, only the letter check applies.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    return (
        identify_languages(_wrap_documents(docs), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("document.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a document's source, and drop documents left blank as a result."""
    other_columns = struct("*").dropFields("text").alias("others")
    cleaned = drop_boilerplate_lines(docs.select("text", "source", other_columns))
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    filtered = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return filtered.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that quotes the benchmark; the text around a test item tends to give its answer away."""
    annotated = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated.filter("n_hit = 0").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with sampled SentencePiece ``segmentations``."""
    return sample_segmentations(docs).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as intermediates:
            intermediates.append(docs)
            docs = materialize(stage(spark, docs, sf_dir))
            intermediates.remove(docs)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``document`` struct so operator output cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))
