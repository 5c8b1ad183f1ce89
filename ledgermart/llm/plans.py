"""Prebuilt pipelines that run the text operators with standard settings on a folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    sha2,
    size,
    transform,
)

from ledgermart.llm import (
    boilerplate,
    decontamination,
    language_id,
    main_text,
    pii,
    subwords,
)
from ledgermart.llm.archive_reader import read_index, read_records, resolve_revisits
from ledgermart.llm.archive_writer import write_archives
from ledgermart.llm.jaccard_join import JaccardJoin
from ledgermart.sources.scratch import materialize, create_scratch_folder

# The kinds of PII that are counted per document.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with ``benchmark``: matched word count, matched items and spans to remove."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_structs(col("spans"), "start", "end").alias("removal_spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip ``pages`` through WARC archives and report each record's type and resolved payload digest."""
    pages = read_table(spark, folder, "pages")
    archive_folder = create_scratch_folder(spark, "archives")
    write_archives(pages, archive_folder)
    records = read_records(read_index(spark, archive_folder)).select(
        col("headers")["warc-page-id"]
        .cast(pages.schema["page_id"].dataType)
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third (``held_out``) is excluded from training for use in evaluation."""
    holdout_expr = "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    documents = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "lang", holdout_expr
    )
    model = language_id.fit_language_model(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur frequently across documents from the same source."""
    return boilerplate.drop_boilerplate_lines(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with an ``article`` or ``main`` landmark."""
    pages = read_table(spark, folder, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_token_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans and scores, plus counts and a digest of the spans in ``COUNTED_KINDS``."""
    spans = col("spans")
    counted_spans = F.filter(spans, lambda span: span["kind"].isin(*COUNTED_KINDS))
    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(_format_structs(counted_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(spans, "kind", "start", "end").alias("spans"),
        _format_structs(spans, "score").alias("scores"),
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to two distinct SentencePiece segmentations per document, each with a round-trip decoding check."""
    return subwords.sample_segmentations(read_table(spark, folder, "documents")).select(
        "doc_id", "segmentations"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_table(spark, folder, "documents")
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    return array_join(
        transform(
            structs, lambda struct: concat_ws(":", *(struct[name] for name in fields))
        ),
        ",",
    )
