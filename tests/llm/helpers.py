"""Helpers for building small synthetic corpora."""

import re

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"
PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


def create_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_sorted_by_id(df):
    """Collect the rows of ``df`` sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0))


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_words(rng, n_words, vocab_size=10**6):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]
