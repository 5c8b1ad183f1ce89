"""Tests for removing boilerplate lines repeated across a site, using synthetic pages."""

import random

import pyarrow.parquet as pq

from ledgermart.llm import boilerplate, plans, plans_sql
from ledgermart.llm.boilerplate import drop_boilerplate_lines, extract_host
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_largest_partition_share,
    get_query_plan,
)
from tests.llm.helpers import (
    PYTHON_OPERATOR_PATTERN,
    collect_sorted_by_id,
    generate_words,
)

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_drops_lines_whose_page_ratio_per_host_exceeds_threshold(spark):
    pages = [
        *(
            ("a", text)
            for text in ("menu\n\none", " menu\r\n\nhalf\nhalf", "half\n\nmenu", None)
        ),
        *(("b", text) for text in ("menu\nsolo\nsolo\nsolo", "menu", "", "x")),
        *((None, text) for text in ("footer", "footer\nbody\n")),
        ("tiny", "alone"),
    ]
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    cleaned_df = drop_boilerplate_lines(
        pages_df.selectExpr("*", "'old' AS n_lines", "7 AS count"),
        max_ratio=0.5,
        min_pages=2,
    )
    assert [
        (row.text, row.n_lines, row.n_dropped)
        for row in collect_sorted_by_id(cleaned_df)
    ] == [
        *[("\none", 3, 1), ("\nhalf\nhalf", 4, 1), ("half\n", 3, 1), (None, 0, 0)],
        *[("menu\nsolo\nsolo\nsolo", 4, 0), ("menu", 1, 0), ("", 1, 0), ("x", 1, 0)],
        *[("", 1, 1), ("body\n", 3, 1), ("alone", 1, 0)],
    ]
    assert cleaned_df.columns == [*pages_df.columns, "n_lines", "count", "n_dropped"]
    assert drop_boilerplate_lines(pages_df.limit(0)).count() == 0


def test_extracts_host_from_url(spark):
    hosts = {
        "HTTPS://WWW.Example.org:8080/a?b@c": "example.org",
        "http://user@blog.example.org#top": "blog.example.org",
        "http://[::1]/": "[::1]",
        "no address": None,
        None: None,
    }
    assert_same_rows(
        spark.createDataFrame(zip(hosts), "url string").select(
            "url", extract_host("url")
        ),
        hosts.items(),
    )


def test_skewed_host_is_split_across_partitions(spark, as_if_large):
    pages_df = spark.range(30_000, numPartitions=10).selectExpr(
        "id",
        "if(id % 2 = 0, 'busy', string(id % 100)) AS source",
        "'page ' || id || '\\nfooter' AS text",
    )
    cleaned_df = drop_boilerplate_lines(
        pages_df.selectExpr("*", "0 AS _salt", "0 AS site", "map(1, 2) AS `odd name`")
    )
    assert_same_rows(
        cleaned_df.select("id", "text"), [(n, f"page {n}") for n in range(30_000)]
    )
    assert get_largest_partition_share(cleaned_df.filter("n_dropped = 1")) < 0.3


def test_handles_duplicate_rows_and_very_long_pages(spark, tmp_path):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        *[(1, "a", long_text)] * 5,
        (None, "a", f"own\n{long_text}\nend"),
        (2, "b", long_text),
    ]
    articles = {
        n: " ".join(generate_words(random.Random(n), 20_000)) for n in range(3, 8)
    }
    rows += [
        (n, "c", f"{article}\n{long_text}\nend {n}") for n, article in articles.items()
    ]
    pq.write_table(
        spark.createDataFrame(rows, PAGES_SCHEMA).toArrow(),
        tmp_path / "documents.parquet",
    )
    cleaned_df = plans.documents_without_boilerplate(spark, str(tmp_path)).select(
        "doc_id", "text"
    )
    stripped_rows = [(n, f"{article}\nend {n}") for n, article in articles.items()]
    assert_same_rows(
        cleaned_df,
        [
            *[(1, long_text)] * 5,
            (None, f"own\n{long_text}\nend"),
            (2, long_text),
            *stripped_rows,
        ],
    )


def test_duplicate_pages_keep_content_and_drop_boilerplate(spark, tmp_path):
    rng = random.Random(1)

    def generate_text(n_words):
        return " ".join(generate_words(rng, n_words))

    title = generate_text(4)
    body = generate_text(100)
    footer = generate_text(12)
    terms = generate_text(100)
    articles_by_host = {
        "exact": ["Short news"] * 30 + [generate_text(50) for _ in range(6)],
        "near": [f"{title}\n{body} {n}" for n in range(30)]
        + [generate_text(50) for _ in range(6)],
        "revised": [
            f"{article}\n{generate_text(1)}"
            for article in map(generate_text, [60] * 6)
            for _ in range(7)
        ],
    }
    cases = [
        (host, f"{article}\n{footer}", article)
        for host, articles in articles_by_host.items()
        for article in articles
    ]
    cases += [
        ("wordy", f"{article}\n{terms}", article)
        for article in map(generate_text, [100] * 5 + [3] * 20)
    ]
    cases += [("wordy", terms, terms), ("near", footer, "")]
    rows = [(n, host, text) for n, (host, text, _) in enumerate(cases)]
    pq.write_table(
        spark.createDataFrame(rows, PAGES_SCHEMA).toArrow(),
        tmp_path / "documents.parquet",
    )
    cleaned_df = plans.documents_without_boilerplate(spark, str(tmp_path))
    assert [row.text for row in collect_sorted_by_id(cleaned_df)] == [
        expected for _, _, expected in cases
    ]
    assert_matches_sql(
        cleaned_df, plans_sql.DOCUMENTS_WITHOUT_BOILERPLATE, str(tmp_path)
    )


def test_near_duplicates_do_not_cause_join_fan_out(spark, monkeypatch):
    body = " ".join(generate_words(random.Random(2), 100))
    original_lookup = boilerplate.lookup
    row_counts = []

    def counting_lookup(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(boilerplate, "lookup", counting_lookup)
    pages_df = spark.createDataFrame(
        [(n, "a", f"{body}\nedit {n}") for n in range(300)], PAGES_SCHEMA
    )
    assert_same_rows(
        drop_boilerplate_lines(pages_df).select(*pages_df.columns), pages_df
    )
    assert max(row_counts) == 300


def test_counts_common_shingles_split_across_rows(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(boilerplate, "_SHINGLES_PER_BUCKET", 1)
    monkeypatch.setattr(boilerplate, "_BUCKETS_PER_ROW", 7)
    shingles_by_digest = {
        1: range(-50, 50),
        2: range(-50, 50),
        3: range(-30, 70),
        4: range(-29, 71),
        5: range(-71, 29),
        6: [],
    }
    texts = [
        (0, digest, list(shingles)) for digest, shingles in shingles_by_digest.items()
    ]
    texts = spark.createDataFrame(texts, "site long, digest long, shingles array<long>")
    duplicates_df = boilerplate._find_near_duplicates(
        texts, spark.range(1).selectExpr("id AS site", "1D AS floor")
    )
    assert_same_rows(duplicates_df, [(0, 1, 4), (0, 2, 4), (0, 3, 4), (0, 4, 2)])


def test_matches_sql_on_sample_data_without_python_udfs(spark, data_root):
    cleaned_df = plans.documents_without_boilerplate(spark, f"{data_root}/sf0.01")
    rows = assert_matches_sql(
        cleaned_df, plans_sql.DOCUMENTS_WITHOUT_BOILERPLATE, f"{data_root}/sf0.01"
    )
    assert any(row[-1] for row in rows) and not PYTHON_OPERATOR_PATTERN.search(
        get_query_plan(cleaned_df)
    )
