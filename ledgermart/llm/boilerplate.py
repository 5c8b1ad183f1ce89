"""Remove boilerplate lines that repeat across many of a site's pages. Everything runs in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    length,
    lit,
    lower,
    map_from_entries,
    nullif,
    pmod,
    regexp_extract,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermart.llm.expressions import unique_column_name, let, expand_struct
from ledgermart.llm.fingerprints import ScaledSketch
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import materialize, scratch_scope

# Spark searches maps and arrays linearly, so a host's lines are bucketed into a map of short arrays.
_BUCKETS = 256
# A host has far more common shingles, so their bucket count scales and the buckets are indexed by position.
_SHINGLES_PER_BUCKET = 64
_BUCKETS_PER_ROW = 1024
_PADDING = " \t\r"
_ALL_SHINGLES = ScaledSketch(fraction=1, width=5)
# Two texts with a Jaccard similarity of 0.8 each share at least this percentage of their shingles with the other.
_COPIED_PERCENT = 80
# A text at least this long may be an article that other pages quote in full.
_LEAST_ARTICLE_CHARS = 500


def drop_boilerplate_lines(
    pages_df: DataFrame,
    host: Column | str = "source",
    text: str = "text",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Remove from each text the lines that appear on more than ``max_ratio`` of its host's distinct pages.

    A line must also appear on at least ``min_pages`` pages, since on a small site every line has a high ratio. Lines
    are split on line feeds and compared by 64-bit hash after trimming spaces, tabs and carriage returns. Blank
    lines are kept. Null texts and hosts are treated like any other value.

    Duplicated articles are not boilerplate, so each host's texts are deduplicated, and a line must still meet both
    thresholds after near-duplicates are down-weighted: a text with 80% of its five-word shingles in ``n`` texts counts
    as 1 / ``n`` of a page. A template is therefore detected only if enough pages have over 20% unique content.
    A text of 500 characters or more that would become blank is left unchanged.

    Returns all rows and columns, with the cleaned text (null stays null), the original line count ``n_lines`` and
    ``n_dropped``. Those two overwrite existing columns of the same names. For URLs, pass ``extract_host(url)``.

    Counts are computed on hashes with map-side aggregation. Only texts containing a frequent line are shuffled and
    shingled. A host has at most 1 / ``max_ratio`` times as many frequent lines as its average page has lines,
    so they fit in one row. Those rows are broadcast if there are few; otherwise the pages are joined to them
    with skewed hosts salted.
    """
    keyed_df = pages_df.select(xxhash64(host).alias("site"), struct("*").alias("page"))
    with scratch_scope() as intermediate_dfs:
        texts_df = keyed_df.select("site", col("page")[text].alias("text"))
        boilerplate_df = _group_by_site(
            _find_boilerplate_lines(texts_df, max_ratio, min_pages)
        )
        intermediate_dfs.remove(boilerplate_df)
    frequent_col = unique_column_name(pages_df, "frequent")
    salt_exprs = ["spark_partition_id()", f"page.`{text}`"]
    joined_df = lookup(
        keyed_df,
        boilerplate_df.toDF("site", frequent_col),
        ["site"],
        spread_by=salt_exprs,
    )
    cleaned_struct = let(
        split(text, "\n"),
        lambda all_lines: _remove_frequent_lines(all_lines, col(frequent_col), text),
    )
    return expand_struct(joined_df.select("page.*", frequent_col), cleaned_struct).drop(
        frequent_col
    )


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, without the ``www.`` prefix. Returns null if there is no host."""
    host = regexp_extract(
        lower(url),
        r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)",
        1,
    )
    return nullif(host, lit(""))


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_PADDING)))


def _find_boilerplate_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Find the lines that are frequent in a site's distinct texts both before and after down-weighting near-duplicates."""
    digest = xxhash64("text").alias("digest")
    lines = split("text", "\n")
    line_hashes = array_distinct(transform(lines, _line_hash)).alias("lines")
    distinct_df = materialize(pages_df.select("site", digest, line_hashes).distinct())
    candidates_df = materialize(
        _find_frequent_lines(
            distinct_df.withColumn("vote", lit(1)), max_ratio, min_pages
        )
    )
    if candidates_df.isEmpty():
        return candidates_df

    joined_df = lookup(
        pages_df,
        _group_by_site(candidates_df),
        ["site"],
        "inner",
        spread_by=["spark_partition_id()", "text"],
    )
    affected_df = joined_df.filter(
        exists(lines, lambda line: _is_frequent_line(line, col("frequent")))
    ).select("site", "text")
    shingled_df = materialize(
        affected_df.distinct().select(
            "site", digest, _ALL_SHINGLES.of("text").alias("shingles")
        )
    )
    # Use half the line frequency threshold, because edits remove each shingle from some of the near-duplicates.
    thresholds_df = materialize(
        candidates_df.select(
            "site", (col("total") * max_ratio / 2).alias("floor")
        ).distinct()
    )
    with_copies_df = lookup(
        distinct_df,
        materialize(_find_near_duplicates(shingled_df, thresholds_df)),
        ["site", "digest"],
    )
    confirmed_df = _find_frequent_lines(
        with_copies_df.withColumn("vote", 1 / coalesce("copies", lit(1))),
        max_ratio,
        min_pages,
    )
    return confirmed_df.join(candidates_df, ["site", "line"], "left_semi")


def _find_frequent_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    # Round so that floating-point summation order cannot change the result at a threshold.
    weighted_count = F.round(F.sum("vote"), 6)
    lines_df = pages_df.selectExpr("site", "vote", "explode(lines) AS line").filter(
        col("line") != xxhash64(lit(""))
    )
    counts_df = materialize(
        lines_df.groupBy("site", "line")
        .agg(weighted_count.alias("count"))
        .filter(col("count") >= min_pages)
    )
    totals_df = materialize(
        pages_df.groupBy("site")
        .agg(weighted_count.alias("total"))
        .filter(col("total") >= min_pages)
    )
    return lookup(counts_df, totals_df, ["site"], "inner").filter(
        col("count") / col("total") > max_ratio
    )


def _find_near_duplicates(texts_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Find the texts whose near-duplicate count (``copies``, including the text itself) exceeds the site's ``floor``."""
    shingles_df = texts_df.selectExpr("site", "explode(shingles) AS shingle")
    shared_shingles_df = materialize(
        shingles_df.groupBy("site", "shingle").count().filter("count > 1")
    )
    count_tables_df = _build_count_tables(
        lookup(shared_shingles_df, thresholds_df, ["site"], "inner", "count > floor")
    )
    counts_expr = "transform(shingles, shingle -> get(counts, int(pmod(shingle, buckets) - first_bucket))[shingle])"
    matched_counts_df = lookup(
        texts_df, count_tables_df, ["site"], "inner", spread_by=["digest"]
    ).selectExpr(
        "site",
        "digest",
        "size(shingles) AS size",
        f"array_compact({counts_expr}) AS found",
    )
    copies_expr = f"get(sort_array(flatten(collect_list(found)), false), int(({_COPIED_PERCENT}L * size - 1) DIV 100))"
    duplicate_counts_df = matched_counts_df.groupBy("site", "digest", "size").agg(
        expr(copies_expr).alias("copies")
    )
    return duplicate_counts_df.filter("copies IS NOT NULL").drop("size")


def _build_count_tables(common_shingles_df: DataFrame) -> DataFrame:
    """Group each site's shingle ``counts`` into hash ``buckets``, in rows of about 1 MB starting at ``first_bucket``.

    Texts are joined to these rows without exploding their shingles. The count threshold limits a site to 2 / ``max_ratio``
    times the shingles of its average page, regardless of page count, so most sites need only one row.
    """
    with_bucket_count_df = common_shingles_df.selectExpr(
        "*",
        f"ceil(count(*) OVER (PARTITION BY site) / {_SHINGLES_PER_BUCKET}) AS buckets",
    )
    buckets_df = with_bucket_count_df.groupBy(
        "site", "buckets", pmod("shingle", "buckets").alias("bucket")
    ).agg(map_from_entries(collect_list(struct("shingle", "count"))).alias("counts"))
    shards_df = buckets_df.groupBy(
        "site", "buckets", expr(f"bucket - bucket % {_BUCKETS_PER_ROW} AS first_bucket")
    ).agg(map_from_entries(collect_list(struct("bucket", "counts"))).alias("counts"))
    bucket_ids_expr = (
        f"sequence(first_bucket, least(first_bucket + {_BUCKETS_PER_ROW}, buckets) - 1)"
    )
    return materialize(
        shards_df.withColumn(
            "counts", expr(f"transform({bucket_ids_expr}, bucket -> counts[bucket])")
        )
    )


def _group_by_site(lines_df: DataFrame) -> DataFrame:
    buckets_df = lines_df.groupBy("site", pmod("line", _BUCKETS).alias("bucket")).agg(
        collect_list("line").alias("lines")
    )
    frequent_hashes = map_from_entries(collect_list(struct("bucket", "lines")))
    return materialize(
        buckets_df.groupBy("site").agg(frequent_hashes.alias("frequent"))
    )


def _is_frequent_line(line: Column, frequent_hashes: Column) -> Column:
    is_frequent = let(
        _line_hash(line),
        lambda key: array_contains(frequent_hashes[pmod(key, _BUCKETS)], key),
    )
    return coalesce(is_frequent, lit(False))


def _remove_frequent_lines(lines: Column, frequent_hashes: Column, text: str) -> Column:
    def restore_article_if_blank(retained_lines: Column) -> Column:
        is_blank = ~exists(retained_lines, lambda line: line.rlike(r"\S"))
        return when(is_blank & (length(text) >= _LEAST_ARTICLE_CHARS), lines).otherwise(
            retained_lines
        )

    def build_result(retained_lines: Column) -> Column:
        return struct(
            array_join(retained_lines, "\n").alias(text),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            coalesce(array_size(lines) - array_size(retained_lines), lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    return let(
        let(
            F.filter(lines, lambda line: ~_is_frequent_line(line, frequent_hashes)),
            restore_article_if_blank,
        ),
        build_result,
    )
