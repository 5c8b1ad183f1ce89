"""Compare generic operators with brute-force results, using skewed keys and large-table execution plans."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from ledgermart import schemas
from ledgermart.analytics.statements import account_statement
from ledgermart.functions.sql import literal
from ledgermart.operators.dedup import latest_first, rank_duplicates
from ledgermart.operators.joins import left_join_many_to_many, lookup
from ledgermart.operators.ordering import split_skewed_groups
from ledgermart.operators.sizes import fits_broadcast
from ledgermart.operators.temporal import VersionColumns, build_timeline
from ledgermart.periods import Period
from tests.helpers import (
    assert_same_rows,
    day,
    create_df,
    get_largest_partition_share,
    collect_rows,
)

PERIOD = Period(day("2018-01-01"), day("2018-02-10"))


def test_timeline_selects_latest_valid_version_per_day(spark):
    rng = random.Random(6)
    versions = [(None, PERIOD.first, None), (0, None, None)]
    for key, span in enumerate([1, 3, 8, 20, 60] * 20):
        for offset in rng.sample(range(-15, 50), rng.randint(1, 20)):
            start = PERIOD.first + timedelta(offset)
            versions.append(
                (
                    key,
                    start,
                    (
                        None
                        if rng.random() < 0.1
                        else start + timedelta(rng.randint(-2, span))
                    ),
                )
            )
    expected = [
        (key, as_of, max(starts))
        for key in range(100)
        for as_of in PERIOD.days()
        if (
            starts := [
                start
                for k, start, end in versions
                if k == key and start and start <= as_of <= (end or as_of)
            ]
        )
    ]
    versions_df = spark.createDataFrame(versions, "key int, first date, last date")
    intervals_df = build_timeline(
        versions_df, VersionColumns("key", "first", "last"), ["first"], PERIOD
    )
    assert_same_rows(
        intervals_df.selectExpr(
            "key", "explode(sequence(valid_from, valid_to))", "first"
        ),
        expected,
    )


def test_only_small_dimensions_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(1_000), copies=10_000)
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("busy_key", ["7", "NULL"])
def test_lookup_distributes_skewed_key(spark, as_if_large, busy_key):
    facts_df = spark.range(30_000, numPartitions=40).selectExpr(
        "id", f"if(id % 2 = 0, {busy_key}, id % 500) AS key"
    )
    dimension_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(facts_df, dimension_df, ["key"])
    assert_same_rows(
        joined_df, facts_df.join(dimension_df, "key", "left").select(*joined_df.columns)
    )
    assert get_largest_partition_share(joined_df) < 0.3


def test_left_join_distributes_skewed_keys_on_either_side(spark, as_if_large):
    left_df = spark.range(9_000, numPartitions=30).selectExpr(
        "id AS a", "if(id % 3 = 0, 1, nullif(id, 5)) AS key"
    )
    right_df = spark.range(20_000, numPartitions=30).selectExpr(
        "id AS b", "if(id % 2 = 0, 2, nullif(id, 7)) AS key"
    )
    joined_df = left_join_many_to_many(left_df, right_df, ["key"])
    assert_same_rows(
        joined_df, left_df.join(right_df, "key", "left").select(*joined_df.columns)
    )
    assert get_largest_partition_share(joined_df) < 0.3


def test_duplicate_heavy_group_is_split_into_ordered_buckets(spark, as_if_large):
    df = spark.range(8_000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 4000) AS value"
    )
    rows = collect_rows(
        split_skewed_groups(df.selectExpr("*", "1 AS key"), ["key"], ["value"]).drop(
            "key"
        )
    )
    assert [bucket for _, bucket in sorted(rows)] == sorted(
        bucket for _, bucket in rows
    )
    assert max(Counter(bucket for _, bucket in rows).values()) < 0.25 * len(rows)


def test_skewed_key_is_ranked_across_partitions(spark, as_if_large):
    df = spark.range(6_000).selectExpr(
        "id",
        "if(id % 2 = 0, -1, nullif(id DIV 3, 0)) AS key",
        "date_add('2018-01-01', int(nullif(id % 7, 3))) AS until",
    )
    sorted_rows = sorted(
        collect_rows(df),
        key=lambda row: (
            row[2] is not None,
            row[2] and -row[2].toordinal() or 0,
            row[0],
        ),
    )
    key_counts = Counter(key for _, key, _ in sorted_rows)
    rank_by_key = Counter()
    expected = []
    for row in sorted_rows:
        rank_by_key[row[1]] += 1
        if row[1] is not None and key_counts[row[1]] > 1:
            expected.append((*row, rank_by_key[row[1]]))
    assert_same_rows(
        rank_duplicates(df, ["key"], [*latest_first("until"), "id"]), expected
    )


def test_statement_running_balance_handles_identical_same_day_postings(
    spark, as_if_large
):
    postings_df = spark.range(4_000, numPartitions=16).selectExpr(
        f"{literal(PERIOD.first)} AS oper_date",
        "1L AS credit_account_rk",
        "2L AS debet_account_rk",
        "3D AS credit_amount",
        "3D AS debet_amount",
    )
    accounts_df = create_df(
        spark,
        schemas.ACCOUNTS,
        [(PERIOD.first, PERIOD.last, 1, "4" * 20, "П", 1, "810")],
    )
    opening_df = create_df(spark, schemas.BALANCES, [(PERIOD.eve, 1, 10, 10)])
    statement_df = account_statement(
        postings_df, accounts_df, opening_df, PERIOD
    ).select("entry_no", "balance_after")
    assert_same_rows(statement_df, [(n, 10 + 3 * n) for n in range(1, 4_001)])


def test_literal_round_trips_special_characters(spark):
    strings = [
        "",
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "two\nlines",
        "Пассив",
        "'; --",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings
