"""Tests that sketches stay within their error bounds and models outperform their baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from ledgermart import schemas
from ledgermart.marts.legs import valued_postings
from ledgermart.models.anomalies import score_posting_anomalies
from ledgermart.plans import estimates
from ledgermart.plans.ledger_sql import build_query
from tests.helpers import (
    day,
    create_df,
    get_largest_partition_share,
    read_table,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return f"{data_root}/sf0.01"


def get_exact_results(sql, data_dir, num_key_columns):
    return index_by_key(run_sql(build_query(sql), data_dir)[1], num_key_columns)


def index_by_key(rows, num_key_columns):
    values_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_column_profile(spark, odd_dir):
    actual = index_by_key(
        collect_rows(estimates.detail_layer_profile(spark, odd_dir)), 2
    )
    assert len(actual) == sum(len(table.columns) for table in schemas.DETAIL_TABLES)
    for table in schemas.DETAIL_TABLES:
        rows = read_table(odd_dir, table)
        for name in table.columns:
            values = [str(row[name]) for row in rows if row[name] is not None]
            distinct_count = pytest.approx(
                len(set(values)), rel=0.05, abs=2 if values else 0
            )
            assert actual[table.name, name] == (
                len(rows),
                len(rows) - len(values),
                distinct_count,
            )


def test_active_accounts(spark, larger_dir):
    sql = """SELECT grain, CAST(date_trunc(grain, oper_date) AS DATE), ledger_account,
        count(*), count(DISTINCT account_rk)
        FROM legs, unnest(['day', 'month', 'quarter']) grains(grain) WHERE booked GROUP BY ALL"""
    expected = {
        key: (leg_count, pytest.approx(n, rel=0.05, abs=2))
        for key, (leg_count, n) in get_exact_results(sql, larger_dir, 3).items()
    }
    assert (
        index_by_key(
            collect_rows(estimates.approx_active_accounts(spark, larger_dir)), 3
        )
        == expected
    )


@pytest.mark.parametrize("folder", ["odd_dir", "larger_dir"])
def test_quantiles_are_observed_amounts_within_rank_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sql = """SELECT ledger_account, side, list(amount_rub ORDER BY amount_rub) FROM legs
        WHERE booked AND amount_rub IS NOT NULL GROUP BY ALL"""
    actual = index_by_key(
        collect_rows(estimates.approx_amount_quantiles(spark, folder)), 2
    )
    expected = get_exact_results(sql, folder, 2)
    assert actual.keys() == expected.keys()
    for key, (amounts,) in expected.items():
        n, min_amount, *quantiles, max_amount = actual[key]
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(abs(rank - probability * n) <= 0.001 * n + 1 for rank in ranks)


def test_finds_busiest_accounts_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    pairs = [
        (n % 7 if n % 3 == 0 else 100 + n, 10 + n % 40 if n % 6 == 0 else 10**6 + n)
        for n in range(60_000)
    ]
    data_dir = write_tables(
        tmp_path, {schemas.POSTINGS: [(day("2018-01-01"), *pair) for pair in pairs]}
    )
    leg_counts = Counter(account for pair in pairs for account in pair)
    actual = index_by_key(
        collect_rows(estimates.approx_busiest_accounts(spark, data_dir)), 1
    )
    assert {
        (account,)
        for account, n in leg_counts.most_common(100)
        if n >= 0.002 * leg_counts.total()
    } <= actual.keys()
    for (account,), (estimate, total) in actual.items():
        assert total == leg_counts.total() and leg_counts[account] >= 0.001 * total
        assert estimate == pytest.approx(leg_counts[account], abs=0.001 * total)


def test_segments_have_low_within_cluster_variance(spark, larger_dir):
    sql = """SELECT account_rk, count(*) FILTER (side = 'debet'), count(*) FILTER (side = 'credit'),
        count(DISTINCT oper_date), coalesce(avg(abs(amount_rub)), 0) FROM legs WHERE booked GROUP BY ALL"""
    actual = index_by_key(
        collect_rows(estimates.account_segments(spark, larger_dir)), 1
    )
    expected = get_exact_results(sql, larger_dir, 1)
    assert {key: row[:4] for key, row in actual.items()} == {
        key: pytest.approx(row) for key, row in expected.items()
    }
    matrix = np.array(list(actual.values()))
    features, labels = np.log1p(matrix[:, :4]), matrix[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    squared_distances = np.array(
        [
            ((features - features[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert np.choose(labels, squared_distances).sum() <= 0.35 * (features**2).sum()


def test_holiday_uptake_meets_holdout_auc_without_label_leakage(
    spark, larger_dir, tmp_path
):
    actual = index_by_key(
        collect_rows(estimates.holiday_uptake_model(spark, larger_dir)), 2
    )
    deals, holidays = (
        read_table(larger_dir, table) for table in (schemas.DEALS, schemas.HOLIDAYS)
    )
    version_keys, holiday_keys = (
        {(row["deal_rk"], row["effective_from_date"]) for row in rows}
        for rows in (deals, holidays)
    )
    labels = {
        key: key in holiday_keys
        for key in version_keys
        if None not in key and key[1].year >= 2018
    }
    assert {key: label for key, (label, _) in actual.items()} == labels
    positive_scores, negative_scores = (
        np.array([p for label, p in actual.values() if label is target_label])
        for target_label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65

    train_holidays = [
        row
        for row in holidays
        if (row["deal_rk"], row["effective_from_date"]) not in labels
    ]
    masked_dir = write_tables(
        tmp_path, {schemas.DEALS: deals, schemas.HOLIDAYS: train_holidays}
    )
    masked_results = index_by_key(
        collect_rows(estimates.holiday_uptake_model(spark, masked_dir)), 2
    )
    assert masked_results == {
        key: (False, pytest.approx(probability))
        for key, (_, probability) in actual.items()
    }


def test_forecast_beats_mean_baseline_without_holdout_leakage(
    spark, larger_dir, tmp_path
):
    actual = index_by_key(
        collect_rows(estimates.turnover_forecast(spark, larger_dir)), 2
    )
    sql = """SELECT ledger_account, oper_date, coalesce(sum(amount_rub), 0) FROM legs
        WHERE booked AND side = 'debet' GROUP BY ALL"""
    daily_turnover = get_exact_results(sql, larger_dir, 2)
    train_totals = Counter()
    for (ledger, oper_date), (value,) in daily_turnover.items():
        if day("2018-01-01") <= oper_date < day("2018-03-01"):
            train_totals[ledger] += value
    holdout_keys = [
        (ledger, day("2018-03-01") + timedelta(n))
        for ledger in train_totals
        for n in range(31)
    ]
    expected = {
        key: (
            *daily_turnover.get(key, (0,)),
            pytest.approx(float(train_totals[key[0]]) / 59),
        )
        for key in holdout_keys
    }
    assert {key: row[:2] for key, row in actual.items()} == expected
    observed, baseline, forecast = np.array(list(actual.values()), dtype=float).T
    assert abs(forecast - observed).sum() <= 0.9 * abs(baseline - observed).sum()

    tables = {
        table: read_table(larger_dir, table)
        for table in (schemas.POSTINGS, schemas.ACCOUNTS, schemas.RATES)
    }
    tables[schemas.POSTINGS] = [
        row for row in tables[schemas.POSTINGS] if row["oper_date"] < day("2018-03-01")
    ]
    masked_results = index_by_key(
        collect_rows(
            estimates.turnover_forecast(spark, write_tables(tmp_path, tables))
        ),
        2,
    )
    assert {key: row[2] for key, row in masked_results.items()} == pytest.approx(
        {key: row[2] for key, row in actual.items()}
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    monday = day("2018-01-01")
    normal_postings = [
        (
            monday + timedelta(7 * (n % 9) + n % 5),
            50 + n % 4,
            n % 3,
            *[100.0 + n % 40] * 2,
        )
        for n in range(900)
    ]
    anomalies = {
        (monday, 50, 0, 120.0, 90_000.0): ("amount", "debet"),
        (monday, 53, 0, 9e9, None): ("amount", "credit"),
        (monday, 52, 0, -120.0, 120.0): ("reversal", "credit"),
        (monday + timedelta(6), 51, 1, 120.0, 120.0): ("weekday", "debet"),
        (monday, 999, 2, 120.0, 120.0): ("counterparty", "debet"),
    }
    edge_cases = [
        (monday, 50, 0, None, None),
        (monday, 50, 1, 120.0, float("nan")),
        (monday, 77, 77, 120.0, 120.0),
    ]
    postings_df = create_df(
        spark, schemas.POSTINGS, [*normal_postings, *anomalies, *edge_cases]
    )
    valued_df = valued_postings(
        postings_df,
        create_df(spark, schemas.ACCOUNTS, []),
        create_df(spark, schemas.RATES, []),
    )
    scored_rows = sorted(
        score_posting_anomalies(valued_df).collect(), key=lambda row: -row.anomaly_score
    )
    assert len(scored_rows) == postings_df.count() and all(
        0 <= row.anomaly_score < float("inf") for row in scored_rows
    )
    actual = {
        (r.oper_date, r.credit_account_rk, r.debet_account_rk): (
            r.main_reason,
            r.main_side,
        )
        for r in scored_rows[:5]
    }
    assert (
        actual == {posting[:3]: cause for posting, cause in anomalies.items()}
        and scored_rows[0].credit_amount == 9e9
    )


def test_scoring_materializes_postings_once_and_handles_skewed_account_pair(
    spark, as_if_large, writes, tmp_path
):
    pairs = (
        [(1, 2)] * 6_000
        + [(1, n % 700) for n in range(1_000)]
        + [(n % 31, n % 97) for n in range(4_000)]
    )
    rows = [
        (day("2018-01-01") + timedelta(n % 60), *pair, n / 4, n / 4)
        for n, pair in enumerate(pairs)
    ]
    scored_df = estimates.posting_anomaly_scores(
        spark, write_tables(tmp_path, {schemas.POSTINGS: rows})
    )
    assert sum("oper_date" in write.columns for write in writes) == 1

    pair_counts, novelty = Counter(pairs), {}
    for side in (0, 1):
        singleton_counts = Counter(
            pair[side] for pair, count in pair_counts.items() if count == 1
        )
        posting_counts = Counter(pair[side] for pair in pairs)
        novelty |= {
            (side, account): np.log(n / max(singleton_counts[account], 1))
            for account, n in posting_counts.items()
        }
    actual = sorted(
        collect_rows(
            scored_df.select(
                "credit_account_rk", "debet_account_rk", "counterparty_surprise"
            )
        )
    )
    assert actual == [
        (a, b, pytest.approx(max(novelty[0, a], novelty[1, b]) / pair_counts[a, b]))
        for a, b in sorted(pairs)
    ]
    assert get_largest_partition_share(scored_df.filter("anomaly_score >= 0")) < 0.4
