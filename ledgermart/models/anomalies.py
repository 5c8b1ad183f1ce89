"""Anomaly scoring of postings against the profiles of their debit and credit accounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgermart.functions.sql import columns, comma_join, literal, over
from ledgermart.marts.legs import SIDES
from ledgermart.operators.joins import salted_lookup_for_window, join_where
from ledgermart.operators.sizes import get_shuffle_partitions
from ledgermart.sources.scratch import materialize, materialize_measured

# Account profiles are smoothed with a bank-wide prior, weighted as this many postings.
_PRIOR_POSTINGS = 5
# Variance floor for log amounts, so a one-kopeck difference is not anomalous for an account with a fixed fee.
_MIN_VARIANCE = 0.01
_WEEKDAYS = range(7)
# Profile statistics are additive, so they roll up from account pairs to accounts to the whole bank.
_PROFILE_AGGREGATES = {
    "postings": "count(*)",
    "sizes": "count(size)",
    "size_sum": "sum(size)",
    "size_squares": "sum(size * size)",
    "reversals": "count_if(reverses)",
    **{f"on_weekday_{day}": f"count_if(weekday = {day})" for day in _WEEKDAYS},
}
_SCORE_COMPONENTS = ("amount", "reversal", "weekday", "counterparty")
_ACCOUNT_PAIR_KEY = [f"{side}_account_rk" for side in SIDES]
_POSTING_COLUMNS = [
    "oper_date",
    *_ACCOUNT_PAIR_KEY,
    *(f"{side}_amount{unit}" for unit in ("", "_rub") for side in SIDES),
]
# Surprisal of a new counterparty for the account (Good-Turing estimate).
_NOVELTY_SCORE = "ln(postings / greatest(one_off_partners, 1))"
_SALT_HASH = "xxhash64(spark_partition_id(), oper_date, debet_amount, credit_amount)"


def score_posting_anomalies(valued_postings: DataFrame) -> DataFrame:
    """Return each posting's ``anomaly_score`` and components; ``main_side`` and ``main_reason`` identify the largest.

    Each component is a surprisal in nats under the account's profile for that side: a log-normal amount, a reversal
    rate, a weekday distribution, and a new-counterparty rate, so new counterparties score low for accounts that
    routinely have them. Each component takes the maximum of the two sides. Amount, sign and weekday use
    leave-one-out statistics, so an outlier cannot mask itself.
    """
    postings, metrics = materialize_measured(
        valued_postings.selectExpr(*_POSTING_COLUMNS), "count(*) AS postings"
    )
    skew_threshold = max(
        1, metrics["postings"] // (2 * get_shuffle_partitions(postings.sparkSession))
    )
    pair_counts = (
        postings.dropna(subset=_ACCOUNT_PAIR_KEY).groupBy(*_ACCOUNT_PAIR_KEY).count()
    )
    pairs = materialize(pair_counts.filter(f"count = 1 OR count > {skew_threshold}"))
    singleton_pairs = pairs.filter("count = 1")
    skewed_pairs = pairs.filter("count > 1").toDF(*_ACCOUNT_PAIR_KEY, "busy_postings")

    # The credit-side shuffle co-locates each pair's postings for counting. Only the few skewed pairs span partitions.
    scored = _with_surprisal_scores(
        postings, postings, singleton_pairs, "debet", _SALT_HASH
    ).drop("_salt")
    scored = join_where(scored, broadcast(skewed_pairs), _ACCOUNT_PAIR_KEY, "left")
    scored = _with_surprisal_scores(
        scored,
        postings,
        singleton_pairs,
        "credit",
        f"if(busy_postings IS NULL, 0, {_SALT_HASH})",
    )
    has_both_accounts = " AND ".join(
        f"{account_col} IS NOT NULL" for account_col in _ACCOUNT_PAIR_KEY
    )
    pair_count_expr = f"coalesce(busy_postings, sum(if({has_both_accounts}, 1, NULL)) {over([*_ACCOUNT_PAIR_KEY, '_salt'])})"
    scored = scored.selectExpr("*", f"{pair_count_expr} AS pair_postings").selectExpr(
        "*",
        *(
            f"{side}_novelty / pair_postings AS {side}_counterparty_surprise"
            for side in SIDES
        ),
    )
    component_exprs = [
        f"greatest(debet_{name}_surprise, credit_{name}_surprise) AS {name}_surprise"
        for name in _SCORE_COMPONENTS
    ]
    component_structs = comma_join(
        f"struct({side}_{component}_surprise AS surprise, '{side}' AS side, '{component}' AS aspect)"
        for side in SIDES
        for component in _SCORE_COMPONENTS
    )
    return scored.selectExpr(
        *_POSTING_COLUMNS, *component_exprs, f"greatest({component_structs}) AS main"
    ).selectExpr(
        "* EXCEPT (main)",
        f"{' + '.join(f'{component}_surprise' for component in _SCORE_COMPONENTS)} AS anomaly_score",
        "main.side AS main_side",
        "main.aspect AS main_reason",
    )


def _with_surprisal_scores(
    rows: DataFrame,
    postings: DataFrame,
    singleton_pairs: DataFrame,
    side: str,
    salt_expr: str,
) -> DataFrame:
    """Build account profiles for one ``side`` of ``postings`` and score ``rows`` against them.

    Rows of skewed accounts are salted by counterparty and ``salt_expr``.
    """
    account_col = f"{side}_account_rk"
    amount_col = f"{side}_amount_rub"
    features = (
        f"log1p(abs(double({amount_col}))) AS size",
        f"{amount_col} < 0 AS reverses",
        "weekday(oper_date) AS weekday",
    )
    agg_exprs = [f"{sql} AS {name}" for name, sql in _PROFILE_AGGREGATES.items()]
    singleton_counts = singleton_pairs.groupBy(account_col).agg(
        *columns("count(*) AS one_off_partners")
    )
    profiles, bank_stats = materialize_measured(
        postings.selectExpr("*", *features)
        .groupBy(account_col)
        .agg(*columns(*agg_exprs))
        .join(singleton_counts, account_col, "left"),
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _PROFILE_AGGREGATES),
    )
    surprisal_exprs = (
        _amount_surprisal(bank_stats),
        _reversal_surprisal(bank_stats),
        _weekday_surprisal(bank_stats),
    )
    joined = salted_lookup_for_window(
        rows, profiles, [account_col], postings, [*_ACCOUNT_PAIR_KEY, salt_expr]
    )
    return joined.selectExpr("*", *features).selectExpr(
        *rows.columns,
        "_salt",
        *(
            f"{sql} AS {side}_{component}_surprise"
            for component, sql in zip(_SCORE_COMPONENTS, surprisal_exprs)
        ),
        f"{_NOVELTY_SCORE} AS {side}_novelty",
    )


def _amount_surprisal(bank_stats: Mapping[str, float]) -> str:
    """Return SQL for half the squared z-score of the log amount, or 0 if the amount is null."""

    def build_smoothed_mean(sum_col: str, row_value: str) -> str:
        prior = literal(
            _PRIOR_POSTINGS * bank_stats[sum_col] / max(bank_stats["sizes"], 1)
        )
        return (
            f"(({sum_col} - {row_value} + {prior}) / (sizes - 1 + {_PRIOR_POSTINGS}))"
        )

    mean = build_smoothed_mean("size_sum", "size")
    variance = f"greatest({build_smoothed_mean('size_squares', 'size * size')} - pow({mean}, 2), {_MIN_VARIANCE})"
    return f"coalesce(pow(size - {mean}, 2) / (2 * {variance}), 0)"


def _reversal_surprisal(bank_stats: Mapping[str, float]) -> str:
    """Return SQL for the surprisal of a reversal (negative amount) on the account, or 0 for other postings."""
    prior = literal(
        _PRIOR_POSTINGS * (bank_stats["reversals"] + 1) / (bank_stats["sizes"] + 2)
    )
    return f"if(reverses, ln((sizes - 1 + {_PRIOR_POSTINGS}) / (reversals - 1 + {prior})), 0)"


def _weekday_surprisal(bank_stats: Mapping[str, float]) -> str:
    """Return SQL for the surprisal of the posting's weekday relative to the account's most frequent weekday."""

    def build_smoothed_count(day: int) -> str:
        share = (bank_stats[f"on_weekday_{day}"] + 1) / (
            bank_stats["postings"] + len(_WEEKDAYS)
        )
        return f"on_weekday_{day} - int(weekday = {day}) + {literal(_PRIOR_POSTINGS * share)}"

    counts = comma_join(map(build_smoothed_count, _WEEKDAYS))
    return f"ln(greatest({counts}) / get(array({counts}), weekday))"
