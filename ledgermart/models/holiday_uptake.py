"""Predict the probability that a new deal version has a repayment holiday."""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from ledgermart.functions.sql import columns, comma_join, literal
from ledgermart.schemas import DEALS
from ledgermart.sources.scratch import materialize_measured

# All features are categorical. Feature hashing needs no vocabulary and handles unseen values.
_FEATURES = {
    "product": "product_rk",
    "deal_type": "deal_type_cd",
    "size_band": "floor(log2(greatest(deal_sum, 1)))",
    "age_in_years": "datediff(effective_from_date, deal_start_date) DIV 365",
}
_HASH_BUCKETS = 4096


def label_deal_versions(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per deal version with its features and ``took_holiday`` label."""
    key = list(DEALS.key)
    features = comma_join(
        f"coalesce(string({expr}), '') AS {name}" for name, expr in _FEATURES.items()
    )
    versions = (
        deals.dropna(subset=key)
        .groupBy(*key)
        .agg(*columns(f"max(struct({features})) AS deal"))
    )
    holiday_flags = (
        holidays.dropna(subset=key).selectExpr(*key, "true AS taken").distinct()
    )
    return versions.join(holiday_flags, key, "left").selectExpr(
        *key, "taken IS NOT NULL AS took_holiday", "deal.*"
    )


def predict_holiday_uptake(
    deals: DataFrame, holidays: DataFrame, cut_off: date
) -> DataFrame:
    """Fit a logistic regression on versions before ``cut_off`` and predict the holiday ``probability`` for the rest."""
    before_cut_off = f"effective_from_date < {literal(cut_off)}"
    versions, train_counts = materialize_measured(
        label_deal_versions(deals, holidays),
        f"count_if({before_cut_off}) AS seen",
        f"count_if({before_cut_off} AND took_holiday) AS taken",
    )
    output_cols = [*DEALS.key, "took_holiday"]
    if train_counts["taken"] in (0, train_counts["seen"]):
        # The training set is empty or has a single class, so fall back to Laplace's rule of succession.
        prior = literal((train_counts["taken"] + 1) / (train_counts["seen"] + 2))
        return versions.filter(f"NOT {before_cut_off}").selectExpr(
            *output_cols, f"{prior} AS probability"
        )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    hashed = hasher.transform(versions)
    regression = LogisticRegression(
        regParam=5 / train_counts["seen"], standardization=False, maxIter=25, tol=1e-4
    )
    model = regression.fit(
        hashed.filter(before_cut_off).selectExpr(
            "features", "double(took_holiday) AS label"
        )
    )
    # Score in SQL because the fitted model references its session, which cannot be serialized to tasks.
    weights = f"from_json({literal(json.dumps(model.coefficients.toArray().tolist()))}, 'array<double>')"
    terms = f"zip_with(features.indices, features.values, (bucket, value) -> {weights}[bucket] * value)"
    log_odds = (
        f"aggregate({terms}, {literal(model.intercept)}, (sum, term) -> sum + term)"
    )
    new_versions = hashed.filter(f"NOT {before_cut_off}").withColumn(
        "features", unwrap_udt("features")
    )
    return new_versions.selectExpr(
        *output_cols, f"1 / (1 + exp(-{log_odds})) AS probability"
    )
