"""Account segmentation by posting behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgermart.functions.sql import columns, comma_join, literal
from ledgermart.sources.scratch import materialize_measured

FEATURES = ("debet_legs", "credit_legs", "active_days", "mean_rub")


def build_account_features(legs: DataFrame) -> DataFrame:
    """Aggregate booked legs per account into counts by side, active days and mean absolute rouble amount."""
    daily_stats = (
        legs.filter("booked")
        .groupBy("account_rk", "oper_date")
        .agg(
            *columns(
                "count_if(side = 'debet') AS debet_legs",
                "count_if(side = 'credit') AS credit_legs",
                "sum(abs(amount_rub)) AS size_sum",
                "count(amount_rub) AS sizes",
            )
        )
    )
    return daily_stats.groupBy("account_rk").agg(
        *columns(
            "sum(debet_legs) AS debet_legs",
            "sum(credit_legs) AS credit_legs",
            "count(*) AS active_days",
            "coalesce(try_divide(double(sum(size_sum)), sum(sizes)), 0) AS mean_rub",
        )
    )


def segment_accounts(
    legs: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return ``build_account_features`` with a ``segment`` assigned by k-means on standardised log features."""
    moments = [
        f"{moment}(log1p({name})) AS {moment}_{name}"
        for name in FEATURES
        for moment in ("avg", "stddev_pop")
    ]
    account_features, stats = materialize_measured(
        build_account_features(legs), "count(*) AS accounts", *moments
    )
    if not stats["accounts"]:
        return account_features.selectExpr("*", "0 AS segment")

    def standardise(name: str) -> str:
        mean = stats[f"avg_{name}"]
        stddev = stats[f"stddev_pop_{name}"]
        return (
            f"(log1p({name}) - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        )

    scaled = account_features.selectExpr(
        "*", f"array({comma_join(map(standardise, FEATURES))}) AS features"
    )
    vectors = scaled.select(array_to_vector("features").alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(vectors)
    distances = [
        " + ".join(
            f"pow(features[{axis}] - {literal(float(value))}, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in model.clusterCenters()
    ]
    with_distances = scaled.selectExpr(
        "*", f"array({comma_join(distances)}) AS distances"
    )
    return with_distances.selectExpr(
        *account_features.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )
