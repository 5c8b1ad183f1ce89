"""Entry points for approximate aggregations and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import estimates
from ledgermart.marts.ledger import Ledger
from ledgermart.models import anomalies, forecast, holiday_uptake, segments
from ledgermart.periods import Period
from ledgermart.plans.dates import QUARTER
from ledgermart.schemas import ACCOUNTS, DEALS, DETAIL_TABLES, HOLIDAYS, POSTINGS
from ledgermart.sources.snapshot import TableSourceLike, open_tables


def detail_layer_profile(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column of the six detail tables."""
    return estimates.column_profile(
        {table.name: open_tables(spark, data).read(table) for table in DETAIL_TABLES}
    )


def approx_active_accounts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Estimate the number of accounts with postings per ledger account, by day, month and quarter."""
    return estimates.active_accounts(
        *map(open_tables(spark, data).read, (POSTINGS, ACCOUNTS))
    )


def approx_amount_quantiles(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute approximate percentiles of posting amounts per ledger account and side."""
    return estimates.amount_quantiles(Ledger.at(spark, data).legs())


def approx_busiest_accounts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.2% of all posting legs."""
    return estimates.busiest_accounts(open_tables(spark, data).read(POSTINGS))


def account_segments(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Cluster accounts into five segments by posting behaviour."""
    return segments.segment_accounts(Ledger.at(spark, data).legs())


def holiday_uptake_model(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Predict loan holiday probability for deal versions from the period's start onward, training on earlier ones."""
    deals, holidays = map(open_tables(spark, data).read, (DEALS, HOLIDAYS))
    return holiday_uptake.predict_holiday_uptake(deals, holidays, period.first)


def turnover_forecast(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Forecast daily debit turnover per ledger account for the period's last month from the preceding months."""
    last_month = period.months()[-1]
    training_period = Period(period.first, last_month.eve)
    debits = Ledger.at(spark, data).legs(
        Period(training_period.first, last_month.last), ["debet"]
    )
    return forecast.forecast_turnover(debits, training_period, last_month)


def posting_anomaly_scores(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute anomaly scores for each posting relative to its debit and credit accounts."""
    return anomalies.score_posting_anomalies(Ledger.at(spark, data).valued_postings())
