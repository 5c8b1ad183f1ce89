"""The ledger mart pipeline, computed on demand from one set of detail tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgermart.marts import balances, form_101, legacy, legs, turnover
from ledgermart.periods import ALL_TIME, Period
from ledgermart.schemas import (
    ACCOUNTS,
    CHART_OF_ACCOUNTS,
    POSTINGS,
    RATES,
    REPORTED_BALANCES,
)
from ledgermart.sources.scratch import materialize
from ledgermart.sources.snapshot import TableSourceLike, TableSource, open_tables


@dataclass(frozen=True)
class DetailLayer:
    """Read access to the detail tables of a snapshot or warehouse."""

    tables: TableSource

    @classmethod
    def at(cls, spark: SparkSession, source: TableSourceLike) -> Self:
        return cls(open_tables(spark, source))

    @property
    def postings(self) -> DataFrame:
        return self.tables.read(POSTINGS)

    @property
    def accounts(self) -> DataFrame:
        return self.tables.read(ACCOUNTS)

    @property
    def rates(self) -> DataFrame:
        return self.tables.read(RATES)

    @property
    def chart(self) -> DataFrame:
        return self.tables.read(CHART_OF_ACCOUNTS)

    @property
    def reported(self) -> DataFrame:
        return self.tables.read(REPORTED_BALANCES)


class Ledger(DetailLayer):
    """Builds the ledger marts. A period always opens with the balances reported for the preceding day."""

    def legs(
        self, period: Period = ALL_TIME, sides: Sequence[str] = legs.SIDES
    ) -> DataFrame:
        return legs.build_posting_legs(
            self.postings, self.accounts, self.rates, period, sides
        )

    def valued_postings(self) -> DataFrame:
        return legs.valued_postings(self.postings, self.accounts, self.rates)

    def turnover(self, period: Period | None = None) -> DataFrame:
        return turnover.account_turnover(
            self.postings, self.accounts, self.rates, period
        )

    def opening(self, day: date) -> DataFrame:
        return balances.compute_opening_balance(
            self.reported, self.accounts, self.rates, day
        )

    def steps(self, period: Period) -> DataFrame:
        return balances.drop_opening_intervals(self.steps_with_opening(period), period)

    def steps_with_opening(self, period: Period) -> DataFrame:
        return balances.compute_intervals_from_postings(
            self.postings, self.reported, self.accounts, self.rates, period
        )

    def daily_balances(self, period: Period) -> DataFrame:
        return balances.expand_to_daily_balances(self.steps(period))

    def account_figures(self, months: Sequence[Period]) -> DataFrame:
        period = Period(min(months).first, max(months).last)
        classified_accounts = form_101.classify_accounts(self.accounts, months)
        return form_101.compute_figures_from_intervals(
            classified_accounts, self.steps_with_opening(period), months
        )

    def ledger_figures(self, months: Sequence[Period]) -> DataFrame:
        return form_101.ledger_figures(self.account_figures(months), self.chart, months)

    def form_101(self, months: Sequence[Period]) -> DataFrame:
        return form_101.to_report_layout(self.ledger_figures(months))


class LegacyLedger(DetailLayer):
    """Builds the ledger marts, reproducing the legacy system's bugs."""

    def turnover(self, period: Period | None = None) -> DataFrame:
        return legacy.compute_account_turnover(
            self.postings, self.accounts, self.rates, period
        )

    def opening(self, day: date) -> DataFrame:
        return legacy.opening_balance(self.reported, self.accounts, self.rates, day)

    def steps(self, period: Period) -> DataFrame:
        return legacy.balance_steps(
            self.accounts, self.opening(period.eve), self.turnover(period), period
        )

    def daily_balances(self, period: Period) -> DataFrame:
        return balances.expand_to_daily_balances(self.steps(period))

    def form_101(self, month: Period) -> DataFrame:
        opening = self.opening(month.eve)
        legacy_turnover = materialize(self.turnover(month))
        closing = balances.get_balances_on_dates(
            legacy.balance_steps(self.accounts, opening, legacy_turnover, month),
            [month.last],
        )
        return legacy.form_101(
            self.accounts, self.chart, opening, closing, legacy_turnover, month
        )
