"""Point-in-time lookups, timelines and date range joins for versioned (SCD Type 2) tables.

A version is *valid* from its start date to its end date, inclusive. A null end date is open-ended, and a version
with a null start date is never valid. Among a key's versions valid on a day, the latest to start is *in force*.

These operators expect at most one version per key and start date, so every per-key window partition
is bounded by the number of calendar days, regardless of table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgermart.functions.sql import (
    preceding_window,
    comma_join,
    literal,
    over,
    cumulative_window,
)
from ledgermart.operators.joins import join_where, salted_join
from ledgermart.operators.sizes import count_fits_broadcast, fits_broadcast
from ledgermart.periods import ALL_TIME, Period

_CALENDAR_SLICES = 128


@dataclass(frozen=True)
class VersionColumns:
    """Names of the key, start date and end date columns of a versioned table."""

    key: str
    start: str
    end: str

    def valid_during(self, period: Period) -> str:
        """Return a SQL predicate matching versions valid on at least one day of ``period``."""
        return self.valid_between(literal(period.first), literal(period.last))

    def valid_between(self, first: str, last: str) -> str:
        start, end = self.start, self.end
        return f"({start} <= {last} AND ({end} IS NULL OR {end} >= {first} AND {end} >= {start}))"


def interval_contains(date_col: str) -> str:
    """Return a join condition that checks whether ``date_col`` falls within a timeline interval."""
    return f"{date_col} >= valid_from AND {date_col} <= valid_to"


def get_date_span(rows: DataFrame, date_col: str) -> Period:
    """Return the period from the minimum to the maximum of ``date_col``, used to clip timelines before a join."""
    first, last = rows.selectExpr(f"min({date_col})", f"max({date_col})").first()
    return Period(first, last) if first else Period.of_day(date.max)


def get_versions_valid_at(
    rows: DataFrame, version_cols: VersionColumns, day: date
) -> DataFrame:
    """Return the versions valid on ``day``, flagging each key's latest-starting version as ``in_force``."""
    latest_first = over([version_cols.key], f"{version_cols.start} DESC")
    valid = rows.filter(version_cols.valid_during(Period.of_day(day)))
    return valid.selectExpr("*", f"row_number() {latest_first} = 1 AS in_force")


def get_versions_in_force(
    rows: DataFrame, version_cols: VersionColumns, day: date
) -> DataFrame:
    return (
        get_versions_valid_at(rows, version_cols, day)
        .filter("in_force")
        .drop("in_force")
    )


def get_latest_per_period(
    rows: DataFrame, version_cols: VersionColumns, periods: Sequence[Period]
) -> DataFrame:
    """Return each key's latest-starting version that overlaps each period (``from_date``, ``to_date``)."""
    bounds = comma_join(
        f"struct({literal(p.first)} AS from_date, {literal(p.last)} AS to_date)"
        for p in periods
    )
    latest_first = over([version_cols.key, "from_date"], f"{version_cols.start} DESC")
    return (
        rows.selectExpr("*", f"inline(array({bounds}))")
        .filter(version_cols.valid_between("from_date", "to_date"))
        .selectExpr("*", f"row_number() {latest_first} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def build_timeline(
    rows: DataFrame,
    version_cols: VersionColumns,
    attributes: Sequence[str],
    period: Period = ALL_TIME,
) -> DataFrame:
    """Resolve overlapping versions into disjoint intervals, clipped to ``period``.

    Returns the key, ``valid_from``, ``valid_to`` and the ``attributes`` (SQL expressions) in force during
    each interval, so a join by date matches at most one row. A version is in force until the next one starts.
    If it ends earlier, the gap is filled by older versions that are still valid, newest first.
    """
    key, start = version_cols.key, version_cols.start
    first = literal(period.first)
    last = literal(period.last)
    if period.length == 1:
        in_force = get_versions_in_force(
            rows.filter(f"{key} IS NOT NULL"), version_cols, period.first
        )
        return in_force.selectExpr(
            key, f"{first} AS valid_from", f"{last} AS valid_to", *attributes
        )
    version_window = over([key], start)
    clipped = rows.filter(
        f"{key} IS NOT NULL AND {version_cols.valid_during(period)}"
    ).selectExpr(
        key,
        start,
        f"greatest({start}, {first}) AS _from",
        f"least({version_cols.end}, {last}) AS _to",
        f"struct({comma_join(attributes)}) AS _attributes",
    )
    flagged = clipped.selectExpr(
        "*",
        f"least(date_sub(lead(_from) {version_window}, 1), {last}) AS _until",
        f"_to > lead(_to) {version_window} AS _may_resume",
        f"_to >= max(_to) {cumulative_window([key], start)} AS _outlasts_earlier",
    )
    # A version that outlasts all earlier ones supersedes them, so start a new group there to keep the arrays small.
    grouped = flagged.selectExpr(
        "*", f"count_if(_outlasts_earlier) {cumulative_window([key], start)} AS _era"
    )
    fallback_versions = f"collect_list(if(_may_resume, struct(_to, _attributes), NULL)) {preceding_window([key, '_era'], start)}"
    covered_to = "element_at(done, -1).valid_to"
    base_interval = "array(struct(_from AS valid_from, least(_to, _until) AS valid_to, _attributes))"
    gap_filled_intervals = f"""aggregate(
        reverse(_waiting),
        {base_interval},
        (done, older) -> if(
            least(older._to, _until) > {covered_to},
            array_append(done, struct(
                date_add({covered_to}, 1) AS valid_from, least(older._to, _until) AS valid_to, older._attributes)),
            done))"""
    return (
        grouped.selectExpr("*", f"{fallback_versions} AS _waiting")
        .selectExpr(
            key,
            f"if(_to < _until, {gap_filled_intervals}, {base_interval}) AS _intervals",
        )
        .selectExpr(key, "inline_outer(_intervals)")
        .filter("valid_from <= valid_to")
        .selectExpr(key, "valid_from", "valid_to", "_attributes.*")
    )


def join_dense_timeline(
    facts: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    period: Period,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join facts dated within ``period`` to a timeline with many short intervals per key, such as rates.

    This is a binned range join: the date bin is part of the join key, so each fact is compared only with nearby
    intervals instead of its key's full history. A key's intervals are disjoint, so binning adds at most one
    row per key and bin. Falls back to ``salted_join`` if the timeline is too large to broadcast.
    """
    can_broadcast = fits_broadcast(
        intervals, copies=min(period.length, _CALENDAR_SLICES)
    )
    if period == ALL_TIME or not can_broadcast:
        agg_exprs = (
            "min(valid_from)",
            "max(valid_from)",
            f"count(*) + count(DISTINCT {key}) * {_CALENDAR_SLICES}",
        )
        first, last, max_rows = intervals.selectExpr(*agg_exprs).first()
        period, can_broadcast = (
            Period(first, last) if first else period
        ), count_fits_broadcast(intervals, max_rows)
    bin_days = math.ceil(period.length / _CALENDAR_SLICES)

    def to_bin(date_expr: str) -> str:
        return f"datediff(least({date_expr}, {literal(period.last)}), {literal(period.first)}) DIV {bin_days}"

    facts = facts.selectExpr("*", f"{to_bin(date_col)} AS _slice")
    binned_intervals = intervals.withColumnsRenamed(
        {"valid_from": "_from", "valid_to": "_to"}
    ).selectExpr(
        "*", f"explode(sequence({to_bin('_from')}, {to_bin('_to')})) AS _slice"
    )
    join_keys = [key, "_slice"]
    range_condition = f"{date_col} >= _from AND {date_col} <= _to"
    if can_broadcast:
        joined = join_where(
            facts, broadcast(binned_intervals), join_keys, "left", range_condition
        )
    else:
        joined = salted_join(
            facts,
            binned_intervals,
            join_keys,
            "left",
            range_condition,
            spread_by=spread_by,
        )
    return joined.drop("_slice", "_from", "_to")


def assign_spell_ids(
    intervals: DataFrame, key: str, unchanged: Sequence[str] = ()
) -> DataFrame:
    """Assign a ``spell`` ID to each key's contiguous ``from_date``-``to_date`` intervals (gaps and islands).

    Intervals that overlap or are adjacent, directly or transitively, share an ID. A new spell also starts
    when any column in ``unchanged`` differs from the previous interval.
    """
    is_contiguous = (
        f"datediff(from_date, max(to_date) {preceding_window([key], 'from_date')}) <= 1"
    )
    equality_checks = [
        f"{name} <=> lag({name}) {over([key], 'from_date')}" for name in unchanged
    ]
    flagged = intervals.selectExpr(
        "*",
        f"({' AND '.join([is_contiguous, *equality_checks])}) IS NOT TRUE AS _opens",
    )
    return flagged.selectExpr(
        "*", f"count_if(_opens) {cumulative_window([key], 'from_date')} AS spell"
    ).drop("_opens")
