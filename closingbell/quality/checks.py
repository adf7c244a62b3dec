"""Table-level quality checks. Each is an aggregate expression, so a suite of any size runs in a single scan.

Thresholds are inclusive and apply to unrounded values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from closingbell.functions.numbers import format_fixed, share
from closingbell.functions.times import age_hours, timestamp_ntz_literal
from closingbell.sources.tables import (
    MARKET_SUMMARY,
    PRICE_COLUMNS,
    RAW_LISTINGS,
    RAW_PRICES,
    Table,
)

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


class Check(Protocol):
    def verdict(self, clock: dt.datetime) -> Column:
        """Return an aggregate expression over the checked rows, built with `make_verdict`."""


def make_verdict(
    column: str | None,
    check_type: str,
    status: Column,
    expected: str,
    actual: Column,
    **metrics: Column,
) -> Column:
    """Build a check's result struct. `column`, if set, prefixes the check name; `metrics` go into `details` as JSON."""
    details = (
        to_json(struct(*(value.alias(name) for name, value in metrics.items())))
        if metrics
        else lit("")
    )
    return struct(
        lit(f"{column}_{check_type}" if column else check_type).alias("check_name"),
        lit(check_type).alias("check_type"),
        status.alias("status"),
        lit(expected).alias("expected_value"),
        actual.cast("string").alias("actual_value"),
        details.alias("details"),
    )


@dataclass(frozen=True)
class RowCount:
    """Check that the table has at least `min_rows` rows."""

    min_rows: int

    def status(self, row_count: Column) -> Column:
        return when(row_count >= self.min_rows, PASS).otherwise(FAIL)

    def verdict(self, clock: dt.datetime) -> Column:
        row_count = count(lit(1))
        return make_verdict(
            None, "row_count", self.status(row_count), f">= {self.min_rows}", row_count
        )


@dataclass(frozen=True)
class NullRatio:
    """Check that a column's null ratio is at most `max_ratio`. An empty table passes, and "" is not null."""

    column: str
    max_ratio: float = 0.1

    def status(self, ratio: Column) -> Column:
        return when(ratio <= self.max_ratio, PASS).otherwise(FAIL)

    def verdict(self, clock: dt.datetime) -> Column:
        ratio = share(count_if(isnull(self.column)), count(lit(1)))
        expected = f"<= {self.max_ratio}"
        return make_verdict(
            self.column,
            "null_ratio",
            self.status(ratio),
            expected,
            format_fixed(ratio, 4),
        )


@dataclass(frozen=True)
class Freshness:
    """Check that a column's latest date or time is within `max_age_hours`. Stale data only warns; no data fails."""

    column: str
    max_age_hours: float = 48

    def status(self, age: Column) -> Column:
        return (
            when(age.isNull(), FAIL)
            .when(age <= self.max_age_hours, PASS)
            .otherwise(WARN)
        )

    @staticmethod
    def describe(age: Column) -> Column:
        return coalesce(concat(format_fixed(age, 1), lit("h")), lit("no data"))

    def verdict(self, clock: dt.datetime) -> Column:
        age = age_hours(F.max(self.column), clock)
        return make_verdict(
            None,
            "freshness",
            self.status(age),
            f"<= {self.max_age_hours}h",
            self.describe(age),
        )


@dataclass(frozen=True)
class ValueRange:
    """Check that a column's values are within bounds, ignoring nulls. The actual value is the out-of-range count."""

    column: str
    low: int
    high: int

    def verdict(self, clock: dt.datetime) -> Column:
        value = col(self.column)
        too_low = count_if(value < self.low)
        too_high = count_if(value > self.high)
        return make_verdict(
            self.column,
            "value_range",
            when(too_low + too_high == 0, PASS).otherwise(FAIL),
            f"0 outside [{self.low}, {self.high}]",
            too_low + too_high,
            too_low=too_low,
            too_high=too_high,
            min_value=F.min(value),
            max_value=F.max(value),
        )


@dataclass(frozen=True)
class NotNull:
    """Check that a column has no nulls. The actual value is the null count."""

    column: str

    def verdict(self, clock: dt.datetime) -> Column:
        nulls = count_if(isnull(self.column))
        return make_verdict(
            self.column, "not_null", when(nulls == 0, PASS).otherwise(FAIL), "0", nulls
        )


@dataclass(frozen=True)
class UniqueKey:
    """Check that the key is unique. The actual value counts duplicate rows beyond the first for each key."""

    columns: Sequence[str]

    def verdict(self, clock: dt.datetime) -> Column:
        duplicates = count(lit(1)) - count_distinct(struct(*self.columns))
        return make_verdict(
            None,
            "unique_key",
            when(duplicates == 0, PASS).otherwise(FAIL),
            "0",
            duplicates,
        )


@dataclass(frozen=True)
class CheckSuite:
    """The checks to run on one table."""

    table: Table
    checks: Sequence[Check]

    def verdicts(self, df: DataFrame, clock: dt.datetime) -> DataFrame:
        """Return one row per check, with the quality log's columns except `id`."""
        results = df.agg(
            array(*(check.verdict(clock) for check in self.checks)).alias("results")
        )
        return results.select(inline("results")).select(
            concat(lit(f"{self.table.name}_"), "check_name").alias("check_name"),
            lit(self.table.name).alias("table_name"),
            "check_type",
            "status",
            "expected_value",
            "actual_value",
            "details",
            timestamp_ntz_literal(clock).alias("checked_at"),
        )


def null_ratio_suite(table: Table) -> CheckSuite:
    """Build a suite that checks the null ratio of every column in a table."""
    return CheckSuite(table, [NullRatio(column) for column in table.columns])


def constraint_suite(table: Table) -> CheckSuite:
    """Build a suite for a table's unique key and not-null constraints, which Parquet doesn't enforce."""
    return CheckSuite(table, [UniqueKey(table.key), *map(NotNull, table.required)])


LISTING_ROW_COUNT_CHECK = RowCount(100)
PRICE_ROW_COUNT_CHECK = RowCount(10)
CLOSE_NULL_RATIO_CHECK = NullRatio("close")

LISTING_SUITE = CheckSuite(
    RAW_LISTINGS,
    (LISTING_ROW_COUNT_CHECK, NullRatio("stock_name"), NullRatio("market_type")),
)
PRICE_SUITE = CheckSuite(
    RAW_PRICES,
    (PRICE_ROW_COUNT_CHECK, CLOSE_NULL_RATIO_CHECK, Freshness("ingested_at")),
)
SUMMARY_SUITE = CheckSuite(MARKET_SUMMARY, (RowCount(1),))
PRICE_RANGE_SUITE = CheckSuite(
    RAW_PRICES,
    (
        *(ValueRange(name, 1, 10**7) for name in PRICE_COLUMNS),
        ValueRange("volume", 0, 10**11),
    ),
)
