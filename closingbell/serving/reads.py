"""Read queries. Each applies a filter and a top-k to a mart, and returns records with decimals cast to doubles."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_first, when

from closingbell.marts.stocks import top_stocks_by_market_cap
from closingbell.sources.tables import (
    DIM_STOCK,
    FACT_DAILY_PRICE,
    MARKET_SUMMARY,
    QUALITY_LOG,
    Table,
)


@dataclass(frozen=True)
class RowLimit:
    """Default and maximum row limits for a read query."""

    default: int
    maximum: int

    def checked(self, limit: int | None) -> int:
        if limit is None:
            return self.default
        if not 1 <= limit <= self.maximum:
            raise ValueError(f"limit must be from 1 to {self.maximum}, not {limit}")
        return limit

    def applied(self, limit: Column) -> Column:
        """Validate a column of limits like `checked`, but return null for out-of-range values."""
        return when(limit.isNull(), self.default).when(
            limit.between(1, self.maximum), limit
        )


ROW_LIMITS = {
    "stocks": RowLimit(50, 500),
    "prices": RowLimit(30, 365),
    "summary": RowLimit(10, 100),
    "logs": RowLimit(20, 100),
}


def get_incomplete_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that read queries exclude for a missing required field."""
    return df.filter(~table.is_complete())


def to_response_records(df: DataFrame, table: Table) -> DataFrame:
    """Drop incomplete rows and conform the rest to the response schema."""
    return table.as_served.conform(df.filter(table.is_complete()))


def list_stocks(
    dimension: DataFrame, market_type: str | None = None, limit: int | None = None
) -> DataFrame:
    """Return the top stocks by market cap, optionally filtered by market."""
    stocks = _apply_optional_filter(
        to_response_records(dimension, DIM_STOCK), "market_type", market_type
    )
    return top_stocks_by_market_cap(stocks, ROW_LIMITS["stocks"].checked(limit))


def get_stock(dimension: DataFrame, stock_code: str) -> DataFrame:
    """Return a stock's record, or an empty DataFrame for an unknown code."""
    return to_response_records(dimension, DIM_STOCK).filter(
        col("stock_code") == stock_code
    )


def stock_prices(
    fact: DataFrame,
    stock_code: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return a stock's latest bars within optional, inclusive date bounds."""
    bars = to_response_records(fact, FACT_DAILY_PRICE).filter(
        col("stock_code") == stock_code
    )
    if start_date is not None:
        bars = bars.filter(col("trade_date") >= start_date)
    if end_date is not None:
        bars = bars.filter(col("trade_date") <= end_date)
    return bars.orderBy(desc("trade_date")).limit(ROW_LIMITS["prices"].checked(limit))


def recent_market_summary(
    summary: DataFrame, market_type: str | None = None, limit: int | None = None
) -> DataFrame:
    """Return the latest summary rows, optionally filtered by market. The limit counts rows, not dates."""
    records = _apply_optional_filter(
        to_response_records(summary, MARKET_SUMMARY), "market_type", market_type
    )
    return records.orderBy(desc("trade_date"), "market_type").limit(
        ROW_LIMITS["summary"].checked(limit)
    )


def quality_logs(
    quality_log: DataFrame, status: str | None = None, limit: int | None = None
) -> DataFrame:
    """Return the latest check results, optionally filtered by status. Null timestamps sort first."""
    results = _apply_optional_filter(
        to_response_records(quality_log, QUALITY_LOG), "status", status
    )
    return results.orderBy(desc_nulls_first("checked_at"), desc("id")).limit(
        ROW_LIMITS["logs"].checked(limit)
    )


def _apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Filter on exact equality; None and "" mean no filter."""
    return df.filter(col(column) == value) if value else df
