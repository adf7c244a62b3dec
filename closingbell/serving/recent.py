"""Fetch the latest market summary rows or stock prices, scanning only as many dates as needed."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, sort_array

from closingbell.functions.text import MARKET_NAMES_BY_CODE
from closingbell.marts.prices import newest_bars
from closingbell.marts.summary import market_summary
from closingbell.plans.restating import has_current_index
from closingbell.runtime import checkpoint_and_count, run_in_parallel
from closingbell.serving import reads
from closingbell.sources.tables import (
    FACT_DAILY_PRICE,
    MARKET_SUMMARY,
    STOCK_DATE_RANGES,
)
from closingbell.sources.warehouse import Warehouse


def compute_recent_summary(
    raw_prices: DataFrame,
    stocks: DataFrame,
    market_type: str | None,
    limit: int | None,
    as_of: dt.datetime,
) -> DataFrame:
    """Compute the result of `reads.recent_market_summary` directly from `raw_prices` and `stocks`.

    Scans backwards, starting with the fewest dates that usually suffice and doubling the batch size until there are
    enough rows. Each date is aggregated at most once, and only the date column is read for earlier dates.
    """
    row_limit = reads.ROW_LIMITS["summary"].checked(limit)
    listed_stocks = stocks.filter(
        col("market_type") == market_type if market_type else isnotnull("market_type")
    )
    (listed_stocks, listed_count), (dates,) = run_in_parallel(
        stocks.sparkSession,
        lambda: checkpoint_and_count(listed_stocks),
        raw_prices.agg(sort_array(collect_set("trade_date"))).first,
    )

    def summarise_dates(batch_dates: list[dt.date]) -> DataFrame:
        bars = newest_bars(
            raw_prices.filter(
                col("trade_date").between(batch_dates[0], batch_dates[-1])
            )
        )
        return market_summary(bars, listed_stocks, as_of)

    step = (
        row_limit if market_type else math.ceil(row_limit / len(MARKET_NAMES_BY_CODE))
    )
    batches = _scan_dates_backwards(
        summarise_dates, dates if listed_count else [], row_limit, step
    )
    summary = reduce(
        DataFrame.unionByName, batches, MARKET_SUMMARY.empty(stocks.sparkSession)
    )
    return reads.recent_market_summary(summary, market_type, row_limit)


def read_stock_prices(
    warehouse: Warehouse,
    stock_code: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Compute the result of `reads.stock_prices` by scanning the stored fact table's date partitions backwards.

    The date range index prunes dates on which the stock was halted or not listed, so an unknown code reads no
    partitions. A stale index is ignored rather than rebuilt, because reads must not modify tables.
    """
    row_limit = reads.ROW_LIMITS["prices"].checked(limit)
    dates = [
        day
        for day in warehouse.dates(FACT_DAILY_PRICE)
        if (start_date or day) <= day <= (end_date or day)
    ]
    if has_current_index(warehouse):
        index_row = (
            warehouse.read(STOCK_DATE_RANGES)
            .filter(col("stock_code") == stock_code)
            .first()
        )
        date_ranges = (
            list(zip(index_row.first_dates, index_row.last_dates, strict=True))
            if index_row
            else []
        )
        dates = [
            day
            for day in dates
            if any(first <= day <= last for first, last in date_ranges)
        ]

    def read_stock_bars(batch_dates: list[dt.date]) -> DataFrame:
        bars = warehouse.read_dates(FACT_DAILY_PRICE, batch_dates)
        return bars.filter(
            (col("stock_code") == stock_code) & FACT_DAILY_PRICE.is_complete()
        )

    batches = _scan_dates_backwards(read_stock_bars, dates, row_limit, step=row_limit)
    bars = reduce(
        DataFrame.unionByName, batches, FACT_DAILY_PRICE.empty(warehouse.spark)
    )
    return reads.stock_prices(bars, stock_code, limit=row_limit)


def _scan_dates_backwards(
    load_batch: Callable[[list[dt.date]], DataFrame],
    dates: list[dt.date],
    rows_needed: int,
    step: int,
) -> Iterator[DataFrame]:
    """Yield batches backwards from the last `step` dates, doubling `step` until `rows_needed` rows are found."""
    while dates and rows_needed > 0:
        batch, count = checkpoint_and_count(load_batch(dates[-step:]))
        yield batch
        dates = dates[:-step]
        rows_needed = rows_needed - count
        step = 2 * step
