"""Build the stock dimension and select the stock universe for the price job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last

from closingbell.functions.numbers import parse_ratio, parse_whole
from closingbell.functions.text import ticker_of
from closingbell.functions.times import timestamp_ntz_literal
from closingbell.operators.versions import latest_per_key
from closingbell.runtime import create_local_dataframe
from closingbell.sources.tables import DEFAULT_STOCKS, DIM_STOCK, RATIO_COLUMNS

UNIVERSE_SIZE = 100
NUMERIC_COLUMNS = (*RATIO_COLUMNS, "market_cap")
ATTRIBUTE_COLUMNS = ("stock_name", "market_type", *NUMERIC_COLUMNS)


def parse_numeric_columns() -> dict[str, Column]:
    """Return expressions that parse a raw listing's ratios and market cap as numbers. Units aren't converted."""
    return {
        **{name: parse_ratio(col(name)) for name in RATIO_COLUMNS},
        "market_cap": parse_whole(col("market_cap")),
    }


def newest_listings(raw_listings: DataFrame) -> DataFrame:
    """Return the latest raw listing for each stock. Delisted stocks keep their last listing."""
    return latest_per_key(
        raw_listings.filter(col("stock_code").isNotNull()), ["stock_code"]
    )


def current_stocks(raw_listings: DataFrame) -> DataFrame:
    """Return the stock dimension without `sector` and `updated_at`, for callers that need only listing data."""
    return (
        newest_listings(raw_listings)
        .withColumns(parse_numeric_columns())
        .select("stock_code", *ATTRIBUTE_COLUMNS)
    )


def deduplicate_stock_sectors(raw_sectors: DataFrame) -> DataFrame:
    """Keep one sector per stock, choosing the first in code point order so that the result is deterministic."""
    return (
        raw_sectors.dropna(subset="stock_code")
        .groupBy("stock_code")
        .agg(F.min("sector_name").alias("sector"))
    )


def build_stock_dimension(
    raw_listings: DataFrame, raw_sectors: DataFrame, updated_at: dt.datetime
) -> DataFrame:
    """Build the dimension from each stock's latest listing, with one sector and parsed numeric columns."""
    stocks = current_stocks(raw_listings).join(
        deduplicate_stock_sectors(raw_sectors), "stock_code", "left"
    )
    return DIM_STOCK.conform(
        stocks.withColumn("updated_at", timestamp_ntz_literal(updated_at))
    )


def market_cap_desc() -> list[Column]:
    """Return sort keys for descending market cap, with nulls last and ties broken by stock code."""
    return [desc_nulls_last("market_cap"), asc("stock_code")]


def top_stocks_by_market_cap(stocks: DataFrame, count: int) -> DataFrame:
    return stocks.orderBy(*market_cap_desc()).limit(count)


def target_universe(
    stocks: DataFrame, defaults: DataFrame, size: int = UNIVERSE_SIZE
) -> DataFrame:
    """Return the top `size` stocks by market cap with their tickers. Fall back to `defaults` only if there are none."""
    top_stocks = top_stocks_by_market_cap(
        stocks.filter(col("stock_code").isNotNull()), size
    )
    targets = top_stocks.select(
        "stock_code", ticker_of(col("stock_code"), col("market_type"))
    ).collect()
    return (
        create_local_dataframe(stocks.sparkSession, targets, DEFAULT_STOCKS.ddl)
        if targets
        else defaults
    )
