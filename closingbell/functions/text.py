"""String helpers for whitespace, IDs in URLs, markets and tickers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    try_element_at,
    when,
)

# The listing site's market codes, and the quote feed's ticker suffixes.
MARKET_NAMES_BY_CODE = {"0": "KOSPI", "1": "KOSDAQ"}
MAIN_MARKET = "KOSPI"
MAIN_SUFFIX = ".KS"
OTHER_SUFFIX = ".KQ"

_NOT_SPACE = r"[^\s\x1c-\x1f]"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs, line breaks and non-breaking spaces."""
    return regexp_extract(text, f"(?sU){_NOT_SPACE}(?:.*{_NOT_SPACE})?", 0)


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def last_argument(href: Column) -> Column:
    """Return the 32-bit integer after the last "=" in a URL, or null."""
    return regexp_extract(href, r"=([^=]*+)\z", 1).try_cast("int")


def market_name(market_code: Column) -> Column:
    """Return the market name for a code, or null if the code is unknown."""
    return try_element_at(
        create_map(
            *(lit(item) for pair in MARKET_NAMES_BY_CODE.items() for item in pair)
        ),
        market_code,
    )


def ticker_of(stock_code: Column, market_type: Column) -> Column:
    """Build a stock's quote feed ticker. Any market other than `MAIN_MARKET`, including null, gets `OTHER_SUFFIX`."""
    return concat(
        stock_code,
        when(market_type == MAIN_MARKET, MAIN_SUFFIX).otherwise(OTHER_SUFFIX),
    )


def stock_code_of(ticker: Column) -> Column:
    return substring_index(ticker, ".", 1)
