"""Audits that identify the individual stocks, bars and values with data quality issues."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    max_by,
    median,
    struct,
    when,
)

from closingbell.functions.arrays import matching_names
from closingbell.functions.numbers import has_value, parse_whole
from closingbell.functions.times import age_hours, date_of
from closingbell.history.listings import get_latest_daily_listings
from closingbell.ingest.quotes import classify_downloads
from closingbell.marts.stocks import NUMERIC_COLUMNS, parse_numeric_columns
from closingbell.operators.skew import lookup_join
from closingbell.operators.versions import latest_per_key, recency
from closingbell.quality.checks import Freshness
from closingbell.runtime import create_local_dataframe
from closingbell.sources.tables import BAR_KEY


def parse_listing_numerics(raw_listings: DataFrame) -> DataFrame:
    """Parse each listing's numeric columns; `unreadable` lists those that had text but failed to parse."""
    has_text = struct(*(has_value(col(name)).alias(name) for name in NUMERIC_COLUMNS))
    parsed = raw_listings.withColumns(
        {"_has_text": has_text, **parse_numeric_columns()}
    )
    parse_failures = matching_names(
        {name: isnull(name) & col("_has_text")[name] for name in NUMERIC_COLUMNS}
    )
    return parsed.select(
        "id",
        "stock_code",
        "ingested_at",
        *NUMERIC_COLUMNS,
        parse_failures.alias("unreadable"),
    )


def stock_freshness(
    raw_listings: DataFrame,
    raw_prices: DataFrame,
    clock: dt.datetime,
    max_age_hours: float = 48,
) -> DataFrame:
    """Run the freshness check for each listed stock, to find those with stale or missing prices."""
    check = Freshness("trade_date", max_age_hours)
    listed_codes = raw_listings.select("stock_code").dropna().distinct()
    latest_dates = raw_prices.groupBy("stock_code").agg(
        F.max(check.column).alias("last_trade_date")
    )
    with_age = listed_codes.join(latest_dates, "stock_code", "left").withColumn(
        "age_hours", age_hours(col("last_trade_date"), clock)
    )
    age = col("age_hours")
    return with_age.withColumns(
        {"status": check.status(age), "actual_value": check.describe(age)}
    )


def stock_coverage(
    raw_listings: DataFrame, raw_sectors: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Report which raw tables contain each stock code, and why the market summary includes or excludes its bars."""
    listings_by_stock = raw_listings.dropna(subset="stock_code").groupBy("stock_code")
    sectors_by_stock = raw_sectors.dropna(subset="stock_code").groupBy("stock_code")
    bars_by_stock = raw_prices.select(*BAR_KEY).distinct().groupBy("stock_code")
    aggregates = [
        listings_by_stock.agg(
            F.count(lit(1)).alias("listing_rows"),
            max_by("market_type", recency()).alias("market_type"),
        ),
        sectors_by_stock.agg(count_distinct("sector_name").alias("sectors")),
        bars_by_stock.agg(
            F.count(lit(1)).alias("bars"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
        ),
    ]
    joined = reduce(
        lambda left, right: left.join(right, "stock_code", "full"), aggregates
    )
    coverage = (
        when(col("listing_rows") == 0, "no_listing")
        .when(isnull("market_type"), "no_market")
        .when(col("bars") == 0, "no_bars")
        .otherwise("counted")
    )
    return (
        joined.fillna(0, ["listing_rows", "sectors", "bars"])
        .withColumn("coverage", coverage)
        .drop("market_type")
    )


def find_close_mismatches(
    raw_listings: DataFrame, bars: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Return the days on which a stock's last scraped price and its quoted close differ by more than the tolerance."""
    listed_prices = get_latest_daily_listings(raw_listings).select(
        *BAR_KEY, parse_whole(col("current_price")).alias("listed_price")
    )
    close = col("close").cast("decimal(19,0)")
    difference = col("listed_price") - close
    return (
        listed_prices.join(bars, list(BAR_KEY))
        .filter(
            (col("close") > 0) & (F.abs(difference) * 100 > close * tolerance_percent)
        )
        .select(
            *BAR_KEY,
            "listed_price",
            "close",
            (difference.cast("double") / col("close")).alias("deviation"),
        )
    )


def find_market_cap_outliers(raw_listings: DataFrame, factor: int = 100) -> DataFrame:
    """Return listings whose market cap is above `factor` times the stock's median, or below 1/`factor` of it.

    These are nearly always unit errors, and a single one can put a small stock into the target universe
    and dominate its market's total. Every listing is checked. The median uses the last valid value of
    each day, and listings with null `ingested_at` count as one additional day.
    """
    cap = col("market_cap")
    median_cap = col("usual_market_cap")
    caps = raw_listings.select(
        "id", "stock_code", "ingested_at", parse_whole(cap).alias("market_cap")
    ).filter(cap > 0)
    daily_caps = latest_per_key(
        caps.withColumn("day", date_of("ingested_at")), ["stock_code", "day"]
    )
    medians = daily_caps.groupBy("stock_code").agg(
        median(cap).alias("usual_market_cap")
    )
    with_median = lookup_join(caps, medians, ["stock_code"]).select(
        *caps.columns, median_cap
    )
    return with_median.filter((cap > median_cap * factor) | (cap < median_cap / factor))


def summarise_target_deliveries(targets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count the downloads, loaded downloads and inserted bars for each target stock.

    `status` is `not_landed`, `failed`, `partial` or `complete`. Downloads that never landed have no
    rows in `quotes`, so they can only be detected from the target list.
    """
    outcomes = classify_downloads(lookup_join(quotes, targets, ["ticker"], "left_semi"))
    outcomes_by_target = targets.join(outcomes, "ticker", "left").groupBy(
        "stock_code", "ticker"
    )
    downloads = F.count("outcome")
    loaded = count_if(col("outcome") == "loaded")
    status = (
        when(downloads == 0, "not_landed")
        .when(loaded == 0, "failed")
        .when(loaded < downloads, "partial")
    )
    return outcomes_by_target.agg(
        downloads.alias("downloads"),
        loaded.alias("loaded_downloads"),
        coalesce(F.sum("rows_inserted"), lit(0)).alias("bars"),
        status.otherwise("complete").alias("status"),
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for each string column, to detect lost or changed values in a copy of a table."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value, count = col("value"), col("count")
    frequencies = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A null placeholder with a zero count ensures each column gets a row even when the table is empty.
    placeholders = create_local_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in string_columns],
        frequencies.schema.toDDL(),
    )
    by_column = frequencies.unionByName(placeholders).groupBy("column_name")
    return by_column.agg(
        F.sum(count).alias("loaded_rows"),
        F.sum(when(value.isNull(), count)).alias("null_values"),
        F.sum(when(value == "", count).otherwise(0)).alias("empty_values"),
        F.count(value).alias("distinct_values"),
        F.sum(coalesce(length(value), lit(0)) * count).alias("characters"),
    )
