"""The daily price fact table.

Versions are deduplicated by stock and date before any grouping by stock alone. This leaves at most one row per
stock per calendar day, however often it was downloaded, which keeps window partitions small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, lit, when

from closingbell.functions.numbers import change_rate, median_of_three
from closingbell.operators.versions import first_per_key, newest_first, latest_per_key
from closingbell.sources.tables import BAR_KEY, OHLCV_COLUMNS

# The maximum daily price move that the exchange allows.
DAILY_PRICE_LIMIT = Decimal("0.3")


def stock_date_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by trade date."""
    return Window.partitionBy("stock_code").orderBy("trade_date")


def newest_bars(raw_prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest version of each daily bar. Late-arriving and implausible bars are not filtered out."""
    return latest_per_key(raw_prices, BAR_KEY).select(
        *BAR_KEY, *OHLCV_COLUMNS, *extra_columns
    )


def with_change_rate(bars: DataFrame) -> DataFrame:
    """Add each bar's return relative to the stock's previous bar, regardless of the gap between their dates."""
    with_prev_close = bars.withColumn(
        "_previous", lag("close").over(stock_date_window())
    )
    return with_prev_close.withColumn(
        "change_rate", change_rate(col("close"), col("_previous"))
    ).drop("_previous")


def build_price_fact(raw_prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the price fact from the latest version of each daily bar and its return."""
    return with_change_rate(newest_bars(raw_prices, *extra_columns))


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Return the key and closing price of each bar with a positive close."""
    return bars.filter(col("close") > 0).select(*BAR_KEY, "close")


def price_level() -> Column:
    """Return the median of open, close and low, which is robust to one bad tick, or null if it isn't positive."""
    median_price = median_of_three(col("open"), col("close"), col("low"))
    return when(median_price > 0, median_price)


def cleaned_price(name: str) -> Column:
    """Return the price column `name` with bad ticks replaced by the bar's `price_level`."""
    return when(is_within_daily_limit(col(name), price_level()), col(name)).otherwise(
        price_level()
    )


def is_within_daily_limit(value: Column, target: Column) -> Column:
    """Check whether `value` is within the daily price limit of `target`, which must be positive."""
    return (value / target).between(
        float(1 / (1 + DAILY_PRICE_LIMIT)), float(1 + DAILY_PRICE_LIMIT)
    )


def plausible_returns(fact: DataFrame) -> DataFrame:
    """Keep rows whose return is within the daily limit. Larger moves come from splits, data gaps or bad ticks."""
    return fact.filter(F.abs("change_rate") <= DAILY_PRICE_LIMIT)


def collect_trade_dates(df: DataFrame) -> list[dt.date]:
    """Collect the sorted distinct trade dates. The result size is bounded by the date range, not the row count."""
    return sorted(day for (day,) in df.select("trade_date").distinct().collect())


def trade_date_filter(dates: Sequence[dt.date]) -> Column:
    """Build a predicate for the given trade dates that supports partition and row group pruning."""
    if not dates:
        return lit(False)
    return expr(
        "trade_date IN ({})".format(
            ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
        )
    )


def resolve_bar_versions(
    existing: DataFrame, incoming: DataFrame, overrule: bool = False
) -> DataFrame:
    """Merge `existing` and `incoming` bars into one row per stock and date, flagging incoming rows as `new`.

    Both inputs carry the `id` and `ingested_at` of their raw version. The latest version is kept, unless `overrule`
    gives incoming rows precedence. An incoming bar with a null `id` is a tombstone and is flagged as `gone`.
    """
    is_new = col("new")
    existing = existing.select(*incoming.columns)
    combined = incoming.withColumn("new", lit(True)).union(
        existing.withColumn("new", lit(False))
    )
    resolved = first_per_key(
        combined.repartition("stock_code"),
        BAR_KEY,
        [~is_new] if overrule else [*newest_first(), is_new],
    )
    return resolved.withColumn("gone", is_new & isnull("id"))


def restated_bars(resolved_bars: DataFrame) -> DataFrame:
    """Return the fact rows to upsert or delete, given the output of `resolve_bar_versions`.

    These are the new bars plus the next bar after each, however much later, since its return depends on that bar.
    The input must include the previous and next bar for every new bar.
    """
    flagged = resolved_bars.withColumn(
        "affected", col("new") | lag("new").over(stock_date_window())
    )
    upserts = (
        with_change_rate(flagged.filter("NOT gone")).filter("affected").drop("affected")
    )
    return upserts.unionByName(
        resolved_bars.filter("gone"), allowMissingColumns=True
    ).drop("new")
