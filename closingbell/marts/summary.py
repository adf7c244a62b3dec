"""Daily summaries of stocks with prices. All dates use the current dimension, so listing changes restate history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from closingbell.functions.numbers import mean_ratio, to_hundredths, wide_sum
from closingbell.functions.times import timestamp_ntz_literal

_AVG_COLUMNS = ("per", "pbr", "roe")
_SUM_COLUMNS = ("volume", "market_cap")
_MARKET_DAY_KEYS = ("trade_date", "market_type")


def market_summary(
    bars: DataFrame, stocks: DataFrame, updated_at: dt.datetime
) -> DataFrame:
    """Compute the stock count, mean ratios, total volume and total market cap per day and market.

    `bars` must have one row per stock and day. Bars of unknown stocks and of stocks without a market are excluded.
    A total that overflows 64 bits becomes null, so that a single bad tick doesn't fail the job.
    """
    return build_summary_from_totals(compute_market_totals(bars, stocks), updated_at)


def compute_market_totals(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute exact sums and counts per day and market. Unlike the summary's means, these are additive."""
    return _aggregate_totals(bars, stocks, _MARKET_DAY_KEYS)


def build_summary_from_totals(totals: DataFrame, updated_at: dt.datetime) -> DataFrame:
    return totals.select(
        *_MARKET_DAY_KEYS,
        *_summary_measures(),
        timestamp_ntz_literal(updated_at).alias("updated_at"),
    )


def adjust_totals_for_stock_changes(
    totals: DataFrame, bars: DataFrame, old_stocks: DataFrame, new_stocks: DataFrame
) -> DataFrame:
    """Update `totals` by replacing the contribution of `bars` under `old_stocks` with that under `new_stocks`."""
    measure_columns = [name for name in totals.columns if name not in _MARKET_DAY_KEYS]
    retractions = compute_market_totals(bars, old_stocks).withColumns(
        {name: -col(name) for name in measure_columns}
    )
    combined = totals.unionByName(retractions).unionByName(
        compute_market_totals(bars, new_stocks)
    )
    return (
        combined.groupBy(*_MARKET_DAY_KEYS)
        .agg(*(F.sum(n).alias(n) for n in measure_columns))
        .filter(col("total_stocks") > 0)
    )


def sector_rollup(bars: DataFrame, dimension: DataFrame) -> DataFrame:
    """Roll up the daily summary at three levels: `sector` within a market, `market` and `all`.

    The bars are aggregated once, at sector level; the higher levels are derived from those exact sums.
    """
    group_keys = ["trade_date", "market_type", "sector"]
    sector_totals = _aggregate_totals(bars, dimension, group_keys)
    level = (
        when(grouping("market_type") == 1, "all")
        .when(grouping("sector") == 1, "market")
        .otherwise("sector")
    )
    sums = [
        F.sum(name).alias(name)
        for name in sector_totals.columns
        if name not in group_keys
    ]
    rollup = sector_totals.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(level.alias("level"), *sums)
    return rollup.select(
        "trade_date", "level", "market_type", "sector", *_summary_measures()
    )


def _aggregate_totals(
    bars: DataFrame, stocks: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    # Convert ratios to integers per stock, not per bar. Both inputs have unique keys, so a row count is a stock count.
    listed_stocks = stocks.filter(col("market_type").isNotNull())
    listed_stocks = listed_stocks.withColumns(
        {name: to_hundredths(col(name)) for name in _AVG_COLUMNS}
    )
    # A left join prevents Spark from broadcasting the bars when compression makes them look like the smaller side.
    return (
        bars.select("stock_code", "trade_date", "volume")
        .join(listed_stocks, "stock_code", "left")
        .groupBy(*group_keys)
        .agg(
            count("market_type").alias("total_stocks"),
            *(F.sum(name).alias(f"{name}_sum") for name in _AVG_COLUMNS),
            *(wide_sum(col(name)).alias(f"{name}_sum") for name in _SUM_COLUMNS),
            *(
                count(name).alias(f"{name}_count")
                for name in (*_AVG_COLUMNS, *_SUM_COLUMNS)
            ),
        )
        .filter(col("total_stocks") > 0)
    )


def _summary_measures() -> list[Column]:
    return [
        col("total_stocks").cast("int"),
        *(
            mean_ratio(col(f"{name}_sum"), col(f"{name}_count")).alias(f"avg_{name}")
            for name in _AVG_COLUMNS
        ),
        *(
            when(col(f"{n}_count") > 0, col(f"{n}_sum").try_cast("bigint")).alias(
                f"total_{n}"
            )
            for n in _SUM_COLUMNS
        ),
    ]
