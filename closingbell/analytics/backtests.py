"""Portfolio backtests based on point-in-time data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    product,
    trunc,
    when,
)

from closingbell.history.listings import with_point_in_time_valuation
from closingbell.marts.prices import stock_date_window
from closingbell.operators.ordered import add_lags_and_totals
from closingbell.operators.skew import lookup_join
from closingbell.operators.versions import first_per_key
from closingbell.runtime import checkpoint
from closingbell.sources.tables import BAR_KEY

_NUM_QUINTILES = 5
_MARKET_MONTH_KEY = ["month_start", "market_type"]


def run_value_backtest(
    adjusted_bars: DataFrame, raw_listings: DataFrame, end_date: dt.date | None
) -> DataFrame:
    """Backtest price/book quintile portfolios per market, rebalanced monthly. Quintile 1 is the cheapest.

    Stocks are ranked at their last valid bar of each month, using the listing known before that date, and held for
    the next month. Ties are broken by stock code. A stock with no valid bar in the holding month counts as `unpriced`
    and has a zero return. `month_factor` is a quintile's mean growth factor, and `wealth` is its cumulative product.
    Months that start after `end_date` are excluded.
    """
    close = col("adj_close")
    month = col("month_start")
    valid_bars = adjusted_bars.filter(
        (col("adj_low") > 0) & close.between(col("adj_low"), col("adj_high"))
    )
    monthly = valid_bars.select(
        *BAR_KEY,
        close,
        add_months(trunc("trade_date", "month"), 1).alias("month_start"),
    )
    month_ends = first_per_key(
        monthly, ["stock_code", "month_start"], [desc("trade_date")]
    )
    next_month, next_close = (
        lead(column).over(stock_date_window()) for column in (month, close)
    )
    with_growth = month_ends.withColumn(
        "growth", when(next_month == add_months(month, 1), next_close / close)
    )

    with_valuation = with_point_in_time_valuation(
        with_growth.filter(month <= lit(end_date)), raw_listings
    )
    eligible = with_valuation.filter(isnotnull("market_type") & (col("pbr") > 0))
    holdings = checkpoint(
        eligible.select(*_MARKET_MONTH_KEY, "stock_code", "pbr", "growth")
    )
    ranked = add_lags_and_totals(
        holdings, _MARKET_MONTH_KEY, ["pbr", "stock_code"], totals={"cheaper": lit(1)}
    )
    with_counts = lookup_join(
        ranked, holdings.groupBy(*_MARKET_MONTH_KEY).count(), _MARKET_MONTH_KEY
    )
    quintile = 1 + call_function("div", _NUM_QUINTILES * col("cheaper"), col("count"))

    portfolios = with_counts.groupBy(
        *_MARKET_MONTH_KEY, quintile.cast("int").alias("quintile")
    ).agg(
        count(lit(1)).alias("stocks"),
        count_if(isnull("growth")).alias("unpriced"),
        avg(coalesce("growth", lit(1.0))).alias("month_factor"),
    )
    cumulative_window = Window.partitionBy("market_type", "quintile").orderBy(month)
    return portfolios.withColumn(
        "wealth", product("month_factor").over(cumulative_window)
    )
