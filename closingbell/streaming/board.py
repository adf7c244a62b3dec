"""Transformations for the latest-price board and the minimal state needed to update it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lag, lead

from closingbell.functions.numbers import change_rate
from closingbell.marts.prices import stock_date_window
from closingbell.operators.versions import latest_per_key, top_per_key
from closingbell.sources.tables import BAR_KEY, BOARD_UPDATES


def recent_bars(raw_prices: DataFrame) -> DataFrame:
    """Return the latest bar version for each stock's last two trade dates. Older dates never affect the board."""
    return top_per_key(
        latest_per_key(raw_prices, BAR_KEY), ["stock_code"], [desc("trade_date")], 2
    ).drop("place")


def build_latest_prices(bars: DataFrame) -> DataFrame:
    """Return each stock's latest bar with the previous trade date, previous close and change rate."""
    window = stock_date_window()
    offset_columns = {
        "prev_date": lag("trade_date").over(window),
        "prev_close": lag("close").over(window),
        "next_date": lead("trade_date").over(window),
    }
    latest_bars = bars.withColumns(offset_columns).filter(isnull("next_date"))
    return BOARD_UPDATES.conform(
        latest_bars.withColumn(
            "change_rate", change_rate(col("close"), col("prev_close"))
        )
    )
