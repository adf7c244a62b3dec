"""The marts as non-materialised views over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from closingbell.marts.prices import newest_bars, build_price_fact
from closingbell.marts.stocks import current_stocks, build_stock_dimension
from closingbell.marts.summary import market_summary
from closingbell.sources.folder import Folder
from closingbell.sources.tables import (
    BAR_KEY,
    FACT_DAILY_PRICE,
    RAW_LISTINGS,
    RAW_PRICES,
    RAW_SECTORS,
)


class MartViews(Folder):
    """Derives each mart on demand, so that predicate pushdown and column pruning apply to the raw files."""

    def stocks(self) -> DataFrame:
        return current_stocks(self.read(RAW_LISTINGS))

    def dimension(self) -> DataFrame:
        return build_stock_dimension(
            self.read(RAW_LISTINGS), self.read(RAW_SECTORS), dt.datetime.now()
        )

    def bars(self) -> DataFrame:
        return newest_bars(self.read(RAW_PRICES))

    def blank_bars(self) -> DataFrame:
        """Return fact rows with only their keys populated, so existence checks can skip version resolution."""
        keys = (
            self.read(RAW_PRICES)
            .select(*BAR_KEY)
            .filter(FACT_DAILY_PRICE.is_complete())
        )
        return FACT_DAILY_PRICE.conform(keys.distinct())

    def fact(self) -> DataFrame:
        return build_price_fact(self.read(RAW_PRICES))

    def summary(self) -> DataFrame:
        return market_summary(self.bars(), self.stocks(), dt.datetime.now())
