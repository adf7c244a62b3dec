"""Day counting and gap filling on a calendar derived from the data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    split,
    weekday,
    when,
)

from closingbell.functions.arrays import count_below
from closingbell.marts.prices import (
    stock_date_window,
    collect_trade_dates,
    filter_positive_closes,
)
from closingbell.sources.tables import BAR_KEY

_SATURDAY = 5


class Calendar:
    """A sorted sequence of dates, such as trading days, with lookups between dates and positions.

    Lookups search an array literal of only these dates, so no join is needed and an outlier date adds just one entry.
    """

    def __init__(self, days: Iterable[dt.date]):
        self._days = sorted(days)
        self._array = _array_literal(self._days, "date")

    def __len__(self) -> int:
        return len(self._days)

    @classmethod
    def of_trading_days(cls, raw_prices: DataFrame) -> Calendar:
        """Build a calendar of the weekdays on which any stock has a bar."""
        return cls(
            day for day in collect_trade_dates(raw_prices) if day.weekday() < _SATURDAY
        )

    def position(self, date: Column) -> Column:
        """Count the calendar entries before `date`, which gives its zero-based position if it is in the calendar."""
        return when(date.isNotNull(), count_below(self._array, len(self), date))

    def day(self, position: Column) -> Column:
        """Return the date at a position, or null if the position is out of range."""
        return get(self._array, position)

    def days_between(self, start: Column, end: Column) -> Column:
        """Return the calendar's dates from `start` (inclusive) to `end` (exclusive); a null `end` is unbounded."""
        start_position = self.position(start)
        end_position = coalesce(self.position(end), lit(len(self)))
        return F.slice(
            self._array,
            start_position + 1,
            greatest(end_position - start_position, lit(0)),
        )


def find_missing_bars(raw_prices: DataFrame) -> DataFrame:
    """Return each range of missing trading days between two of a stock's bars, for backfilling."""
    calendar = Calendar.of_trading_days(raw_prices)
    bar_keys = (
        raw_prices.filter(weekday("trade_date") < _SATURDAY).select(*BAR_KEY).distinct()
    )
    indexed_keys = bar_keys.withColumn("here", calendar.position(col("trade_date")))
    position = col("here")
    previous_position = col("previous")
    gaps = indexed_keys.withColumn(
        "previous", lag(position).over(stock_date_window())
    ).filter(position - previous_position > 1)
    return gaps.select(
        "stock_code",
        calendar.day(previous_position + 1).alias("gap_start"),
        calendar.day(position - 1).alias("gap_end"),
        (position - previous_position - 1).alias("missing_days"),
    )


def forward_fill_closes(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Return a close for each trading day from a stock's first valid bar to its last, forward-filling gaps."""
    end_date = coalesce(
        lead("trade_date").over(stock_date_window()), date_add("trade_date", 1)
    )
    intervals = (
        filter_positive_closes(bars)
        .withColumn("until", end_date)
        .withColumnRenamed("trade_date", "close_date")
    )
    trade_dates = explode(calendar.days_between(col("close_date"), col("until")))
    filled_closes = intervals.select(
        "stock_code", trade_dates.alias("trade_date"), "close", "close_date"
    )
    return filled_closes.withColumn("filled", col("close_date") < col("trade_date"))


def find_trading_halts(bars: DataFrame) -> DataFrame:
    """Return each run of consecutive zero-volume bars per stock, with the date trading resumed, if any."""
    trade_date = col("trade_date")
    is_halted = col("volume") == 0
    preceding_window = stock_date_window().rowsBetween(Window.unboundedPreceding, -1)
    # Gaps and islands: a halt and the bar that ends it have the same number of preceding traded bars.
    labeled_bars = bars.filter(col("volume") >= 0).withColumn(
        "traded_before", count_if(~is_halted).over(preceding_window)
    )
    runs = labeled_bars.groupBy("stock_code", "traded_before").agg(
        F.min(trade_date).alias("halt_start"),
        F.max(when(is_halted, trade_date)).alias("halt_end"),
        count_if(is_halted).alias("halted_bars"),
        F.max(when(~is_halted, trade_date)).alias("resumed_on"),
    )
    return runs.filter(col("halted_bars") > 0).drop("traded_before")


def _array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is passed to the planner as a single string, regardless of length."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )
