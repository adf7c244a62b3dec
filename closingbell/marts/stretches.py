"""An index of the date ranges in which each stock has bars, used to look up adjacent bar dates without a scan.

A date range is a sequence of a stock's bars with no gap longer than a week. The index has one row per stock, holding
the sorted `first_dates` and `last_dates` of its ranges. While a stock trades regularly its row doesn't grow, so the
whole index stays smaller than a single day of the fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    sequence,
    size,
    sort_array,
    when,
)

from closingbell.marts.prices import stock_date_window, collect_trade_dates

# Part of the storage format: changing this value invalidates existing indexes.
_MAX_GAP_DAYS = 7

# Maps each index column to the window function used to detect a gap on that side of a bar.
_BOUNDARY_WINDOW_FUNCTIONS = {"first_dates": lag, "last_dates": lead}


def stock_stretches(bars: DataFrame) -> DataFrame:
    """Build the date range index from a table with one row per stock and day."""
    boundaries = bars.select(
        "stock_code",
        *(
            _range_boundary_date(name, stock_date_window()).alias(name)
            for name in _BOUNDARY_WINDOW_FUNCTIONS
        ),
    )
    return boundaries.groupBy("stock_code").agg(
        *(
            sort_array(collect_list(name)).alias(name)
            for name in _BOUNDARY_WINDOW_FUNCTIONS
        )
    )


def find_neighbouring_dates(range_index: DataFrame, bars: DataFrame) -> list[dt.date]:
    """Return the dates on which the indexed table may contain one of `bars`, or its previous or next bar.

    Within a range, adjacent bars are at most a week apart. Outside it, they are the boundaries of the adjacent ranges,
    so the next day's bar, or the first after a trading halt, needs one date, and a new stock needs none.
    """
    trade_date = col("trade_date")
    first_dates = col("first_dates")
    last_dates = col("last_dates")
    indexed = bars.select("stock_code", "trade_date").join(range_index, "stock_code")
    with_range_counts = indexed.withColumns(
        {
            "begun": size(
                F.filter(first_dates, lambda first_date: first_date <= trade_date)
            ),
            "ended": size(
                F.filter(last_dates, lambda last_date: last_date < trade_date)
            ),
        }
    )
    num_started = col("begun")
    num_ended = col("ended")
    range_start = get(first_dates, num_started - 1)
    range_end = get(last_dates, num_ended)
    in_range = num_started > num_ended
    nearby_dates = sequence(
        greatest(range_start, trade_date - _MAX_GAP_DAYS),
        least(range_end, trade_date + _MAX_GAP_DAYS),
    )
    previous_end = when(
        ~in_range | (trade_date == range_start), get(last_dates, num_ended - 1)
    )
    next_start = when(
        ~in_range | (trade_date == range_end), get(first_dates, num_started)
    )
    candidate_dates = concat(
        when(in_range, nearby_dates).otherwise(array()),
        array_compact(array(previous_end, next_start)),
    )
    return collect_trade_dates(
        with_range_counts.select(explode(candidate_dates).alias("trade_date"))
    )


def update_date_range_index(range_index: DataFrame, timeline: DataFrame) -> DataFrame:
    """Update the index for the added (`new`) and deleted (`gone`) bars in a `resolve_bar_versions` timeline.

    Only those bars and their adjacent bars can become, or stop being, a range boundary.
    """
    remaining_window = Window.partitionBy("stock_code", "gone").orderBy("trade_date")
    change_columns, index_columns = {}, {}
    for name, offset_fn in _BOUNDARY_WINDOW_FUNCTIONS.items():
        is_affected = col("new") | offset_fn("new").over(stock_date_window())
        change_columns[f"doubted_{name}"] = when(is_affected, col("trade_date"))
        change_columns[f"found_{name}"] = when(
            is_affected & ~col("gone"), _range_boundary_date(name, remaining_window)
        )
        unaffected_dates = array_except(coalesce(name, array()), f"doubted_{name}")
        index_columns[name] = coalesce(
            sort_array(concat(unaffected_dates, f"found_{name}")), name
        )
    changes = (
        timeline.withColumns(change_columns)
        .groupBy("stock_code")
        .agg(*(collect_list(n).alias(n) for n in change_columns))
    )
    updated = range_index.join(changes, "stock_code", "full").withColumns(index_columns)
    return updated.filter(size("first_dates") > 0).select(*range_index.columns)


def _range_boundary_date(name: str, window: WindowSpec) -> Column:
    """Return a bar's date if it is a range boundary for the index column `name`, otherwise null."""
    trade_date = col("trade_date")
    gap_days = F.abs(
        datediff(_BOUNDARY_WINDOW_FUNCTIONS[name](trade_date).over(window), trade_date)
    )
    return when(gap_days.isNull() | (gap_days > _MAX_GAP_DAYS), trade_date)
