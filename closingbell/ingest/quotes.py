"""Build daily bars from quote downloads. A missing value drops one bar; a corrupt value rejects the whole download."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    lit,
    nanvl,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from closingbell.functions.numbers import fits_whole, is_missing
from closingbell.functions.text import stock_code_of
from closingbell.functions.times import written_date
from closingbell.operators.skew import lookup_join
from closingbell.sources.tables import OHLCV_COLUMNS

DOWNLOAD_KEY = ["download_id", "ticker"]
FEED_SOURCE = "quote_feed"


def flatten_frames(frames: DataFrame) -> DataFrame:
    """Flatten wide-format downloads (one series per field and ticker) to one row per ticker and bar.

    Field names are capitalized ("Open" to "Volume"). For duplicate series, the first occurrence is used.
    Missing or short series and NaN values yield null. Series are grouped by ticker by sorting the array
    within each row, which avoids a shuffle.
    """
    sorted_series = col("_ordered")
    group_starts = col("_starts")

    def add_sort_key(series: Column, i: Column) -> Column:
        return struct(
            series.ticker.alias("ticker"), i.alias("at"), series.alias("series")
        )

    def get_field_values(name: str) -> Column:
        return get(
            F.filter("_own", lambda item: item.series.field == name.capitalize()), 0
        ).series.vals

    def slice_group(start: Column, i: Column) -> Column:
        return F.slice(
            sorted_series,
            start + 1,
            coalesce(get(group_starts, i + 1), size(sorted_series)) - start,
        )

    ticker_boundaries = transform(
        sorted_series,
        lambda item, i: when(
            ~item.ticker.eqNullSafe(get(sorted_series, i - 1).ticker), i
        ),
    )
    # Null tickers sort first and match the null returned for index -1, so they never start a group.
    ticker_series = (
        frames.withColumn("_ordered", sort_array(transform("series", add_sort_key)))
        .withColumn("_starts", array_compact(ticker_boundaries))
        .select(
            "frame_id",
            "bar_times",
            "fetched_at",
            explode(transform(group_starts, slice_group)).alias("_own"),
        )
        .withColumns(
            {
                "ticker": col("_own")[0].ticker,
                **{name: get_field_values(name) for name in OHLCV_COLUMNS},
            }
        )
    )
    return ticker_series.select("*", posexplode("bar_times").alias("_at", "ts")).select(
        "frame_id",
        "ticker",
        (col("_at") + 1).alias("row_no"),
        "ts",
        *(nanvl(get(name, "_at"), lit(None)).alias(name) for name in OHLCV_COLUMNS),
        "fetched_at",
    )


def frames_to_quotes(frames: DataFrame) -> DataFrame:
    """Convert wide-format downloads to the flat quotes schema, treating each ticker in a frame as one download."""
    return flatten_frames(frames).withColumnRenamed("frame_id", "download_id")


def empty_frames(frames: DataFrame) -> DataFrame:
    """Return the wide-format downloads that have no bar timestamps or no tickers."""
    has_data = (size("bar_times") > 0) & exists(
        "series.ticker", lambda ticker: ticker.isNotNull()
    )
    return frames.filter(~has_data.eqNullSafe(True)).select("frame_id", "fetched_at")


def classify_downloads(quotes: DataFrame) -> DataFrame:
    """Classify each download as `loaded`, `empty`, or rejected with `bad_value` or `bad_time`."""
    is_complete = _is_complete()
    in_range = reduce(and_, (fits_whole(col(name)) for name in OHLCV_COLUMNS))
    outcome = (
        when(count_if(is_complete) == 0, "empty")
        .when(bool_or(is_complete & ~in_range), "bad_value")
        .when(bool_or(is_complete & written_date(col("ts")).isNull()), "bad_time")
        .otherwise("loaded")
    )
    return quotes.groupBy(*DOWNLOAD_KEY).agg(
        outcome.alias("outcome"),
        count(lit(1)).alias("landed_rows"),
        count_if(~is_complete).alias("incomplete_rows"),
        when(outcome == "loaded", count_if(is_complete))
        .otherwise(0)
        .alias("rows_inserted"),
    )


def skipped_downloads(quotes: DataFrame) -> DataFrame:
    """Return the empty and rejected downloads, which produce no bars."""
    return classify_downloads(quotes).filter(col("outcome") != "loaded")


def quote_bars(quotes: DataFrame, skipped: DataFrame | None = None) -> DataFrame:
    """Return one integer OHLCV bar per complete row, excluding the downloads in `skipped`.

    Values are truncated toward zero. Bars use the `stock_code` column if `quotes` has one; otherwise the code
    is extracted from the ticker. Pass `skipped` if the result of `skipped_downloads` is already materialized.
    """
    skipped = skipped_downloads(quotes) if skipped is None else skipped
    stock_code = (
        col("stock_code")
        if "stock_code" in quotes.columns
        else stock_code_of(col("ticker"))
    )
    bars = quotes.filter(_is_complete()).select(
        *DOWNLOAD_KEY,
        "row_no",
        stock_code.alias("stock_code"),
        written_date(col("ts")).alias("trade_date"),
        *(col(name).try_cast("bigint").alias(name) for name in OHLCV_COLUMNS),
        lit(FEED_SOURCE).alias("source"),
        col("fetched_at").alias("ingested_at"),
    )
    rejected_keys = skipped.filter(col("outcome") != "empty").select(*DOWNLOAD_KEY)
    return lookup_join(bars, rejected_keys, DOWNLOAD_KEY, "left_anti")


def _is_complete() -> Column:
    return ~reduce(or_, (is_missing(col(name)) for name in OHLCV_COLUMNS))
