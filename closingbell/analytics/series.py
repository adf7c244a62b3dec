"""Per-stock time series indicators. Each stock has at most one bar per day, so window partitions stay small."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    create_map,
    explode,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from closingbell.functions.numbers import change_rate, wide_sum
from closingbell.marts.prices import stock_date_window, filter_positive_closes
from closingbell.sources.tables import OHLCV_COLUMNS

_RSI_PERIOD = 14


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars with complete OHLCV values to weekly and monthly bars, with period-over-period returns."""
    period_starts = create_map(
        lit("week"),
        trunc("trade_date", "week"),
        lit("month"),
        trunc("trade_date", "month"),
    )
    # Repartition by stock so that the aggregation and the window share one shuffle.
    daily_bars = bars.dropna(subset=list(OHLCV_COLUMNS)).repartition("stock_code")
    with_periods = daily_bars.select(
        "*", explode(period_starts).alias("period", "period_start")
    )
    resampled = with_periods.groupBy("stock_code", "period", "period_start").agg(
        min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "trade_date").alias("close"),
        wide_sum(col("volume")).try_cast("bigint").alias("volume"),
        count(lit(1)).cast("int").alias("bars"),
    )
    prev_close = lag("close").over(
        Window.partitionBy("stock_code", "period").orderBy("period_start")
    )
    with_prev_close = resampled.withColumn("previous", prev_close)
    return with_prev_close.withColumn(
        "change_rate", change_rate(col("close"), col("previous"))
    ).drop("previous")


def compute_rolling_stats(bars: DataFrame) -> DataFrame:
    """Compute 5- and 20-bar moving averages of positive closes and the 20-bar standard deviation of log returns.

    Each statistic is null until its window is full.
    """
    window = stock_date_window()

    def rolling(statistic: Column, window_size: int, min_bars: int) -> Column:
        return when(
            col("bars") >= min_bars,
            statistic.over(window.rowsBetween(1 - window_size, 0)),
        )

    temp_cols = {
        "bars": row_number().over(window),
        "log_return": log(col("close") / lag("close").over(window)),
    }
    statistics = {
        "ma_5": rolling(avg("close"), 5, min_bars=5),
        "ma_20": rolling(avg("close"), 20, min_bars=20),
        "volatility_20": rolling(stddev_samp("log_return"), 20, min_bars=21),
    }
    return (
        filter_positive_closes(bars)
        .withColumns(temp_cols)
        .withColumns(statistics)
        .drop(*temp_cols)
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each stock's total return and maximum drawdown, with the peak, trough and recovery dates."""
    window = stock_date_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close = col("close")
    trade_date = col("trade_date")
    peak = col("peak")
    drawdown = col("fall")
    is_trough = (drawdown > 0) & (drawdown == col("max_drawdown"))
    # The running peak never decreases, so the earliest of any tied troughs also has the lowest peak.
    trough_cols = {"trough_date": trade_date, "trough_peak": peak}
    is_recovered = (trade_date > col("trough_date")) & (close >= col("trough_peak"))
    first_close = min_by(close, trade_date)
    return (
        filter_positive_closes(bars)
        .withColumn("peak", F.max(close).over(cumulative_window))
        .withColumn("fall", (peak - close) / peak)
        .withColumn("max_drawdown", F.max(drawdown).over(full_window))
        .withColumns(
            {
                name: F.min(when(is_trough, value)).over(full_window)
                for name, value in trough_cols.items()
            }
        )
        .groupBy("stock_code")
        .agg(
            ((max_by(close, trade_date) - first_close) / first_close).alias(
                "total_return"
            ),
            F.max("max_drawdown").alias("max_drawdown"),
            F.min(when(close == col("trough_peak"), trade_date)).alias("peak_date"),
            F.min("trough_date").alias("trough_date"),
            F.min(when(is_recovered, trade_date)).alias("recovery_date"),
        )
    )


def compute_ema_rsi(bars: DataFrame) -> DataFrame:
    """Compute 12- and 26-bar exponential moving averages and Wilder's 14-bar relative strength index.

    These indicators are recursive, so window functions can't express them. Each stock's closes are collected
    into an array, and NumPy iterates one bar at a time, vectorized across all stocks in a batch.
    """

    @arrow_udf(
        "array<struct<ema_12: double, ema_26: double, gain: double, loss: double>>"
    )
    def smooth(closes: pa.Array) -> pa.Array:
        lengths = closes.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        close = closes.flatten().to_numpy()
        delta = np.diff(close, prepend=0)
        delta[offsets] = 0
        values = np.column_stack(
            [close, close, delta.clip(min=0), (-delta).clip(min=0)]
        ).astype(float)
        for step in range(1, lengths.max(initial=0)):
            idx = offsets[lengths > step] + step
            rsi_alpha = 1 / _RSI_PERIOD if step > 1 else 1
            values[idx] = values[idx - 1] + (values[idx] - values[idx - 1]) * (
                2 / 13,
                2 / 27,
                rsi_alpha,
                rsi_alpha,
            )
        structs = pa.StructArray.from_arrays(
            list(values.T), ["ema_12", "ema_26", "gain", "loss"]
        )
        return pa.ListArray.from_arrays(np.append(offsets, len(close)), structs)

    history = sort_array(collect_list(struct("trade_date", "close")))
    histories = (
        filter_positive_closes(bars)
        .repartition("stock_code")
        .groupBy("stock_code")
        .agg(history.alias("bar"))
    )
    smoothed = histories.withColumn("mean", smooth("bar.close")).select(
        "stock_code", inline(arrays_zip("bar", "mean"))
    )
    rsi = try_divide(100 * col("mean.gain"), col("mean.gain") + col("mean.loss"))
    return smoothed.select(
        "stock_code", "bar.*", "mean.ema_12", "mean.ema_26", rsi.alias("rsi_14")
    )
