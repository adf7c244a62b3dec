"""Indicators, market statistics and screens over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.analytics import backtests, markets, series, sketches, valuation
from closingbell.history.splits import adjust_for_splits, detect_splits
from closingbell.marts.stocks import UNIVERSE_SIZE, top_stocks_by_market_cap
from closingbell.marts.views import MartViews
from closingbell.runtime import checkpoint
from closingbell.sources.folder import Folder
from closingbell.sources.tables import DAILY_SKETCHES, RAW_LISTINGS, RAW_PRICES
from closingbell.sources.warehouse import Warehouse


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars."""
    return series.resample_bars(MartViews(spark, data_dir).bars())


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages and rolling volatility."""
    return series.compute_rolling_stats(MartViews(spark, data_dir).bars())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total return and maximum drawdown per stock."""
    return series.max_drawdown(MartViews(spark, data_dir).bars())


def ema_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential moving averages and the relative strength index."""
    return series.compute_ema_rsi(MartViews(spark, data_dir).bars())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten gainers and losers per day and market."""
    return markets.get_top_movers(_load_market_returns(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advancers, decliners and the median return per day and market."""
    return markets.compute_market_breadth(_load_market_returns(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cap-weighted daily index per market."""
    views = MartViews(spark, data_dir)
    return markets.compute_market_index(views.bars(), views.read(RAW_LISTINGS))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail percentiles of daily returns per market and month, as used for value at risk."""
    return markets.compute_return_quantiles(_load_market_returns(spark, data_dir))


def stock_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta and correlation of each stock against its market."""
    return markets.compute_stock_beta(_load_market_returns(spark, data_dir))


def universe_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise return correlations for the price job's stock universe."""
    views = MartViews(spark, data_dir)
    return markets.compute_pairwise_correlations(
        views.read(RAW_PRICES), top_stocks_by_market_cap(views.stocks(), UNIVERSE_SIZE)
    )


def valuation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price/earnings ranks within sectors."""
    return valuation.compute_valuation_ranks(MartViews(spark, data_dir).dimension())


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-cap weights capped at five times the equal weight."""
    return valuation.compute_capped_weights(MartViews(spark, data_dir).stocks())


def value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value factor backtest: split-adjusted performance of monthly price/book quintile portfolios."""
    views = MartViews(spark, data_dir)
    bars = checkpoint(views.bars())
    listings = views.read(RAW_LISTINGS)
    (end_date,) = bars.agg(F.max("trade_date")).first()
    return backtests.run_value_backtest(
        adjust_for_splits(bars, detect_splits(bars, listings)), listings, end_date
    )


def approx_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly and overall counts, estimated from daily sketches written to a scratch warehouse."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_dates(
        DAILY_SKETCHES,
        sketches.daily_sketches(Folder(spark, data_dir).read(RAW_PRICES)),
    )
    return sketches.estimate_stock_counts(warehouse.read(DAILY_SKETCHES))


def heavy_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy hitters: frequently downloaded stocks that account for a large share of the raw price log."""
    return sketches.find_heavy_hitters(Folder(spark, data_dir).read(RAW_PRICES))


def _load_market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    views = MartViews(spark, data_dir)
    return markets.get_market_returns(views.fact(), views.stocks())
