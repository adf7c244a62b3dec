"""Historical queries over a directory of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closingbell.history import calendars, lineage, listings, revisions, splits
from closingbell.ingest.sectors import get_latest_memberships
from closingbell.marts.views import MartViews
from closingbell.sources.folder import Folder
from closingbell.sources.tables import (
    BAR_KEY,
    RAW_LISTINGS,
    RAW_PRICES,
    RAW_SECTORS,
    SECTOR_LIST_PAGES,
    SECTOR_PAGES,
)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose values changed between downloads."""
    return revisions.find_revised_bars(Folder(spark, data_dir).read(RAW_PRICES))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delays of bars and their corrections, for sizing the download lookback window."""
    return revisions.compute_arrival_delays(Folder(spark, data_dir).read(RAW_PRICES))


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each stock's price history."""
    return calendars.find_missing_bars(Folder(spark, data_dir).read(RAW_PRICES))


def filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled series of closing prices for each stock."""
    views = MartViews(spark, data_dir)
    return calendars.forward_fill_closes(
        views.bars(), calendars.Calendar.of_trading_days(views.read(RAW_PRICES))
    )


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when a stock was quoted but not traded, to distinguish real flat prices from feed errors."""
    return calendars.find_trading_halts(MartViews(spark, data_dir).bars())


def vanished_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks that no longer appear in recent crawls."""
    return listings.find_delisted_stocks(Folder(spark, data_dir).read(RAW_LISTINGS))


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each stock's name and market."""
    return listings.build_validity_periods(Folder(spark, data_dir).read(RAW_LISTINGS))


def bars_with_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with the market and valuation metrics known before its trade date."""
    views = MartViews(spark, data_dir)
    return listings.with_point_in_time_valuation(
        views.bars().select(*BAR_KEY, "close"), views.read(RAW_LISTINGS)
    )


def universe_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks that entered or left the pricing universe at each crawl."""
    return listings.compute_universe_turnover(
        Folder(spark, data_dir).read(RAW_LISTINGS)
    )


def stock_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stock codes that belong to the same company."""
    return lineage.build_stock_lineage(Folder(spark, data_dir).read(RAW_LISTINGS))


def share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the splits detected in the price history, with their evidence, for review before they are applied."""
    views = MartViews(spark, data_dir)
    return splits.detect_splits(views.bars(), views.read(RAW_LISTINGS))


def adjust_for_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars, split-adjusted to the current share basis."""
    return splits.adjust_for_splits(
        MartViews(spark, data_dir).bars(), share_splits(spark, data_dir)
    )
