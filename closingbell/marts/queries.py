"""Queries over the marts built from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.marts import stocks, summary
from closingbell.marts.views import MartViews
from closingbell.sources.tables import DEFAULT_STOCKS, RAW_LISTINGS, RAW_SECTORS


def newest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest raw listing, including the columns that the dimension omits."""
    return stocks.newest_listings(MartViews(spark, data_dir).read(RAW_LISTINGS))


def newest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each daily bar."""
    return MartViews(spark, data_dir).bars()


def one_sector_per_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single sector assigned to each stock."""
    return stocks.deduplicate_stock_sectors(
        MartViews(spark, data_dir).read(RAW_SECTORS)
    )


def target_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks tracked by the price job, with their tickers."""
    views = MartViews(spark, data_dir)
    return stocks.target_universe(views.stocks(), views.read(DEFAULT_STOCKS))


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary rolled up by sector, by market and across all markets."""
    views = MartViews(spark, data_dir)
    return summary.sector_rollup(views.bars(), views.dimension())
