"""Entry points that fit the models to a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closingbell.ingest.quotes import quote_bars
from closingbell.marts.views import MartViews
from closingbell.models import anomalies, factors, forecasts, peers, sectors, valuation
from closingbell.sources.tables import FLASH_QUOTES, QUOTES, RAW_SECTORS

_HOLDOUT_START_DATE = dt.date(2025, 2, 1)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three factors that explain the largest share of daily returns."""
    return factors.compute_return_factors(MartViews(spark, data_dir).fact())


def similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five peers with the most similar returns for each stock."""
    return peers.find_similar_stocks(MartViews(spark, data_dir).fact())


def infer_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's sector from its returns, to fill in missing labels and flag suspect ones."""
    views = MartViews(spark, data_dir)
    return sectors.infer_sectors(views.fact(), views.read(RAW_SECTORS))


def valuation_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's fair price-to-book ratio from its sector and return on equity."""
    return valuation.estimate_fair_price_to_book(MartViews(spark, data_dir).dimension())


def valuation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into four valuation styles."""
    return valuation.cluster_valuation_styles(MartViews(spark, data_dir).stocks())


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = _HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast daily log volume from `cutoff` on."""
    return forecasts.volume_forecast(MartViews(spark, data_dir).bars(), cutoff)


def next_day_direction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = _HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each return from `cutoff` on is positive."""
    return forecasts.next_day_direction(MartViews(spark, data_dir).fact(), cutoff)


def bad_bar_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming bar by how likely it is to be a feed error."""
    views = MartViews(spark, data_dir)
    return anomalies.score_bars(
        quote_bars(views.read(QUOTES)).drop("source"), views.bars()
    )


def flash_quote_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar of the early, less reliable flash feed for errors, to decide which are safe to display."""
    views = MartViews(spark, data_dir)
    return anomalies.score_bars(
        quote_bars(views.read(FLASH_QUOTES)).drop("source"), views.bars()
    )
