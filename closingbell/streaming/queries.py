"""Queries that replay historical data through a streaming job into a scratch warehouse and return the final table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from closingbell.sources import tables
from closingbell.sources.folder import Folder
from closingbell.sources.warehouse import Warehouse
from closingbell.streaming import jobs
from closingbell.streaming.board import build_latest_prices
from closingbell.streaming.inbox import replay


def refresh_revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price fact table built from streamed prices, including late and corrected bars."""
    return _replay_stream(spark, data_dir, jobs.maintain_fact, tables.RAW_PRICES).read(
        tables.FACT_DAILY_PRICE
    )


def stream_dim_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock dimension built from streamed listings."""
    job = partial(
        jobs.maintain_dimension,
        raw_sectors=Folder(spark, data_dir).read(tables.RAW_SECTORS),
    )
    return (
        _replay_stream(spark, data_dir, job, tables.RAW_LISTINGS)
        .read(tables.DIM_STOCK)
        .drop("updated_at")
    )


def stream_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market summary built from streamed prices and listings."""
    warehouse = _replay_stream(
        spark, data_dir, jobs.maintain_summary, tables.RAW_PRICES, tables.RAW_LISTINGS
    )
    return warehouse.read(tables.MARKET_SUMMARY).drop("updated_at")


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings parsed from streamed listing pages."""
    warehouse = _replay_stream(
        spark, data_dir, jobs.ingest_listing_pages, tables.LISTING_PAGES
    )
    return warehouse.read(tables.RAW_LISTINGS.with_origin).drop("id", "rank_no")


def stream_ingest_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars extracted from streamed wide-format quote frames."""
    warehouse = _replay_stream(
        spark, data_dir, jobs.ingest_quote_frames, tables.QUOTE_FRAMES
    )
    return (
        warehouse.read(tables.RAW_PRICES.with_origin)
        .withColumnRenamed("download_id", "frame_id")
        .drop("id")
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest bar and change rate from streamed prices."""
    return build_latest_prices(
        _replay_stream(spark, data_dir, jobs.maintain_board, tables.RAW_PRICES).read(
            tables.RECENT_BARS
        )
    )


def stream_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality check results for each day's price load."""
    return _replay_stream(
        spark, data_dir, jobs.check_daily_loads, tables.RAW_PRICES
    ).read(tables.LOAD_CHECKS)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *input_tables: tables.Table,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(Folder(spark, data_dir), input_tables, partial(job, warehouse=warehouse))
    return warehouse
