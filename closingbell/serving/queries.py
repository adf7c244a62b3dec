"""Read queries and exports computed directly from a directory of raw tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closingbell.marts.summary import market_summary
from closingbell.marts.views import MartViews
from closingbell.runtime import checkpoint, scratch_path
from closingbell.serving import batches, reads
from closingbell.serving.recent import compute_recent_summary
from closingbell.sources import files
from closingbell.sources.database import Database
from closingbell.sources.folder import Folder
from closingbell.sources.tables import (
    DIM_STOCK,
    FACT_DAILY_PRICE,
    QUALITY_LOG,
    RAW_PRICES,
    READ_REQUESTS,
    REJECTED_REQUESTS,
    UNSERVED_STOCKS,
    Table,
)
from closingbell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def list_stocks(
    spark: SparkSession,
    data_dir: str,
    market_type: str | None = "KOSPI",
    limit: int = 50,
) -> DataFrame:
    """Return a market's top stocks by market cap, and report stocks excluded for a missing required field."""
    dimension = checkpoint(MartViews(spark, data_dir).dimension())
    stocks = reads.list_stocks(dimension, market_type, limit)
    _report_rejected_rows(
        reads.get_incomplete_records(dimension, DIM_STOCK),
        UNSERVED_STOCKS,
        "stocks lack a required field",
    )
    return stocks


def get_stock(
    spark: SparkSession, data_dir: str, stock_code: str = "004213"
) -> DataFrame:
    """Return a stock's current record."""
    return reads.get_stock(MartViews(spark, data_dir).dimension(), stock_code)


def stock_prices(
    spark: SparkSession,
    data_dir: str,
    stock_code: str = "004213",
    start_date: dt.date | None = dt.date(2024, 12, 2),
    end_date: dt.date | None = dt.date(2025, 2, 28),
    limit: int = 30,
) -> DataFrame:
    """Return a stock's latest bars in a date range."""
    return reads.stock_prices(
        MartViews(spark, data_dir).fact(), stock_code, start_date, end_date, limit
    )


def recent_market_summary(
    spark: SparkSession, data_dir: str, market_type: str | None = "", limit: int = 10
) -> DataFrame:
    """Return the latest market summary rows, aggregating only the dates that could appear in the result."""
    views = MartViews(spark, data_dir)
    return compute_recent_summary(
        views.read(RAW_PRICES), views.stocks(), market_type, limit, dt.datetime.now()
    )


def quality_logs(
    spark: SparkSession, data_dir: str, status: str | None = "FAIL", limit: int = 20
) -> DataFrame:
    """Return the latest logged check results with the given status."""
    return reads.quality_logs(Folder(spark, data_dir).read(QUALITY_LOG), status, limit)


def get_stock_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged stock lookups."""
    views = MartViews(spark, data_dir)
    return batches.serve_stock_lookups(views.read(READ_REQUESTS), views.dimension())


def stock_prices_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged price requests, and report those rejected for an out-of-range limit."""
    views = MartViews(spark, data_dir)
    requests = views.read(READ_REQUESTS).filter(col("endpoint") == "prices")
    _report_rejected_rows(
        batches.get_invalid_limit_requests(requests),
        REJECTED_REQUESTS,
        "price requests have a limit out of range",
    )
    return batches.serve_price_requests(requests, views.fact())


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and result row count of each logged request."""
    views = MartViews(spark, data_dir)
    stocks = DIM_STOCK.conform(
        checkpoint(views.stocks().select("stock_code", "stock_name", "market_type"))
    )
    bars = views.blank_bars()
    summary = market_summary(bars, stocks, dt.datetime.now())
    return batches.classify_requests(
        views.read(READ_REQUESTS), stocks, bars, summary, views.read(QUALITY_LOG)
    )


def export_price_results(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the price fact table as JSON Lines and read it back."""
    path = path or scratch_path(spark, "export")
    files.export_json(MartViews(spark, data_dir).fact(), FACT_DAILY_PRICE, path)
    return files.read_json(spark, FACT_DAILY_PRICE, path)


def database_round_trip(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish the stock dimension to a database, republish it as a full refresh, and read it back."""
    database = Database.of_session(spark, url)
    dimension = checkpoint(MartViews(spark, data_dir).dimension())
    database.publish(DIM_STOCK, dimension)
    database.publish(DIM_STOCK, dimension)
    return database.read(DIM_STOCK).drop("updated_at")


def _report_rejected_rows(df: DataFrame, table: Table, reason: str) -> None:
    """Write rejected rows to a scratch warehouse and log their count and location."""
    warehouse = Warehouse.scratch(df.sparkSession)
    if count := warehouse.replace(table, df):
        log.warning("%d %s; see %s", count, reason, warehouse.path(table))
