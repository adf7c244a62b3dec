"""Entry points that run each job on a folder of tables in a new scratch warehouse and return its output table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closingbell.ingest.sectors import MEMBERSHIP_COLUMNS
from closingbell.marts.views import MartViews
from closingbell.plans import daily, maintenance
from closingbell.plans.listings import (
    load_listing_pages,
    load_sector_pages,
    run_listing_job,
)
from closingbell.plans.prices import load_quotes, rebuild_fact, run_price_job
from closingbell.plans.run import Run
from closingbell.plans.summary import (
    publish_if_prices_pass,
    run_summary_job,
    overwrite_summary_partitions,
)
from closingbell.plans.withdrawals import withdraw_prices, withdrawal_report
from closingbell.quality.audits import control_totals
from closingbell.quality.log import QualityError
from closingbell.runtime import (
    checkpoint,
    run_in_parallel,
    scratch_path,
    create_local_dataframe,
)
from closingbell.sources import files, tables
from closingbell.sources.folder import Folder
from closingbell.sources.warehouse import Warehouse

_EVENING_RUN_TIME = dt.datetime(2025, 3, 28, 18)


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listing pages into an empty raw table, and return its rows with their source page."""
    warehouse = Warehouse.scratch(spark)
    load_listing_pages(
        warehouse, Folder(spark, data_dir).read(tables.LISTING_PAGES), Run().load_id
    )
    return warehouse.read(tables.RAW_LISTINGS.with_origin).drop("id", "rank_no")


def ingest_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored sector snapshot from the sector pages, and return the memberships."""
    warehouse = Warehouse.scratch(spark)
    source = Folder(spark, data_dir)
    warehouse.create_missing(source, tables.RAW_SECTORS)
    load_sector_pages(
        warehouse,
        source.read(tables.SECTOR_LIST_PAGES),
        source.read(tables.SECTOR_PAGES),
        Run().load_id,
    )
    return warehouse.read(tables.RAW_SECTORS).select(*MEMBERSHIP_COLUMNS)


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flat quotes into an empty raw table, and return its bars with their source download."""
    warehouse = Warehouse.scratch(spark)
    load_quotes(warehouse, Folder(spark, data_dir).read(tables.QUOTES), Run().load_id)
    return warehouse.read(tables.RAW_PRICES.with_origin).drop("id", "ticker")


def dim_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the stock dimension."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(tables.DIM_STOCK, MartViews(spark, data_dir).dimension())
    return warehouse.read(tables.DIM_STOCK)


def fact_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the price fact table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_dates(tables.FACT_DAILY_PRICE, MartViews(spark, data_dir).fact())
    return warehouse.read(tables.FACT_DAILY_PRICE)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and check the daily summary of each market."""
    warehouse = Warehouse.scratch(spark)
    views = MartViews(spark, data_dir)
    run_summary_job(warehouse, views.bars(), views.stocks(), Run())
    return warehouse.read(tables.MARKET_SUMMARY)


def listing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the listing job on top of the stored history, and return the stock dimension."""
    warehouse = Warehouse.scratch(spark)
    source = Folder(spark, data_dir)
    warehouse.create_missing(
        source, tables.RAW_LISTINGS, tables.RAW_SECTORS, tables.QUALITY_LOG
    )
    run_listing_job(warehouse, source, Run())
    return warehouse.read(tables.DIM_STOCK)


def price_run(
    spark: SparkSession, data_dir: str, clock: dt.datetime = _EVENING_RUN_TIME
) -> DataFrame:
    """Run the price job for the largest listed stocks on top of the stored history, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    views = MartViews(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: warehouse.create_missing(views, tables.RAW_PRICES, tables.QUALITY_LOG),
        lambda: warehouse.replace(tables.DIM_STOCK, views.stocks()),
    )
    run_price_job(warehouse, views, Run(clock))
    return warehouse.read(tables.FACT_DAILY_PRICE)


def cold_start_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price job on an empty warehouse, falling back to the default stocks, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    run_price_job(warehouse, Folder(spark, data_dir), Run())
    return warehouse.read(tables.FACT_DAILY_PRICE)


def end_of_day_run(
    spark: SparkSession, data_dir: str, clock: dt.datetime = _EVENING_RUN_TIME
) -> DataFrame:
    """Run the three daily jobs on all landed data, and return the summary."""
    warehouse = Warehouse.scratch(spark)
    daily.end_of_day(warehouse, Folder(spark, data_dir), Run(clock))
    return warehouse.read(tables.MARKET_SUMMARY)


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[dt.datetime] = (dt.datetime(2025, 3, 23, 12), _EVENING_RUN_TIME),
) -> DataFrame:
    """Try to publish the summary independently at each run time, and report which runs the price checks blocked."""
    views = MartViews(spark, data_dir)

    def try_publish(clock: dt.datetime) -> tuple:
        warehouse = Warehouse.scratch(spark)
        blocking_checks = []
        try:
            publish_if_prices_pass(
                warehouse, views.read(tables.RAW_PRICES), views.stocks(), Run(clock)
            )
        except QualityError as error:
            blocking_checks = error.check_names
        checks_logged, summary_rows = (
            warehouse.read(table).count()
            for table in (tables.QUALITY_LOG, tables.MARKET_SUMMARY)
        )
        return (
            clock,
            checks_logged,
            blocking_checks,
            bool(blocking_checks),
            summary_rows,
        )

    return create_local_dataframe(
        spark,
        run_in_parallel(spark, *(partial(try_publish, clock) for clock in clocks)),
        "as_of timestamp_ntz, checks_logged bigint, not_passed array<string>, stopped boolean, summary_rows bigint",
    )


def reload_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the marts from the supplied stocks and the raw prices, and return the summary."""
    warehouse = Warehouse.scratch(spark)
    source = Folder(spark, data_dir)
    supplied_stocks = source.read(tables.SUPPLIED_STOCKS)
    raw_prices = source.read(tables.RAW_PRICES)
    maintenance.reload_marts(warehouse, supplied_stocks, raw_prices, dt.datetime.now())
    return warehouse.read(tables.MARKET_SUMMARY)


def raw_retention(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """Delete listing history older than `cutoff` from a stored copy, and return the remaining rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_missing(Folder(spark, data_dir), tables.RAW_LISTINGS)
    maintenance.expire(warehouse, tables.RAW_LISTINGS, cutoff)
    return warehouse.read(tables.RAW_LISTINGS)


def compact_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stored copy of the raw prices, and return the remaining rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_missing(Folder(spark, data_dir), tables.RAW_PRICES)
    maintenance.compact_prices(warehouse)
    return warehouse.read(tables.RAW_PRICES)


def withdraw_price_loads(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[dt.date] = (dt.date(2025, 1, 15), dt.date(2025, 3, 21)),
) -> DataFrame:
    """Roll back the loads of `load_dates` in a stored copy of the raw prices and marts, and return the changed bars."""
    warehouse = Warehouse.scratch(spark)
    views = MartViews(spark, data_dir)
    run = Run()
    stocks, _ = run_in_parallel(
        spark,
        lambda: checkpoint(views.stocks()),
        lambda: warehouse.create_missing(views, tables.RAW_PRICES),
    )
    rebuild_fact(warehouse)
    overwrite_summary_partitions(
        warehouse, warehouse.read(tables.FACT_DAILY_PRICE), stocks, run.clock
    )
    withdraw_prices(warehouse, load_dates, stocks, run)
    return withdrawal_report(warehouse, run.load_id)


def load_raw_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the raw listings to CSV, restore them into a warehouse, and return control totals for the loaded rows."""
    warehouse = Warehouse.scratch(spark)
    dump_path = scratch_path(spark, "dump")
    files.dump_csv(
        Folder(spark, data_dir).read(tables.RAW_LISTINGS),
        tables.RAW_LISTINGS,
        dump_path,
    )
    maintenance.restore_dump(warehouse, tables.RAW_LISTINGS, dump_path, Run().load_id)
    return control_totals(warehouse.read(tables.RAW_LISTINGS))
