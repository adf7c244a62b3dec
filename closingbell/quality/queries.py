"""Data quality checks, audits and reports over a directory of tables. Check results go to a new scratch warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from closingbell.marts.stocks import target_universe
from closingbell.marts.summary import market_summary
from closingbell.marts.views import MartViews
from closingbell.quality import audits, checks, log
from closingbell.quality.checks import CheckSuite
from closingbell.quality.quarantine import quarantine_invalid_bars
from closingbell.sources.folder import Folder
from closingbell.sources.tables import (
    DEFAULT_STOCKS,
    QUALITY_LOG,
    QUARANTINED_BARS,
    QUOTES,
    RAW_LISTINGS,
    RAW_PRICES,
    RAW_SECTORS,
)
from closingbell.sources.warehouse import Warehouse

_RAW_TABLES = (RAW_LISTINGS, RAW_PRICES, RAW_SECTORS)
_DEFAULT_CHECK_TIME = dt.datetime(2025, 3, 23, 12)


def listing_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log the raw listing checks: row count and null ratios for name and market."""
    return _run_and_log_suites(spark, data_dir, [checks.LISTING_SUITE])


def price_suite(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = _DEFAULT_CHECK_TIME
) -> DataFrame:
    """Run and log the raw price checks: row count, close price null ratio and freshness."""
    return _run_and_log_suites(spark, data_dir, [checks.PRICE_SUITE], as_of)


def summary_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the market summary is not empty and log the result."""
    views = MartViews(spark, data_dir)
    as_of = dt.datetime.now()
    return _log_to_scratch_warehouse(
        checks.SUMMARY_SUITE.verdicts(
            market_summary(views.blank_bars(), views.stocks(), as_of), as_of
        )
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log a minimum row count check on each raw table."""
    checks_by_table = {
        RAW_LISTINGS: checks.LISTING_ROW_COUNT_CHECK,
        RAW_PRICES: checks.PRICE_ROW_COUNT_CHECK,
        RAW_SECTORS: checks.RowCount(1),
    }
    return _run_and_log_suites(
        spark,
        data_dir,
        [CheckSuite(table, [check]) for table, check in checks_by_table.items()],
    )


def check_null_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log a null ratio check on every column of the raw tables."""
    return _run_and_log_suites(
        spark, data_dir, [checks.null_ratio_suite(table) for table in _RAW_TABLES]
    )


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = _DEFAULT_CHECK_TIME
) -> DataFrame:
    """Run and log a freshness check on each raw table."""
    return _run_and_log_suites(
        spark,
        data_dir,
        [CheckSuite(table, [checks.Freshness("ingested_at")]) for table in _RAW_TABLES],
        as_of,
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log the key and not-null constraint checks on the raw tables."""
    return _run_and_log_suites(
        spark, data_dir, [checks.constraint_suite(table) for table in _RAW_TABLES]
    )


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log range checks on raw prices and volumes, and return each result with its metrics."""
    metrics = from_json(
        "details", "too_low bigint, too_high bigint, min_value bigint, max_value bigint"
    )
    results = _run_and_log_suites(
        spark, data_dir, [checks.PRICE_RANGE_SUITE]
    ).withColumn("figures", metrics)
    return results.select(
        "check_name", "table_name", "check_type", "status", "figures.*"
    )


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid bars separately, and return the quarantined bars with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine_invalid_bars(warehouse, MartViews(spark, data_dir).fact())
    return warehouse.read(QUARANTINED_BARS)


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns of the listing history and flag unparseable values."""
    return audits.parse_listing_numerics(Folder(spark, data_dir).read(RAW_LISTINGS))


def stock_freshness(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 3, 23)
) -> DataFrame:
    """Return the age of each listed stock's latest bar."""
    source = Folder(spark, data_dir)
    return audits.stock_freshness(
        source.read(RAW_LISTINGS), source.read(RAW_PRICES), as_of
    )


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw tables contain each stock and whether it is included in the market summary."""
    source = Folder(spark, data_dir)
    return audits.stock_coverage(
        source.read(RAW_LISTINGS), source.read(RAW_SECTORS), source.read(RAW_PRICES)
    )


def reconcile_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scraped prices that differ from the quoted close by more than one percent."""
    views = MartViews(spark, data_dir)
    return audits.find_close_mismatches(views.read(RAW_LISTINGS), views.bars())


def market_cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose market cap is an outlier relative to the stock's typical value."""
    return audits.find_market_cap_outliers(Folder(spark, data_dir).read(RAW_LISTINGS))


def target_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the landed quotes for each stock in the price job's target universe."""
    views = MartViews(spark, data_dir)
    return audits.summarise_target_deliveries(
        target_universe(views.stocks(), views.read(DEFAULT_STOCKS)), views.read(QUOTES)
    )


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive non-passing results into incidents."""
    return log.find_incidents(Folder(spark, data_dir).read(QUALITY_LOG))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate and final status per check and week."""
    return log.weekly_scorecard(Folder(spark, data_dir).read(QUALITY_LOG))


def _run_and_log_suites(
    spark: SparkSession,
    data_dir: str,
    suites: Sequence[CheckSuite],
    as_of: dt.datetime | None = None,
) -> DataFrame:
    source, as_of = Folder(spark, data_dir), as_of or dt.datetime.now()
    return _log_to_scratch_warehouse(
        reduce(
            DataFrame.unionByName,
            (suite.verdicts(source.read(suite.table), as_of) for suite in suites),
        )
    )


def _log_to_scratch_warehouse(results: DataFrame) -> DataFrame:
    return log.log_verdicts(
        Warehouse.scratch(results.sparkSession), results, "checks"
    ).drop("id")
