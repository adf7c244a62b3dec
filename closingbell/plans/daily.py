"""The end-of-day run and backfill of missed days.

Every step is idempotent: it either appends under the run's load id or overwrites its output, so an
interrupted run can be resumed by rerunning it.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import astuple, dataclass

from closingbell.functions.times import date_of
from closingbell.plans.listings import run_listing_job
from closingbell.plans.prices import run_price_job
from closingbell.plans.run import Run
from closingbell.plans.summary import run_summary_job
from closingbell.quality.checks import LISTING_SUITE, PRICE_SUITE, SUMMARY_SUITE
from closingbell.quality.log import read_logged_verdicts, require_pass
from closingbell.runtime import run_in_parallel, create_local_dataframe
from closingbell.sources import tables
from closingbell.sources.folder import Folder
from closingbell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

END_OF_DAY = dt.time(18)
HISTORY_TABLES = (
    tables.RAW_LISTINGS,
    tables.RAW_SECTORS,
    tables.RAW_PRICES,
    tables.QUALITY_LOG,
)
MART_TABLES = (tables.DIM_STOCK, tables.FACT_DAILY_PRICE, tables.MARKET_SUMMARY)


@dataclass(frozen=True)
class RunReport:
    """Counts of the raw rows and check results added by a run, and the resulting mart row counts."""

    listings_inserted: int
    prices_inserted: int
    dim_rows: int
    fact_rows: int
    summary_rows: int
    checks_logged: int


def end_of_day(
    warehouse: Warehouse,
    source: Folder,
    run: Run,
    incremental: bool = False,
    gate: bool = False,
) -> RunReport:
    """Run the listing, price and summary jobs in order on all data in `source`.

    Missing tables are created; the raw tables and quality log are seeded from `source` if it has copies.
    With `incremental`, the dimension and fact tables are updated from new loads only.
    Failed checks are non-blocking unless `gate` is set, which raises `QualityError` before the summary is published.
    A retry with the same load id keeps the originally logged check results.
    """
    warehouse.create_missing(source, *HISTORY_TABLES)
    listings_inserted = run_listing_job(warehouse, source, run, incremental=incremental)
    prices_inserted = run_price_job(warehouse, source, run, incremental=incremental)
    if gate:
        require_pass(
            read_logged_verdicts(warehouse, run.load_id, LISTING_SUITE, PRICE_SUITE)
        )
    dimension = warehouse.read(tables.DIM_STOCK)
    fact = warehouse.read(tables.FACT_DAILY_PRICE)
    run_summary_job(warehouse, fact, dimension, run)
    warehouse.create_missing(None, *MART_TABLES)

    check_results = read_logged_verdicts(
        warehouse, run.load_id, LISTING_SUITE, PRICE_SUITE, SUMMARY_SUITE
    )
    outputs = dimension, fact, warehouse.read(tables.MARKET_SUMMARY), check_results
    report = RunReport(
        listings_inserted,
        prices_inserted,
        *run_in_parallel(warehouse.spark, *(df.count for df in outputs)),
    )
    log.info("Finished %s: %s", run.load_id, report)
    return report


def find_pending_days(warehouse: Warehouse, source: Folder) -> list[dt.date]:
    """Return the days that have landed listing pages or quotes but no completed run, oldest first."""
    fetch_date = date_of("fetched_at")
    days = (
        source.read(tables.LISTING_PAGES)
        .select(fetch_date)
        .union(source.read(tables.QUOTES).select(fetch_date))
    )
    completed_loads = warehouse.loads(tables.DAILY_RUNS)
    return sorted(
        day
        for (day,) in days.distinct().collect()
        if _make_daily_run(day).load_id not in completed_loads
    )


def catch_up(warehouse: Warehouse, source: Folder, gate: bool = False) -> list[dt.date]:
    """Backfill each pending day by running `end_of_day` on that day's input, and return the days processed.

    A day is complete once it has a row in `daily_runs`.
    """
    days = find_pending_days(warehouse, source)
    for day in days:
        run = _make_daily_run(day)
        report = end_of_day(
            warehouse, source.fetched_on(day), run, incremental=True, gate=gate
        )
        report_df = create_local_dataframe(
            warehouse.spark, [(day, *astuple(report))], tables.DAILY_RUNS.ddl
        )
        warehouse.append(tables.DAILY_RUNS, report_df, run.load_id)
    return days


def _make_daily_run(day: dt.date) -> Run:
    return Run(dt.datetime.combine(day, END_OF_DAY), f"day-{day.isoformat()}")
