"""Aggregation job: build the market summary from the fact and dimension tables, and run its quality check."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from closingbell.marts.prices import newest_bars, trade_date_filter, collect_trade_dates
from closingbell.marts.summary import (
    market_summary,
    compute_market_totals,
    adjust_totals_for_stock_changes,
    build_summary_from_totals,
)
from closingbell.operators.skew import lookup_join
from closingbell.plans.run import Run
from closingbell.quality.checks import PRICE_SUITE, SUMMARY_SUITE
from closingbell.quality.log import log_verdicts, require_pass, run_suite, suite_load_id
from closingbell.runtime import checkpoint, checkpoint_and_count, run_in_parallel
from closingbell.sources.tables import (
    FACT_DAILY_PRICE,
    MARKET_SUMMARY,
    RAW_PRICES,
    SUMMARY_TOTALS,
    SUMMARY_STOCK_SNAPSHOT,
)
from closingbell.sources.warehouse import Warehouse


def overwrite_summary_partitions(
    warehouse: Warehouse, bars: DataFrame, stocks: DataFrame, clock: dt.datetime
) -> None:
    """Overwrite each date present in the new summary. Other dates are kept, even those with no stocks left."""
    warehouse.replace_dates(MARKET_SUMMARY, market_summary(bars, stocks, clock))


def restate_summary(
    warehouse: Warehouse,
    dates: Sequence[dt.date],
    stocks: DataFrame,
    clock: dt.datetime,
) -> None:
    """Re-aggregate `dates` from the fact table, deleting the rows of any date or market with no bars left.

    Any exact totals maintained by `refresh_summary` are updated too, so a later refresh doesn't restore stale rows.
    """
    bars = warehouse.read_dates(FACT_DAILY_PRICE, dates)
    if warehouse.has(SUMMARY_TOTALS):
        warehouse.replace_dates(
            SUMMARY_TOTALS,
            compute_market_totals(bars, warehouse.read(SUMMARY_STOCK_SNAPSHOT)),
            dates,
        )
    warehouse.replace_dates(MARKET_SUMMARY, market_summary(bars, stocks, clock), dates)


def refresh_summary(
    warehouse: Warehouse, stocks: DataFrame, clock: dt.datetime
) -> None:
    """Incrementally sync the whole summary with `stocks` and the fact table, after a load was applied to that table.

    Dates in the new loads are re-aggregated. On other dates the stored totals are adjusted only for stocks whose
    market or metrics changed; if no stock changed, those dates' bars aren't read. Applying a delta is not
    idempotent, so the totals are rebuilt if a previous attempt at the same loads didn't finish.
    """
    applied_loads = warehouse.loads(SUMMARY_TOTALS)
    pending_loads = warehouse.loads(FACT_DAILY_PRICE) - applied_loads
    if not pending_loads:
        return
    first_attempts = [
        warehouse.mark_begun(SUMMARY_TOTALS, load_id) for load_id in pending_loads
    ]
    fact = warehouse.read(FACT_DAILY_PRICE)
    new_snapshot = checkpoint(SUMMARY_STOCK_SNAPSHOT.conform(stocks))

    if applied_loads and all(first_attempts):
        is_pending_date = trade_date_filter(
            collect_trade_dates(warehouse.read_loads(RAW_PRICES, pending_loads))
        )
        old_snapshot = warehouse.read(SUMMARY_STOCK_SNAPSHOT)
        retained_totals = warehouse.read(SUMMARY_TOTALS).filter(~is_pending_date)
        snapshot_diff = (
            old_snapshot.union(new_snapshot)
            .groupBy(*new_snapshot.columns)
            .count()
            .filter("count = 1")
        )
        changed_codes, has_stock_changes = checkpoint_and_count(
            snapshot_diff.select("stock_code")
        )
        if has_stock_changes:
            affected_bars = lookup_join(
                fact.filter(~is_pending_date),
                changed_codes,
                ["stock_code"],
                "left_semi",
            )
            retained_totals = adjust_totals_for_stock_changes(
                retained_totals, affected_bars, old_snapshot, new_snapshot
            )
        totals = retained_totals.unionByName(
            compute_market_totals(fact.filter(is_pending_date), new_snapshot)
        )
    else:
        totals = compute_market_totals(fact, new_snapshot)
        has_stock_changes = True

    totals = checkpoint(totals)
    outputs = {
        SUMMARY_TOTALS: totals,
        MARKET_SUMMARY: build_summary_from_totals(totals, clock),
    }
    outputs |= {SUMMARY_STOCK_SNAPSHOT: new_snapshot} if has_stock_changes else {}
    run_in_parallel(
        warehouse.spark,
        *(partial(warehouse.reload, *output) for output in outputs.items()),
    )
    warehouse.mark_applied(SUMMARY_TOTALS, pending_loads)


def run_summary_job(
    warehouse: Warehouse, bars: DataFrame, stocks: DataFrame, run: Run
) -> DataFrame:
    """Write the summary, then log its quality check and return the verdict."""
    overwrite_summary_partitions(warehouse, bars, stocks, run.clock)
    return run_suite(warehouse, SUMMARY_SUITE, run.clock, run.load_id)


def publish_if_prices_pass(
    warehouse: Warehouse, raw_prices: DataFrame, stocks: DataFrame, run: Run
) -> None:
    """Log the price checks, and write the summary only if all pass; otherwise raise `QualityError`."""
    verdicts = PRICE_SUITE.verdicts(raw_prices, run.clock)
    require_pass(
        log_verdicts(warehouse, verdicts, suite_load_id(PRICE_SUITE, run.load_id))
    )
    overwrite_summary_partitions(warehouse, newest_bars(raw_prices), stocks, run.clock)
