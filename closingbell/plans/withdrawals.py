"""Roll back bad price loads: delete their raw rows and restate the marts as if they had never been loaded.

The rows are first archived as a load of `withdrawn_prices`. Every later step is derived from that load and is
idempotent, so an interrupted withdrawal is resumed by the next one.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, isnull, lit, struct, when

from closingbell.functions.times import date_of, is_on_date
from closingbell.marts.prices import newest_bars
from closingbell.operators.skew import lookup_join
from closingbell.plans.prices import rebuild_fact, refresh_fact
from closingbell.plans.restating import FACT_WITH_LINEAGE, Restatement
from closingbell.plans.run import Run
from closingbell.plans.summary import restate_summary
from closingbell.sources.tables import (
    BAR_KEY,
    OHLCV_COLUMNS,
    FACT_DAILY_PRICE,
    MARKET_SUMMARY,
    RAW_PRICES,
    RESTATED_BARS,
    WITHDRAWN_PRICES,
)
from closingbell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORTED_COLUMNS = ("close", "volume", "change_rate")


def withdraw_prices(
    warehouse: Warehouse, load_dates: Collection[dt.date], stocks: DataFrame, run: Run
) -> int:
    """Withdraw raw prices ingested on `load_dates`, and return the row count. Rows with null `ingested_at` are kept.

    Each affected bar reverts to an older version, or is deleted if it has none, and the next bar's return is
    recomputed. Only the changed dates are re-aggregated with `stocks` and rewritten; a date or market with no bars
    left is deleted. `withdrawal_report` lists the changes. If there are no rows left to withdraw, no table changes.

    Withdraw bad loads before running compaction or expiry, which drop older versions that a rollback may need.
    """
    for unfinished_load_id in sorted(
        warehouse.loads(WITHDRAWN_PRICES) - warehouse.loads(MARKET_SUMMARY)
    ):
        _resume_withdrawal(warehouse, stocks, Run(run.clock, unfinished_load_id))

    raw_prices = warehouse.read_loads(
        RAW_PRICES.with_origin, warehouse.loads(RAW_PRICES)
    )
    bad_rows = raw_prices.filter(_is_ingested_on(load_dates))
    withdrawn_count = 0
    if not bad_rows.isEmpty():
        if warehouse.has_load(WITHDRAWN_PRICES, run.load_id):
            raise ValueError(
                f"Another withdrawal already has the load id {run.load_id}"
            )
        refresh_fact(warehouse)
        withdrawn_count = warehouse.append(
            WITHDRAWN_PRICES,
            bad_rows.withColumnRenamed("load_id", "raw_load"),
            run.load_id,
        )
        changed_dates = _restate_fact(warehouse, run.load_id)
        _finish_withdrawal(warehouse, changed_dates, stocks, run)
    log.info("Withdrew %d rows of %s", withdrawn_count, RAW_PRICES.name)
    return withdrawn_count


def withdrawal_report(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the bars a withdrawal `removed` or `restated`, with the summary's current stock count for their date."""
    bars = warehouse.read_loads(
        RESTATED_BARS, warehouse.loads(RESTATED_BARS) & {load_id}
    )
    daily_counts = (
        warehouse.read(MARKET_SUMMARY)
        .groupBy("trade_date")
        .agg(F.sum("total_stocks").alias("day_stocks"))
    )
    report = bars.join(broadcast(daily_counts), "trade_date", "left").fillna(
        {"day_stocks": 0}
    )
    return report.select(*RESTATED_BARS.columns, "day_stocks")


def _resume_withdrawal(warehouse: Warehouse, stocks: DataFrame, run: Run) -> None:
    (dates,) = _collect_distinct_values(warehouse, run.load_id, "trade_date")
    if warehouse.has_load(RESTATED_BARS, run.load_id):
        # The report is written just before the fact table, so the interruption may have left a fact date missing.
        rebuild_fact(warehouse, dates)
    else:
        _restate_fact(warehouse, run.load_id)
    _finish_withdrawal(warehouse, dates, stocks, run)


def _restate_fact(warehouse: Warehouse, load_id: str) -> list[dt.date]:
    """Remove the archived rows from the raw and fact tables, and return the fact table's changed dates."""
    raw_loads, load_dates, dates = _collect_distinct_values(
        warehouse, load_id, "raw_load", date_of("ingested_at"), "trade_date"
    )
    is_withdrawn = _is_ingested_on(load_dates)
    retained_rows = warehouse.read_loads(RAW_PRICES.with_origin, raw_loads).filter(
        isnull("ingested_at") | ~is_withdrawn
    )
    warehouse.rewrite_loads(RAW_PRICES, raw_loads, retained_rows)

    # A bar stored without lineage may also have come from a withdrawn version.
    affected_keys = (
        warehouse.read_dates(FACT_WITH_LINEAGE, dates)
        .filter(is_withdrawn | isnull("id"))
        .select(*BAR_KEY)
    )
    remaining_versions = lookup_join(
        warehouse.read_dates(RAW_PRICES, dates), affected_keys, BAR_KEY, "left_semi"
    )
    restored_bars = affected_keys.join(
        newest_bars(remaining_versions, *FACT_DAILY_PRICE.origin), list(BAR_KEY), "left"
    )
    restatement = Restatement.of(warehouse, restored_bars, overrule=True)
    warehouse.append(
        RESTATED_BARS, _diff_bars(restatement.replaced(), restatement.changed), load_id
    )
    restatement.store()
    return restatement.dates


def _finish_withdrawal(
    warehouse: Warehouse, dates: list[dt.date], stocks: DataFrame, run: Run
) -> None:
    restate_summary(warehouse, dates, stocks, run.clock)
    warehouse.mark_applied(MARKET_SUMMARY, [run.load_id])


def _diff_bars(existing: DataFrame, changed: DataFrame) -> DataFrame:
    """Return old and new values for the changed bars, excluding those that revert to identical values."""
    values = struct(*OHLCV_COLUMNS, "change_rate")
    new_values = changed.select(*BAR_KEY, when(~col("gone"), values).alias("new"))
    joined = existing.select(*BAR_KEY, values.alias("old")).join(
        new_values, list(BAR_KEY)
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *BAR_KEY,
        when(isnull("new"), "removed").otherwise("restated").alias("action"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in _REPORTED_COLUMNS
            for side in ("old", "new")
        ),
    )


def _collect_distinct_values(
    warehouse: Warehouse, load_id: str, *columns: Column | str
) -> tuple[list, ...]:
    """Collect a withdrawal's distinct values for each column. Meant for low-cardinality columns (dates, load ids)."""
    return tuple(
        warehouse.read_loads(WITHDRAWN_PRICES, [load_id])
        .agg(*map(collect_set, columns))
        .first()
    )


def _is_ingested_on(load_dates: Collection[dt.date]) -> Column:
    return reduce(
        or_, (is_on_date("ingested_at", day) for day in load_dates), lit(False)
    )
