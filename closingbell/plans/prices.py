"""Price job: load the target stocks' landed quotes into raw prices, then update the price fact and run checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from closingbell.ingest.quotes import (
    empty_frames,
    frames_to_quotes,
    quote_bars,
    skipped_downloads,
)
from closingbell.marts.prices import newest_bars, build_price_fact, collect_trade_dates
from closingbell.marts.stocks import UNIVERSE_SIZE, target_universe
from closingbell.operators.skew import lookup_join
from closingbell.plans.restating import (
    FACT_WITH_LINEAGE,
    Restatement,
    get_or_build_date_range_index,
)
from closingbell.plans.run import Run
from closingbell.quality.checks import PRICE_SUITE
from closingbell.quality.log import run_suite
from closingbell.runtime import checkpoint, run_in_parallel
from closingbell.sources import tables
from closingbell.sources.folder import Folder
from closingbell.sources.tables import FACT_DAILY_PRICE, RAW_PRICES
from closingbell.sources.warehouse import Warehouse


def load_quotes(warehouse: Warehouse, quotes: DataFrame, load_id: str) -> int:
    """Append the quotes' bars to raw prices, record skipped downloads, and return the number of bars inserted."""
    warehouse.append(tables.SKIPPED_DOWNLOADS, skipped_downloads(quotes), load_id)
    bars = quote_bars(quotes, warehouse.read_loads(tables.SKIPPED_DOWNLOADS, [load_id]))
    return warehouse.append(
        RAW_PRICES, bars, load_id, number_by=("download_id", "row_no", "ticker")
    )


def load_frames(warehouse: Warehouse, frames: DataFrame, load_id: str) -> int:
    """Load wide-format downloads through `load_quotes`, and record any empty frames."""
    inserted, _ = run_in_parallel(
        warehouse.spark,
        lambda: load_quotes(warehouse, checkpoint(frames_to_quotes(frames)), load_id),
        lambda: warehouse.append(tables.EMPTY_FRAMES, empty_frames(frames), load_id),
    )
    return inserted


def rebuild_fact(warehouse: Warehouse, dates: Collection[dt.date] = ()) -> None:
    """Rebuild the fact table from all raw prices, fully overwriting every computed date and every date in `dates`."""
    load_ids = warehouse.loads(RAW_PRICES)
    fact = build_price_fact(
        warehouse.read_loads(RAW_PRICES, load_ids), *FACT_DAILY_PRICE.origin
    )
    warehouse.replace_dates(FACT_WITH_LINEAGE, fact, dates)
    get_or_build_date_range_index(warehouse)
    warehouse.mark_applied(FACT_DAILY_PRICE, load_ids)


def refresh_fact(warehouse: Warehouse) -> None:
    """Refresh the fact table incrementally, reading and rewriting only the dates affected by new raw loads.

    The result matches `rebuild_fact`. Each stored bar has lineage to its raw version, so earlier raw loads aren't
    read. Falls back to a full rebuild if an affected date was stored without lineage, or if a previous attempt at
    the same loads didn't finish, since an interrupted partition swap may have left a date missing.
    """
    applied_loads = warehouse.loads(FACT_DAILY_PRICE)
    pending_loads = warehouse.loads(RAW_PRICES) - applied_loads
    first_attempts = [
        warehouse.mark_begun(FACT_DAILY_PRICE, load_id) for load_id in pending_loads
    ]
    if not (applied_loads and all(first_attempts)):
        return rebuild_fact(warehouse)
    new_versions = warehouse.read_loads(RAW_PRICES, pending_loads)
    if dates := collect_trade_dates(new_versions):
        if (
            not warehouse.read_dates(FACT_WITH_LINEAGE, dates)
            .filter(isnull("id"))
            .isEmpty()
        ):
            return rebuild_fact(warehouse)
        Restatement.of(
            warehouse, newest_bars(new_versions, *FACT_DAILY_PRICE.origin)
        ).store()
    warehouse.mark_applied(FACT_DAILY_PRICE, pending_loads)


def run_price_job(
    warehouse: Warehouse,
    source: Folder,
    run: Run,
    universe_size: int = UNIVERSE_SIZE,
    incremental: bool = False,
) -> int:
    """Load the target stocks' quotes, update the fact table, log the price checks, and return the inserted bar count.

    The targets are the largest stocks in the stored dimension, or the default stocks if the dimension is
    missing or empty. With `incremental`, the fact table is refreshed instead of rebuilt.
    """
    targets = target_universe(
        warehouse.read(tables.DIM_STOCK),
        source.read(tables.DEFAULT_STOCKS),
        universe_size,
    )
    target_quotes = checkpoint(
        lookup_join(source.read(tables.QUOTES), targets, ["ticker"])
    )
    inserted = load_quotes(warehouse, target_quotes, run.load_id)
    run_in_parallel(
        warehouse.spark,
        lambda: refresh_fact(warehouse) if incremental else rebuild_fact(warehouse),
        lambda: run_suite(warehouse, PRICE_SUITE, run.clock, run.load_id),
    )
    return inserted
