"""Maintenance jobs: bulk reloads, restoring dumps, retention and compaction."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from closingbell.functions.times import timestamp_ntz_literal
from closingbell.history.revisions import drop_unchanged_versions
from closingbell.marts.prices import (
    newest_bars,
    trade_date_filter,
    build_price_fact,
    collect_trade_dates,
)
from closingbell.marts.summary import market_summary
from closingbell.marts.supplied import validate_supplied_stocks
from closingbell.runtime import checkpoint, run_in_parallel
from closingbell.sources import files, tables
from closingbell.sources.tables import RAW_PRICES, Table
from closingbell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def reload_marts(
    warehouse: Warehouse,
    supplied_stocks: DataFrame,
    raw_prices: DataFrame,
    run_time: dt.datetime,
) -> int:
    """Fully refresh all three marts, using `supplied_stocks` for the dimension, and return its rejected row count.

    Existing mart data is always overwritten, even if the replacement is empty.
    """
    dimension, rejects = validate_supplied_stocks(supplied_stocks, run_time)
    rejected_count, _, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.reload(tables.REJECTED_STOCKS, rejects),
        lambda: warehouse.reload(tables.DIM_STOCK, dimension),
        lambda: warehouse.reload(tables.FACT_DAILY_PRICE, build_price_fact(raw_prices)),
    )
    summary = market_summary(
        warehouse.read(tables.FACT_DAILY_PRICE),
        warehouse.read(tables.DIM_STOCK),
        run_time,
    )
    warehouse.reload(tables.MARKET_SUMMARY, summary)
    log.info("Reloaded the marts; %d supplied rows were rejected", rejected_count)
    return rejected_count


def restore_dump(
    warehouse: Warehouse, table: Table, path: str, load_id: str
) -> tuple[int, int]:
    """Load CSV files into a table, and return the counts of loaded rows and quarantined malformed records."""
    valid_df, malformed_df = files.read_csv(warehouse.spark, table, path)
    loaded_count, malformed_count = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.copy_in(table, valid_df, load_id),
        lambda: warehouse.append(
            tables.MALFORMED_RECORDS, malformed_df, f"{load_id}-{table.name}"
        ),
    )
    log.info(
        "Restored %d rows of %s; %d records didn't fit",
        loaded_count,
        table.name,
        malformed_count,
    )
    return loaded_count, malformed_count


def expire(warehouse: Warehouse, table: Table, cutoff: dt.datetime) -> int:
    """Delete raw rows ingested before `cutoff` and return the count. Rows with a null `ingested_at` are kept.

    The latest version of each bar is also kept, because the fact table is rebuilt from raw prices. Loads without
    expired rows aren't rewritten. `Warehouse.superseded` lists the folders that this leaves unused.
    """
    is_before_cutoff = (col("ingested_at") < timestamp_ntz_literal(cutoff)) & isnotnull(
        "ingested_at"
    )
    existing_df = warehouse.read_loads(table, warehouse.loads(table))
    expired_ids = existing_df.filter(is_before_cutoff).select("load_id", "id")
    if table is RAW_PRICES:
        affected_df = existing_df.filter(
            trade_date_filter(collect_trade_dates(existing_df.filter(is_before_cutoff)))
        )
        expired_ids = checkpoint(
            expired_ids.join(newest_bars(affected_df, "id"), "id", "left_anti")
        )
    if counts_by_load := dict(expired_ids.groupBy("load_id").count().collect()):
        df = warehouse.read_loads(table.with_origin, counts_by_load)
        retained_df = (
            df.join(expired_ids, ["load_id", "id"], "left_anti")
            if table is RAW_PRICES
            else df.filter(~is_before_cutoff)
        )
        warehouse.rewrite_loads(table, counts_by_load, retained_df)
    deleted_count = sum(counts_by_load.values())
    log.info(
        "Deleted %d rows of %s ingested before %s", deleted_count, table.name, cutoff
    )
    return deleted_count


def compact_prices(warehouse: Warehouse) -> tuple[int, int]:
    """Drop raw price rows that duplicate a bar's previous version, and return the row counts before and after.

    The earliest duplicate is kept, so load any backlog of older downloads before compacting.
    """
    load_ids = warehouse.loads(RAW_PRICES)
    raw_prices = warehouse.read_loads(RAW_PRICES.with_origin, load_ids)
    count_before = raw_prices.count()
    count_after = (
        warehouse.rewrite_loads(
            RAW_PRICES, load_ids, drop_unchanged_versions(raw_prices)
        )
        if count_before
        else 0
    )
    log.info(
        "Compacted %s from %d to %d rows", RAW_PRICES.name, count_before, count_after
    )
    return count_before, count_after
