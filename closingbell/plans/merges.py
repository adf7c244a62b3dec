"""Batch upserts into warehouse tables. Each merge logs its action per key before writing to the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from closingbell.marts.prices import trade_date_filter, collect_trade_dates
from closingbell.marts.stocks import ATTRIBUTE_COLUMNS, build_stock_dimension
from closingbell.operators.versions import latest_per_key, recency
from closingbell.plans.run import Run
from closingbell.runtime import checkpoint
from closingbell.sources.tables import (
    BAR_CHANGES,
    BAR_KEY,
    CURRENT_BARS,
    DIM_STOCK,
    STOCK_CHANGES,
    Table,
)
from closingbell.sources.warehouse import Warehouse


def merge_bars(warehouse: Warehouse, raw_prices: DataFrame, load_id: str) -> None:
    """Upsert raw price rows into `current_bars`, never overwriting a newer version with an older one.

    Each key in the batch is logged in `bar_changes` as `inserted`, `updated` or `stale`. Only the
    batch's trade dates are read, and only dates with inserts or updates are rewritten.
    """
    values = struct(
        recency().alias("recency"),
        *(name for name in CURRENT_BARS.columns if name not in BAR_KEY),
    )
    source_df = latest_per_key(raw_prices, BAR_KEY).select(
        *BAR_KEY, values.alias("offered")
    )
    existing_bars = warehouse.read_dates(CURRENT_BARS, collect_trade_dates(raw_prices))
    target_df = existing_bars.select(*BAR_KEY, values.alias("stored"))
    action = (
        when(isnull("stored"), "inserted")
        .when(col("offered.recency") > col("stored.recency"), "updated")
        .when(isnotnull("offered"), "stale")
    )
    should_upsert = col("action").isin("inserted", "updated")
    joined_df = target_df.join(source_df, list(BAR_KEY), "full").withColumn(
        "action", action
    )
    resolved_df = joined_df.withColumn(
        "winner", when(should_upsert, col("offered")).otherwise(col("stored"))
    )
    merged_df = checkpoint(
        resolved_df.select(*BAR_KEY, "winner.*", "action").drop("recency")
    )
    warehouse.append(BAR_CHANGES, merged_df.filter(isnotnull("action")), load_id)
    warehouse.replace_dates(
        CURRENT_BARS,
        merged_df.filter(
            trade_date_filter(collect_trade_dates(merged_df.filter(should_upsert)))
        ),
    )


def merge_listings(
    warehouse: Warehouse, listings: DataFrame, raw_sectors: DataFrame, run: Run
) -> None:
    """Upsert listings into the stock dimension, assuming they are newer than its rows. No stock is deleted.

    Each stock in the batch takes its entire row from the batch and is logged in `stock_changes` as `new`,
    `changed` or `same`.
    """
    source_df = checkpoint(build_stock_dimension(listings, raw_sectors, run.clock))
    attributes = struct(*ATTRIBUTE_COLUMNS)
    target_df = warehouse.read(DIM_STOCK).select(
        "stock_code", attributes.alias("before")
    )
    action = (
        when(isnull("before"), "new")
        .when(attributes == col("before"), "same")
        .otherwise("changed")
    )
    warehouse.append(
        STOCK_CHANGES,
        source_df.join(target_df, "stock_code", "left").withColumn("action", action),
        run.load_id,
    )
    warehouse.upsert(DIM_STOCK, source_df)


def read_bars_with_merge_actions(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the current bars with the given load's merge `action`, or `untouched` for bars not in its batch."""
    return _join_merge_actions(warehouse, CURRENT_BARS, BAR_CHANGES, load_id).fillna(
        "untouched", "action"
    )


def read_dimension_with_merge_actions(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the stock dimension with the given load's merge `action`, or `absent` for stocks not in its batch."""
    return _join_merge_actions(warehouse, DIM_STOCK, STOCK_CHANGES, load_id).fillna(
        "absent", "action"
    )


def _join_merge_actions(
    warehouse: Warehouse, table: Table, change_log: Table, load_id: str
) -> DataFrame:
    return warehouse.read(table).join(
        warehouse.read_loads(change_log, [load_id]).drop("load_id"),
        list(table.key),
        "left",
    )
