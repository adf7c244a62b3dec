"""Streaming jobs. Each returns a DataStreamWriter; the caller sets a trigger and starts it.

No job uses a watermark, because corrections can arrive weeks late and must still be applied. Each micro-batch
is written as one load, identified by the query and batch ids, so replaying it after a restart is idempotent.
Results are independent of batch boundaries and row order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from closingbell.functions.numbers import share
from closingbell.functions.times import date_of
from closingbell.marts.stocks import ATTRIBUTE_COLUMNS, current_stocks, newest_listings
from closingbell.operators.skew import lookup_join
from closingbell.operators.versions import recency
from closingbell.plans.listings import load_listing_pages, refresh_newest_listings
from closingbell.plans.merges import merge_listings
from closingbell.plans.prices import load_frames, refresh_fact
from closingbell.plans.run import Run
from closingbell.plans.summary import refresh_summary
from closingbell.quality.checks import PRICE_ROW_COUNT_CHECK, CLOSE_NULL_RATIO_CHECK
from closingbell.runtime import checkpoint, run_in_parallel
from closingbell.sources import tables
from closingbell.sources.warehouse import Warehouse
from closingbell.streaming.board import build_latest_prices, recent_bars


def ingest_listing_pages(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Parse listing pages and append their rows to the raw listings, deduplicating by page id."""
    return _build_stream_writer(
        pages,
        warehouse,
        "listings",
        _make_idempotent_loader(warehouse, tables.LOADED_PAGES, load_listing_pages),
    )


def ingest_quote_frames(frames: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append bars from wide-format quote frames to the raw prices, deduplicating by frame id."""
    return _build_stream_writer(
        frames,
        warehouse,
        "frames",
        _make_idempotent_loader(warehouse, tables.LOADED_FRAMES, load_frames),
    )


def maintain_fact(raw_prices: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update the price fact table. Stored raw prices act as the state, avoiding a growing state store."""
    return _build_stream_writer(
        raw_prices,
        warehouse,
        "fact",
        lambda batch_df, run: _apply_prices(warehouse, batch_df, run),
    )


def maintain_dimension(
    raw_listings: DataFrame, warehouse: Warehouse, raw_sectors: DataFrame | None = None
) -> DataStreamWriter:
    """Incrementally update the stock dimension, keeping only the latest listing per stock as state.

    A streamed listing applies only if it is newer than those in the warehouse. Sectors are looked up when a
    listing arrives, from `raw_sectors` if given, otherwise from the stored snapshot.
    """

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        sectors = (
            warehouse.read(tables.RAW_SECTORS) if raw_sectors is None else raw_sectors
        )
        refresh_newest_listings(warehouse)
        incoming_df = checkpoint(batch_df)
        existing_df = _filter_to_batch_stocks(
            warehouse.read(tables.LATEST_LISTINGS), incoming_df
        )
        latest_df = newest_listings(
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
        )
        merge_listings(warehouse, latest_df, sectors, run)

    latest_listing = max_by(
        struct("id", "ingested_at", *ATTRIBUTE_COLUMNS), recency()
    ).alias("listing")
    latest_per_stock = (
        raw_listings.dropna(subset="stock_code")
        .groupBy("stock_code")
        .agg(latest_listing)
    )
    return _build_stream_writer(
        latest_per_stock.select("stock_code", "listing.*"),
        warehouse,
        "dimension",
        process_batch,
    )


def maintain_summary(
    raw_prices: DataFrame, raw_listings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Update the fact table and market summary from both streams, in a single query to avoid write races."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        prices, listings = (
            batch_df.dropna(subset=column).select(f"{column}.*")
            for column in ("price", "listing")
        )
        run_in_parallel(
            warehouse.spark,
            lambda: _apply_prices(warehouse, prices, run),
            lambda: _apply_listings(warehouse, listings, run),
        )
        refresh_summary(
            warehouse, current_stocks(warehouse.read(tables.LATEST_LISTINGS)), run.clock
        )

    combined_stream = raw_prices.select(struct("*").alias("price")).unionByName(
        raw_listings.select(struct("*").alias("listing")), allowMissingColumns=True
    )
    return _build_stream_writer(combined_stream, warehouse, "summary", process_batch)


def maintain_board(raw_prices: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Store each stock's two latest bars and publish changed price board rows to `board_updates`.

    Bars are bucketed by stock. Each batch reads only its stocks' buckets and rewrites only those that change.
    """

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        old_bars = _filter_to_batch_stocks(
            warehouse.read_buckets(tables.RECENT_BARS, batch_df), batch_df
        )
        new_bars = checkpoint(
            recent_bars(old_bars.unionByName(batch_df)).select(*old_bars.columns)
        )
        # Publish before upserting: once the bars are stored, a replayed batch would detect no changes.
        warehouse.append(
            tables.BOARD_UPDATES,
            build_latest_prices(new_bars).subtract(build_latest_prices(old_bars)),
            run.load_id,
        )
        warehouse.upsert(
            tables.RECENT_BARS,
            _filter_to_batch_stocks(new_bars, new_bars.subtract(old_bars)),
            on=["stock_code"],
        )

    return _build_stream_writer(raw_prices, warehouse, "board", process_batch)


def check_daily_loads(raw_prices: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Run data quality checks on each day's price load, updating the results when late rows arrive."""
    daily_metrics = raw_prices.groupBy(date_of("ingested_at").alias("load_date")).agg(
        count(lit(1)).alias("loaded_rows"),
        count_if(isnull("close")).alias("null_closes"),
        F.min("trade_date").alias("oldest_trade_date"),
        F.max("trade_date").alias("newest_trade_date"),
    )
    row_count = col("loaded_rows")
    check_results = daily_metrics.withColumns(
        {
            "row_count_status": PRICE_ROW_COUNT_CHECK.status(row_count),
            "null_ratio_status": CLOSE_NULL_RATIO_CHECK.status(
                share(col("null_closes"), row_count)
            ),
        }
    )
    return _build_stream_writer(
        check_results,
        warehouse,
        "load-checks",
        lambda batch_df, run: warehouse.upsert(tables.LOAD_CHECKS, batch_df),
    )


def _build_stream_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, Run], object],
) -> DataStreamWriter:
    def process_batch_as_load(batch_df: DataFrame, batch_id: int) -> None:
        # The query id survives restarts but changes when the checkpoint is reset and batch ids start over.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, Run(load_id=f"{stream_name}-{query_id}-{batch_id}"))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_as_load
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{stream_name}"
    )


def _apply_prices(warehouse: Warehouse, prices: DataFrame, run: Run) -> None:
    warehouse.append(tables.RAW_PRICES, prices, run.load_id)
    refresh_fact(warehouse)


def _apply_listings(warehouse: Warehouse, listings: DataFrame, run: Run) -> None:
    warehouse.append(tables.RAW_LISTINGS, listings, run.load_id)
    refresh_newest_listings(warehouse)


def _make_idempotent_loader(
    warehouse: Warehouse,
    tracking_table: tables.Table,
    load_fn: Callable[[Warehouse, DataFrame, str], object],
) -> Callable[[DataFrame, Run], None]:
    """Return a batch handler that calls `load_fn` on rows whose ids no other batch has recorded in `tracking_table`."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        key = list(tracking_table.key)
        # Ids are mostly increasing, so filtering on the batch's id range lets the scan skip most earlier loads.
        in_range = col(key[0]).between(
            *batch_df.agg(F.min(key[0]), F.max(key[0])).first()
        )
        loaded_ids = warehouse.read_loads(
            tracking_table, warehouse.loads(tracking_table) - {run.load_id}
        ).filter(in_range)
        duplicate_ids = lookup_join(
            loaded_ids, batch_df.select(*key), key, "left_semi"
        ).select(*key)
        new_rows = lookup_join(batch_df, duplicate_ids, key, "left_anti")
        num_partitions = warehouse.spark.sparkContext.defaultParallelism
        load_fn(
            warehouse,
            new_rows.repartition(num_partitions, *key).dropDuplicates(key),
            run.load_id,
        )
        warehouse.append(tracking_table, new_rows, run.load_id)

    return process_batch


def _filter_to_batch_stocks(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, batch_df.select("stock_code").distinct(), ["stock_code"], "left_semi"
    )
