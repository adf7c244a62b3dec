"""The listing job: load landed pages into raw listings and sectors, then build and check the stock dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from closingbell.ingest.layout import DEFAULT_LAYOUT, PageLayout
from closingbell.ingest.listings import (
    listing_rejects,
    listing_rows,
    find_empty_pages,
    parse_listing_pages,
)
from closingbell.ingest.sectors import failed_sector_pages, get_latest_memberships
from closingbell.marts.stocks import newest_listings, build_stock_dimension
from closingbell.operators.ordered import add_monotonic_ids
from closingbell.plans.run import Run
from closingbell.quality.checks import LISTING_SUITE
from closingbell.quality.log import run_suite
from closingbell.runtime import checkpoint, run_in_parallel
from closingbell.sources import tables
from closingbell.sources.folder import Folder
from closingbell.sources.warehouse import Warehouse


def load_listing_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    load_id: str,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> int:
    """Append parsed stock rows to the raw listings, record rejects, and return the number of rows inserted."""
    parsed = checkpoint(parse_listing_pages(pages, layout))
    rejects = listing_rejects(parsed).unionByName(find_empty_pages(parsed))

    def append_rows() -> int:
        last_id = warehouse.last_id(tables.RAW_LISTINGS)
        listings = add_monotonic_ids(
            listing_rows(parsed, layout), ("page_id", "row_no"), last_id, place="row_no"
        )
        return warehouse.append(tables.RAW_LISTINGS, listings, load_id)

    inserted_count, _ = run_in_parallel(
        warehouse.spark,
        append_rows,
        lambda: warehouse.append(tables.LISTING_REJECTS, rejects, load_id),
    )
    return inserted_count


def load_sector_pages(
    warehouse: Warehouse,
    list_pages: DataFrame,
    member_pages: DataFrame,
    load_id: str,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> int:
    """Replace the sector snapshot with the latest crawl that has members, and return the membership count.

    If there is no such crawl, the snapshot is unchanged. Failed pages are recorded either way.
    """

    def replace_snapshot() -> int:
        memberships = get_latest_memberships(list_pages, member_pages, layout)
        if memberships is None:
            return 0
        # No logic depends on the order of these ids, and the memberships are checkpointed, so a retry reproduces them.
        return warehouse.replace(
            tables.RAW_SECTORS,
            memberships.withColumn("id", monotonically_increasing_id() + 1),
        )

    membership_count, _ = run_in_parallel(
        warehouse.spark,
        replace_snapshot,
        lambda: warehouse.append(
            tables.FAILED_SECTOR_PAGES, failed_sector_pages(member_pages), load_id
        ),
    )
    return membership_count


def refresh_newest_listings(warehouse: Warehouse) -> bool:
    """Merge pending raw loads into the `newest_listings` snapshot, and return whether they had any rows."""
    # If the snapshot was lost in an interrupted swap, ignore its load markers and reapply every load.
    applied_loads = (
        warehouse.loads(tables.LATEST_LISTINGS)
        if warehouse.has(tables.LATEST_LISTINGS)
        else set()
    )
    pending_loads = warehouse.loads(tables.RAW_LISTINGS) - applied_loads
    new_listings = warehouse.read_loads(tables.RAW_LISTINGS, pending_loads).drop(
        "load_id"
    )
    has_new_rows = not new_listings.isEmpty()
    if has_new_rows:
        warehouse.replace(
            tables.LATEST_LISTINGS,
            newest_listings(new_listings.union(warehouse.read(tables.LATEST_LISTINGS))),
        )
    warehouse.mark_applied(tables.LATEST_LISTINGS, pending_loads)
    return has_new_rows


def run_listing_job(
    warehouse: Warehouse,
    source: Folder,
    run: Run,
    layout: PageLayout = DEFAULT_LAYOUT,
    incremental: bool = False,
) -> int:
    """Load landed pages, replace the dimension, log the listing checks, and return the number of listings inserted.

    An empty result leaves the existing dimension unchanged. With `incremental`, the dimension is built from
    the latest-listings snapshot and the new loads instead of the full history.
    """

    def load_listings() -> int:
        inserted_count = load_listing_pages(
            warehouse, source.read(tables.LISTING_PAGES), run.load_id, layout
        )
        if incremental:
            refresh_newest_listings(warehouse)
        return inserted_count

    sector_pages = source.read(tables.SECTOR_LIST_PAGES), source.read(
        tables.SECTOR_PAGES
    )
    inserted_count, _ = run_in_parallel(
        warehouse.spark,
        load_listings,
        lambda: load_sector_pages(warehouse, *sector_pages, run.load_id, layout),
    )
    listings = warehouse.read(
        tables.LATEST_LISTINGS if incremental else tables.RAW_LISTINGS
    )
    dimension = build_stock_dimension(
        listings, warehouse.read(tables.RAW_SECTORS), run.clock
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(tables.DIM_STOCK, dimension),
        lambda: run_suite(warehouse, LISTING_SUITE, run.clock, run.load_id),
    )
    return inserted_count
