"""Queries over the raw pages and downloads in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.ingest import crawls, listings, quotes, sectors
from closingbell.sources.folder import Folder
from closingbell.sources.tables import (
    LISTING_PAGES,
    LISTING_REJECTS,
    QUOTE_FRAMES,
    QUOTES,
    SECTOR_PAGES,
)
from closingbell.sources.warehouse import Warehouse


def page_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count and available fields reported by each listing page."""
    return crawls.extract_page_metadata(_read_listing_pages(spark, data_dir)).select(
        "page_id", "last_page", "field_ids", "error"
    )


def page_requests(
    spark: SparkSession,
    data_dir: str,
    base_url: str = "https://quotes.example/listing?sosok=",
) -> DataFrame:
    """Build the form requests that fetch every page of each crawl."""
    return crawls.page_requests(_read_listing_pages(spark, data_dir), base_url)


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages that need to be refetched."""
    return crawls.missing_pages(_read_listing_pages(spark, data_dir))


def listing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header layouts of the listing pages to detect schema drift."""
    return listings.summarize_header_layouts(
        listings.parse_listing_pages(_read_listing_pages(spark, data_dir))
    )


def listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the listing pages in long format."""
    return listings.listing_cells(
        listings.parse_listing_pages(_read_listing_pages(spark, data_dir))
    )


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected listing pages and rows to a scratch warehouse and return them."""
    warehouse = Warehouse.scratch(spark)
    rejects = listings.listing_rejects(
        listings.parse_listing_pages(_read_listing_pages(spark, data_dir))
    )
    warehouse.append(LISTING_REJECTS, rejects, "audit")
    return warehouse.read(LISTING_REJECTS)


def sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members listed on every fetched sector page, across all crawls."""
    return sectors.parse_sector_members(Folder(spark, data_dir).read(SECTOR_PAGES))


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten wide-format downloads to one row per ticker and bar."""
    return quotes.flatten_frames(Folder(spark, data_dir).read(QUOTE_FRAMES)).drop(
        "fetched_at"
    )


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of every flat download."""
    return quotes.classify_downloads(Folder(spark, data_dir).read(QUOTES))


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Folder(spark, data_dir).read(LISTING_PAGES)
