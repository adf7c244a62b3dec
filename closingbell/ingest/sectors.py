"""Parse sector memberships from the sector list and member pages. Each fetch date is treated as one crawl."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, inline, struct, transform

from closingbell.functions import markup
from closingbell.functions.text import extract_first_group
from closingbell.functions.times import date_of, is_on_date
from closingbell.ingest.layout import DEFAULT_LAYOUT, PageLayout
from closingbell.runtime import checkpoint_and_count

MEMBERSHIP_COLUMNS = ("sector_name", "stock_code", "stock_name")


def parse_sector_links(
    list_pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per sector page link, with its `sector_id` and `sector_name`. Duplicates are kept."""
    href = col("href")
    return (
        _extract_links(list_pages)
        .filter(
            href.contains(layout.sector_link) & href.rlike(layout.sector_id_pattern)
        )
        .withColumns(
            {
                "sector_id": extract_first_group(href, layout.sector_id_pattern),
                "sector_name": col("text"),
            }
        )
        .drop("href", "text")
    )


def parse_sector_members(
    member_pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per member link, with its `stock_code` and `stock_name`. Duplicates are kept."""
    href = col("href")
    return (
        _extract_links(member_pages, layout.member_class)
        .filter(href.rlike(layout.stock_code_pattern))
        .withColumns(
            {
                "stock_code": extract_first_group(href, layout.stock_code_pattern),
                "stock_name": col("text"),
            }
        )
        .drop("href", "text")
    )


def get_crawl_memberships(
    list_pages: DataFrame,
    member_pages: DataFrame,
    crawl_date: dt.date,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the memberships for `crawl_date` by joining its last fetched sector list to its member pages."""
    is_fetched = is_on_date("fetched_at", crawl_date) & col("html").isNotNull()
    latest_list_page = list_pages.filter(is_fetched).orderBy(desc("page_id")).limit(1)
    # A single page has few enough links to broadcast, which avoids skew from large sectors.
    sectors = broadcast(
        parse_sector_links(latest_list_page, layout).select("sector_id", "sector_name")
    )
    members = parse_sector_members(member_pages.filter(is_fetched), layout)
    return members.join(sectors, "sector_id").select(
        *MEMBERSHIP_COLUMNS, col("fetched_at").alias("ingested_at")
    )


def get_latest_memberships(
    list_pages: DataFrame, member_pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame | None:
    """Return the memberships of the latest non-empty crawl, or None. Member pages of older crawls are never parsed."""
    crawl_dates = (
        parse_sector_links(list_pages, layout)
        .select(date_of("fetched_at"))
        .distinct()
        .collect()
    )
    for (crawl_date,) in sorted(crawl_dates, reverse=True):
        memberships, row_count = checkpoint_and_count(
            get_crawl_memberships(list_pages, member_pages, crawl_date, layout)
        )
        if row_count:
            return memberships
    return None


def failed_sector_pages(member_pages: DataFrame) -> DataFrame:
    """Return the member pages whose fetch failed."""
    return member_pages.filter(col("html").isNull()).drop("html")


def _extract_links(pages: DataFrame, css_class: str | None = None) -> DataFrame:
    links = transform(
        markup.links(markup.rendered(col("html")), css_class),
        lambda link: struct(
            markup.get_attribute(link, "href").alias("href"),
            markup.text_of(link).alias("text"),
        ),
    )
    return pages.select("*", inline(links)).drop("html")
