"""Plan a crawl from its first page and detect missing pages. This module does not fetch anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    isnull,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
)

from closingbell.functions import markup
from closingbell.functions.text import last_argument
from closingbell.ingest.layout import DEFAULT_LAYOUT, PageLayout
from closingbell.ingest.listings import loadable_rows, parse_listing_pages
from closingbell.operators.versions import first_per_key
from closingbell.runtime import checkpoint

_CRAWL_KEY = ["crawl_id", "market_code"]
_PAGES_PER_BLOCK = 10_000


def extract_page_metadata(
    pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Replace each page's `html` with the pagination's `last_page`, the available `field_ids`, and any `error`."""
    page_html = col("_page")
    last_page_link = col("_link")
    pager_cells = markup.cells(
        markup.mark_table_depth(page_html), "td", layout.last_page_class
    )
    input_tags = markup.find_start_tags(
        markup.find_first_div(page_html, layout.fields_class), "input"
    )
    last_page = when(
        last_page_link.isNotNull(),
        last_argument(markup.get_attribute(last_page_link, "href")),
    ).when(page_html.isNotNull(), 1)
    error = (
        when(isnull("html"), "no_html")
        .when(isnull("last_page"), "bad_link")
        .when(isnull("field_ids"), "no_fields")
    )
    return (
        pages.withColumn("_page", markup.rendered(col("html")))
        .withColumn(
            "_link",
            get(array_compact(transform(pager_cells, markup.first_child_link)), 0),
        )
        .withColumn("last_page", last_page)
        .withColumn(
            "field_ids",
            transform(input_tags, lambda tag: markup.get_attribute(tag, "value")),
        )
        .withColumn("error", error)
        .drop("html", "_page", "_link")
    )


def page_requests(
    pages: DataFrame, base_url: str, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build the form requests for all pages of each crawl from the latest version of its first page.

    `base_url` is the listing URL up to the market code. A first page with an error produces no requests.
    """
    return_url = concat(
        lit(base_url), "market_code", lit("&page="), col("page").cast("string")
    )
    return _explode_expected_pages(
        extract_page_metadata(pages.filter(col("page") == 1), layout)
    ).select(
        *_CRAWL_KEY,
        "page",
        lit(layout.menu).alias("menu"),
        "field_ids",
        return_url.alias("return_url"),
    )


def missing_pages(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each crawl's expected pages that produced no rows, so they can be retried."""
    page_key = [*_CRAWL_KEY, "page"]
    parsed_pages = parse_listing_pages(
        pages.withColumn("first_html", when(col("page") == 1, col("html"))), layout
    )
    page_metadata = extract_page_metadata(
        parsed_pages.withColumnRenamed("first_html", "html"), layout
    ).withColumn("rows", size(loadable_rows()))
    page_metadata = checkpoint(
        page_metadata.select(
            *page_key, "page_id", "page_problem", "rows", "last_page", "error"
        )
    )

    first_pages = (
        page_metadata.select(*_CRAWL_KEY).distinct().withColumn("page", lit(1))
    )
    expected_pages = first_pages.unionByName(
        _explode_expected_pages(page_metadata).filter(col("page") > 1).select(*page_key)
    )
    attempt_counts = page_metadata.groupBy(*page_key).agg(
        count(lit(1)).alias("attempts"),
        count_if(col("page_problem") == "no_html").alias("failed"),
        count_if(col("rows") > 0).alias("useful"),
    )
    reason = (
        when(col("attempts") == 0, "not_landed")
        .when(col("failed") == col("attempts"), "fetch_failed")
        .otherwise("no_rows")
    )
    outcomes = expected_pages.join(attempt_counts, page_key, "left").fillna(
        0, ["attempts", "useful"]
    )
    return outcomes.filter(col("useful") == 0).select(
        *page_key, "attempts", reason.alias("reason")
    )


def _explode_expected_pages(page_metadata: DataFrame) -> DataFrame:
    """Return one row per expected page, based on the latest version of each crawl's first page.

    A bad link can imply billions of pages, so the range is split into blocks and repartitioned across all tasks.
    """
    first_pages = first_per_key(
        page_metadata.filter(col("page") == 1), _CRAWL_KEY, [desc("page_id")]
    )
    last_page = col("last_page").cast("bigint")
    block_start = col("_start")
    block_starts = when(
        isnull("error") & (last_page >= 1),
        sequence(lit(1), last_page, lit(_PAGES_PER_BLOCK)),
    )
    block_pages = sequence(
        block_start, least(block_start + _PAGES_PER_BLOCK - 1, last_page)
    ).cast("array<int>")
    num_partitions = page_metadata.sparkSession.sparkContext.defaultParallelism
    blocks = first_pages.withColumn("_start", explode(block_starts)).repartition(
        num_partitions, *_CRAWL_KEY, "_start"
    )
    return blocks.withColumn("page", explode(block_pages))
