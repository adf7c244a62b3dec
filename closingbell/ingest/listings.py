"""Parse stock rows from listing pages. Parsing is a narrow transformation, so HTML is never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from closingbell.functions import markup
from closingbell.functions.arrays import flat_map
from closingbell.functions.text import extract_first_group, market_name
from closingbell.ingest.layout import DEFAULT_LAYOUT, PageLayout


def parse_listing_pages(
    pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Replace each page's `html` with its parsed stock table, the input to the other functions in this module.

    `page_problem` is the reason a page has no table. `headers` excludes the rank and notes columns.
    `rows` has an entry for every body row, with its `stock_code`, its `cells`, and a `problem` that is
    null if the row can be loaded.
    """

    def parse_row(row: Column) -> Column:
        return struct(
            markup.has_cell(row, layout.rank_class).alias("ranked"),
            markup.find_first_link(row, layout.name_class).alias("link"),
            markup.cells(row, "td", layout.figure_class).alias("figures"),
        )

    def extract_values(row: Column) -> Column:
        return struct(
            row.ranked.alias("ranked"),
            (row.link != "").alias("linked"),
            extract_first_group(
                markup.get_attribute(row.link, "href"), layout.stock_code_pattern
            ).alias("stock_code"),
            transform(array_prepend(row.figures, row.link), markup.text_of).alias(
                "cells"
            ),
        )

    def validate_row(row: Column) -> Column:
        problem = (
            when(~row.ranked & ~row.linked, "spacer")
            .when(~row.ranked, "no_rank")
            .when(~row.linked, "no_link")
            .when(row.stock_code.isNull(), "no_code")
            .when(size(row.cells) != size("headers"), "cell_count")
        )
        return struct(
            problem.alias("problem"),
            row.stock_code.alias("stock_code"),
            row.cells.alias("cells"),
        )

    table = col("_table")
    header_cells = col("_titles")
    data_headers = F.slice(header_cells, 2, greatest(size(header_cells) - 2, lit(0)))
    body_rows = flat_map(markup.extract_sections(table, "tbody"), markup.rows)
    return (
        pages.withColumn(
            "_table",
            markup.find_first_div(markup.rendered(col("html")), layout.table_class),
        )
        .withColumn("_table", markup.mark_table_depth(table))
        .withColumn(
            "_titles",
            flat_map(
                markup.extract_sections(table, "thead"),
                lambda thead: markup.cells(thead, "th"),
            ),
        )
        .withColumn(
            "page_problem",
            when(isnull("html"), "no_html").when(table.isNull(), "no_table"),
        )
        .withColumn("headers", transform(data_headers, markup.text_of))
        .withColumn(
            "rows",
            transform(
                transform(transform(body_rows, parse_row), extract_values), validate_row
            ),
        )
        .drop("html", "_table", "_titles")
    )


def loadable_rows() -> Column:
    """Return the rows of a parsed page that passed validation, or null if the page has no table."""
    return F.filter("rows", lambda row: row.problem.isNull())


def listing_rows(
    parsed_pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row of raw text per loadable table row, mapping cells to columns by header name.

    Missing headers yield null and unknown headers are dropped. For duplicate headers, the last occurrence is used.
    """
    negative_indices = transform(
        lit(list(layout.header_columns)),
        lambda header: -nullif(array_position(reverse("headers"), header), lit(0)).cast(
            "int"
        ),
    )
    cell_columns = [
        try_element_at("cells", col("_places")[index]).alias(column)
        for index, column in enumerate(layout.header_columns.values())
    ]
    return _explode_loadable_rows(
        parsed_pages.withColumn("_places", negative_indices)
    ).select(
        "page_id",
        "row_no",
        *cell_columns,
        "stock_code",
        market_name(col("market_code")).alias("market_type"),
        col("fetched_at").alias("ingested_at"),
    )


def listing_cells(parsed_pages: DataFrame) -> DataFrame:
    """Return every cell of the loadable rows in long format, including cells with no column in the raw table."""
    deduplicated_headers = transform(
        "headers",
        lambda header, i: when(
            ~array_contains(F.slice("headers", i + 2, size("headers")), header), header
        ),
    )
    rows = _explode_loadable_rows(
        parsed_pages.withColumn("header", deduplicated_headers)
    ).withColumnRenamed("cells", "cell")
    cells = rows.select(
        "page_id", "row_no", "stock_code", inline(arrays_zip("header", "cell"))
    )
    return cells.filter(col("header").isNotNull())


def listing_rejects(parsed_pages: DataFrame) -> DataFrame:
    """Return rejected pages (`row_pos` 0) and table rows with their reasons. Spacer rows aren't reported."""
    problems = concat(array("page_problem"), coalesce("rows.problem", array()))
    reasons = parsed_pages.select(
        "page_id", posexplode(problems).alias("row_pos", "reason")
    )
    return reasons.filter(col("reason") != "spacer")


def find_empty_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return pages that have a table but no loadable rows, with the same schema as `listing_rejects`."""
    empty_pages = parsed_pages.filter(
        col("page_problem").isNull() & (size(loadable_rows()) == 0)
    )
    return empty_pages.select(
        "page_id", lit(0).alias("row_pos"), lit("no_rows").alias("reason")
    )


def summarize_header_layouts(
    parsed_pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each distinct header list, when it was first and last seen, and its missing and unknown headers."""
    known_headers = lit(list(layout.header_columns))
    header_stats = parsed_pages.groupBy("headers").agg(
        count("headers").alias("pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    # Filter on the count to drop pages without a table: filtering on `headers` would parse every page twice.
    return header_stats.filter(col("pages") > 0).withColumns(
        {
            "missing_headers": sort_array(array_except(known_headers, "headers")),
            "unknown_headers": sort_array(array_except("headers", known_headers)),
        }
    )


def _explode_loadable_rows(parsed_pages: DataFrame) -> DataFrame:
    rows = parsed_pages.select("*", posexplode(loadable_rows()).alias("_at", "_row"))
    return rows.select(
        "*", (col("_at") + 1).alias("row_no"), "_row.stock_code", "_row.cells"
    )
