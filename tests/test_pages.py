"""Tests for listing and sector page parsing. All HTML here, including the malformed markup, is synthetic."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from closingbell.ingest import crawls, listings, queries, sectors
from closingbell.ingest.layout import HEADER_COLUMNS, DEFAULT_LAYOUT
from closingbell.plans.queries import ingest_listings, ingest_sectors
from closingbell.sources.folder import Folder
from closingbell.sources.tables import LISTING_PAGES, SECTOR_LIST_PAGES, SECTOR_PAGES
from closingbell.streaming.queries import stream_ingest_listings
from tests import page_model
from tests.support import (
    assert_same_rows,
    at,
    make_table_df,
    read_records,
    rows,
    write_table,
)


def make_stock_row_html(
    code="005930", name="가온전자", figures=("73,000",), rank='<td class="no">1</td>'
):
    cells = "".join(f'<td class="number">{figure}</td>' for figure in figures)
    return f'<tr>{rank}<td><a class="tltle" href="/view?code={code}">{name}</a></td>{cells}<td></td></tr>'


def make_stock_table_html(*body_rows, headers=("종목명", "현재가")):
    header_cells = "".join(f"<th>{header}</th>" for header in ("N", *headers, "메모"))
    table = f"<table><thead><tr>{header_cells}</tr></thead><tbody>{''.join(body_rows)}</tbody></table>"
    return f'<div class="box_type_l">{table}</div>'


def make_pagination_html(last_page):
    return f'<table><tr><td class="pgRR"><a href="/list?sosok=0&amp;page={last_page}">end</a></td></tr></table>'


FIELD_SELECTOR_HTML = '<div class="subcnt_sise_item_top"><input value="per"></div>'
QUOTED_MARKUP = (
    "</div>",
    "<!--",
    "<td>",
    "</td></tr>",
    "<script>",
    "<a class=name_area href=?code=9>",
    "</a><table>",
)
EDGE_CASE_ENTITIES = (
    "&nbsp1,000",
    "&#150;",
    "&#0;&#1;",
    "&#xFFFF;",
    "&#xD800;",
    "&#99999999999;",
    "&notit;",
    "&#49",
    "& ",
)


def landed(html, **others):
    return {
        "crawl_id": 1,
        "market_code": "0",
        "page": 1,
        "html": html,
        "fetched_at": at(1),
        **others,
    }


def parsed(spark, *html_pages, layout=DEFAULT_LAYOUT):
    return listings.parse_listing_pages(
        make_table_df(spark, LISTING_PAGES, map(landed, html_pages)), layout
    )


def make_fuzzed_page(rng: random.Random) -> str:
    """Generate a listing page with randomised HTML syntax variations and some invalid rows."""
    use_quoted_markup = rng.random() < 0.5

    def make_start_tag(name, css_class=None, **attributes):
        if css_class:
            attributes["class"] = rng.choice(
                [css_class] * 12
                + [f"a {css_class}\tb", f"{css_class}_old", css_class.upper()]
            )
        if rng.random() < 0.1:
            attributes |= {
                "title": "a > b class=no",
                "data-class": "number",
                "data-href": "code=1",
            }
        if use_quoted_markup and rng.random() < 0.2:
            attributes["alt"] = rng.choice(QUOTED_MARKUP)
        attrs_html = ""
        for key, value in rng.sample(sorted(attributes.items()), len(attributes)):
            quote = rng.choice(
                ['"', "'"] if set(value) & set(" \t<>") or not value else ['"', "'", ""]
            )
            attrs_html += f"{rng.choice([' ', '  ', chr(10)])}{rng.choice([key, key.upper()])}={quote}{value}{quote}"
        return f"<{rng.choice([name, name.upper()])}{attrs_html}>"

    def make_element(name, content, css_class=None, **attributes):
        omit_end_tag = (
            name in ("td", "th", "tr", "thead", "tbody") and rng.random() < 0.4
        )
        end_tag = "" if omit_end_tag else f"</{rng.choice([name, name.upper()])}>"
        return make_start_tag(name, css_class, **attributes) + content + end_tag

    def make_text():
        fragments = [
            "1,234",
            " \n",
            "&nbsp;",
            "R&amp;D",
            "&lt;b&gt;",
            "&#44032;",
            "&#x1F600;",
            "&amp;lt;",
            "A & B",
            "1 < 2",
        ]
        fragments += [
            "<em>상승</em>",
            "<br>",
            "<!-- <td class='number'>9 -->",
            "<div>in</div>",
            "&apos;",
            "&unknown;",
        ]
        fragments += EDGE_CASE_ENTITIES
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    def make_number_cell():
        nested_table = make_element(
            "table",
            make_element(
                "tbody",
                make_element(
                    "tr", make_element("td", make_text(), rng.choice([None, "number"]))
                ),
            ),
        )
        return make_element(
            "td",
            make_text() + (nested_table + make_text() if rng.random() < 0.05 else ""),
            "number",
        )

    def make_row():
        href = rng.choice(
            ["/v?code=000123"] * 6
            + ["/v?a=1&amp;code&#61;77K1", "/v?code=&amp;code=5", "/v?code="]
        )
        cells = [
            make_element("td", "1", "no"),
            make_element("td", make_element("a", make_text(), "tltle", href=href)),
        ]
        cells += [make_number_cell() for _ in range(len(headers) - 1)]
        return make_element(
            "tr", "".join(cell for cell in cells if rng.random() < 0.96)
        )

    headers = rng.choices([*HEADER_COLUMNS, "외국인", "per", ""], k=rng.randrange(5))
    header_cells = "".join(
        make_element("th", f" {header}&nbsp;")
        for header in ["N", *headers, "메모"]
        if rng.random() < 0.97
    )
    body = "".join(
        make_element("tbody", "".join(make_row() for _ in range(rng.randrange(6))))
        for _ in range(rng.choice([1, 1, 2]))
    )
    table = make_element(
        "table", make_element("thead", make_element("tr", header_cells)) + body
    )
    if rng.random() < 0.1:
        table = make_element("table", make_element("tr", make_element("td", table)))
    link = make_element(
        "a",
        "end",
        href=f"/l?sosok=0&amp;page={rng.choice(['3', '0', 'end', ' 4 ', '2147483648'])}",
    )
    link = rng.choice(
        [
            link,
            link,
            f"<img src=x><b>go</b>{link}",
            f"<span>{link}</span>",
            f"<a name=top></a>{link}",
        ]
    )
    inputs = [
        make_start_tag("input", value="a&amp;b"),
        make_start_tag("input", value=""),
        make_start_tag("input", type="submit"),
        "<input value>",
    ]
    return (
        "<!DOCTYPE html><script>'<div class=\"box_type_l\">'</script><!-- <td class='pgRR'><a href='=9'> -->"
        + make_element(
            "div",
            f"<div>{rng.choice(inputs)}</div>{rng.choice(inputs)}",
            "subcnt_sise_item_top",
        )
        + make_start_tag("input", value="outside")
        + make_element("div", f"<div>title</div>{table}", "box_type_l")
        + rng.choice(["", make_stock_table_html(make_stock_row_html())])
        + make_element("table", make_element("tr", make_element("td", link, "pgRR")))
    )


@pytest.fixture(scope="module", params=["landed", "messy"])
def folder(request, spark, medium, tmp_path_factory):
    if request.param == "landed":
        return medium
    rng = random.Random(5)
    path = tmp_path_factory.mktemp("messy")
    pages = [
        landed(
            make_fuzzed_page(rng) if rng.random() < 0.95 else None,
            crawl_id=rng.randrange(90),
            page=rng.randrange(1, 4),
        )
        for _ in range(400)
    ]
    write_table(path / "listing_pages.parquet", LISTING_PAGES, pages)
    return str(path)


@pytest.fixture(scope="module")
def pages(folder):
    return [
        page_model.ListingPage(record)
        for record in read_records(folder, "listing_pages")
    ]


def get_valid_first_pages(pages):
    first_pages = sorted(
        (page for page in pages if page.record["page"] == 1),
        key=lambda page: page.record["page_id"],
    )
    latest_by_crawl = {
        (page.record["crawl_id"], page.record["market_code"]): page
        for page in first_pages
    }
    return {
        crawl_key: page for crawl_key, page in latest_by_crawl.items() if not page.error
    }


class TestAgainstAnElementTree:
    @pytest.mark.parametrize("query", [ingest_listings, stream_ingest_listings])
    def test_rows(self, spark, folder, pages, query):
        expected = [tuple(row.values()) for page in pages for row in page.raw_rows()]
        assert len(expected) > 300
        assert_same_rows(query(spark, folder).collect(), expected)

    def test_cells(self, spark, folder, pages):
        expected = [
            (page.record["page_id"], row_no, code, *cell)
            for page in pages
            for row_no, (code, cells) in enumerate(page.kept, 1)
            for cell in cells.items()
        ]
        assert_same_rows(queries.listing_cells(spark, folder).collect(), expected)

    def test_rejects(self, spark, folder, pages):
        expected = [
            (page.record["page_id"], *reject)
            for page in pages
            for reject in page.rejects
        ]
        assert_same_rows(queries.listing_rejects(spark, folder).collect(), expected)

    def test_header_layouts(self, spark, folder, pages):
        fetch_times_by_layout = defaultdict(list)
        known_headers = set(HEADER_COLUMNS)
        for page in pages:
            if page.headers is not None:
                fetch_times_by_layout[tuple(page.headers)].append(
                    page.record["fetched_at"]
                )
        expected = [
            (
                list(headers),
                len(fetch_times),
                min(fetch_times),
                max(fetch_times),
                sorted(known_headers - set(headers)),
                sorted(set(headers) - known_headers),
            )
            for headers, fetch_times in fetch_times_by_layout.items()
        ]
        assert_same_rows(queries.listing_headers(spark, folder).collect(), expected)

    def test_discovery(self, spark, folder, pages):
        expected = [
            (page.record["page_id"], page.last_page, page.field_ids, page.error)
            for page in pages
        ]
        assert_same_rows(queries.page_discovery(spark, folder).collect(), expected)

    def test_requests(self, spark, folder, pages):
        url_template = "https://quotes.example/listing?sosok={}&page={}"
        expected = [
            (
                crawl_id,
                market,
                page_no,
                "market_sum",
                page.field_ids,
                url_template.format(market, page_no),
            )
            for (crawl_id, market), page in get_valid_first_pages(pages).items()
            for page_no in range(1, page.last_page + 1)
        ]
        assert_same_rows(queries.page_requests(spark, folder).collect(), expected)

    def test_missing_pages(self, spark, folder, pages):
        attempts_by_key = defaultdict(list)
        for page in pages:
            attempts_by_key[
                page.record["crawl_id"], page.record["market_code"], page.record["page"]
            ].append(page)
        required_keys = {
            (crawl_id, market, 1) for crawl_id, market, _ in attempts_by_key
        }
        required_keys |= {
            (*crawl_key, n)
            for crawl_key, page in get_valid_first_pages(pages).items()
            for n in range(1, page.last_page + 1)
        }
        expected = []
        for key in required_keys:
            attempts = attempts_by_key[key]
            fetched = any(page.record["html"] is not None for page in attempts)
            if not any(page.kept for page in attempts):
                expected.append(
                    (
                        *key,
                        len(attempts),
                        (
                            "no_rows"
                            if fetched
                            else "fetch_failed" if attempts else "not_landed"
                        ),
                    )
                )
        assert_same_rows(queries.missing_pages(spark, folder).collect(), expected)


def test_maps_cells_to_columns_by_header(spark):
    table = make_stock_table_html(
        make_stock_row_html(figures=["1", "2", "3", "4"]),
        headers=["종목명", "PER", "외국인", "현재가", "PER"],
    )
    result = listings.listing_rows(parsed(spark, table))
    columns = [
        "stock_code",
        "stock_name",
        "market_type",
        "current_price",
        "per",
        "roe",
        "ingested_at",
    ]
    assert rows(result, *columns) == [
        ("005930", "가온전자", "KOSPI", "3", "4", None, at(1))
    ]


def test_reports_reason_for_each_skipped_page_and_row(spark):
    table = make_stock_table_html(
        "<tr><td></td></tr>",
        make_stock_row_html(rank=""),
        '<tr><td class="no">2</td></tr>',
        make_stock_row_html(code=""),
        make_stock_row_html(figures=[]),
        make_stock_row_html(),
    )
    result = parsed(spark, None, "<p>closed today</p>", table, make_stock_table_html())
    row_rejects = [
        (3, 2, "no_rank"),
        (3, 3, "no_link"),
        (3, 4, "no_code"),
        (3, 5, "cell_count"),
    ]
    assert rows(listings.listing_rejects(result)) == [
        (1, 0, "no_html"),
        (2, 0, "no_table"),
        *row_rejects,
    ]
    assert rows(listings.find_empty_pages(result)) == [(4, 0, "no_rows")]
    assert rows(listings.listing_rows(result), "page_id", "row_no") == [(3, 1)]


def test_quoted_markup_and_edge_case_entities_match_reference_parser(spark):
    figures = [
        *(f'<span title="{markup}">5</span>' for markup in QUOTED_MARKUP),
        *EDGE_CASE_ENTITIES,
    ]
    html_pages = [
        make_stock_table_html(
            make_stock_row_html("1", figures=[figure]),
            make_stock_row_html("2"),
            make_stock_row_html("3"),
        )
        for figure in figures
    ]
    records = [
        landed(html, page_id=page_id) for page_id, html in enumerate(html_pages, 1)
    ]
    expected = [
        tuple(row.values())
        for record in records
        for row in page_model.ListingPage(record).raw_rows()
    ]
    assert len(expected) == 3 * len(figures)
    assert_same_rows(
        listings.listing_rows(parsed(spark, *html_pages)).collect(), expected
    )


def test_sector_link_parsing_ignores_markup_in_attribute_values(spark):
    link = '<img alt="{0}"><a title="{0}" class=name_area href="sise_group_detail?no=1&copy=2&code=3">R&ampD</a>'
    pages = make_table_df(
        spark,
        SECTOR_LIST_PAGES,
        [{"html": link.format(markup)} for markup in QUOTED_MARKUP],
    )
    assert rows(sectors.parse_sector_links(pages), "sector_id", "sector_name") == [
        ("1", "R&D")
    ] * len(QUOTED_MARKUP)
    assert rows(sectors.parse_sector_members(pages), "stock_code", "stock_name") == [
        ("3", "R&D")
    ] * len(QUOTED_MARKUP)


def test_truncated_page_keeps_complete_rows(spark):
    table = make_stock_table_html(make_stock_row_html("1"), make_stock_row_html("2"))
    truncated_html = table[
        : table.rindex('<td class="number">') + len('<td class="num')
    ]
    assert rows(listings.listing_rows(parsed(spark, truncated_html)), "stock_code") == [
        ("1",)
    ]


def test_large_page_is_fully_parsed(spark):
    long_name = "<b>x</b> " * 20_000
    table = make_stock_table_html(
        make_stock_row_html(name=long_name),
        *(make_stock_row_html(f"{code:06d}") for code in range(5000)),
    )
    assert (
        listings.listing_rows(parsed(spark, f"<!-- {'-' * 100_000} -->{table}")).count()
        == 5001
    )


@pytest.mark.parametrize(
    "junk",
    ["<div " * 50_000, f"<td {'word ' * 50_000}>"],
    ids=["unfinished tags", "endless tag"],
)
def test_malformed_html_does_not_hang_or_break_parser(spark, junk):
    table = make_stock_table_html(f"<tr>{junk}</tr>", make_stock_row_html())
    assert rows(
        listings.listing_rows(parsed(spark, junk + "<p>" + table)), "stock_code"
    ) == [("005930",)]


def test_layout_is_configurable(spark):
    table = make_stock_table_html(make_stock_row_html("0088M0"))
    alphanumeric_layout = replace(DEFAULT_LAYOUT, stock_code_pattern="code=([0-9A-Z]+)")
    assert rows(listings.listing_rows(parsed(spark, table)), "stock_code") == [
        ("0088",)
    ]
    assert rows(
        listings.listing_rows(parsed(spark, table, layout=alphanumeric_layout)),
        "stock_code",
    ) == [("0088M0",)]


def test_last_page_defaults_to_one_without_pagination(spark):
    metadata_df = crawls.extract_page_metadata(
        make_table_df(
            spark,
            LISTING_PAGES,
            map(
                landed,
                [
                    FIELD_SELECTOR_HTML + make_pagination_html(42),
                    FIELD_SELECTOR_HTML,
                    make_pagination_html("end"),
                    "",
                    None,
                ],
            ),
        )
    )
    assert rows(metadata_df, "page_id", "last_page", "field_ids", "error") == [
        (1, 42, ["per"], None),
        (2, 1, ["per"], None),
        (3, None, None, "bad_link"),
        (4, 1, None, "no_fields"),
        (5, None, None, "no_html"),
    ]


def test_requests_every_page_of_large_listing(spark):
    requests = crawls.page_requests(
        make_table_df(
            spark,
            LISTING_PAGES,
            [landed(FIELD_SELECTOR_HTML + make_pagination_html(20_001))],
        ),
        "/list?m=",
    )
    assert rows(requests, "page") == [(page,) for page in range(1, 20_002)]


def make_sector_list_html(*links):
    return "".join(
        f'<a href="/sise_group_detail?no={sector_id}">{name}</a>'
        for sector_id, name in links
    )


def test_memberships_use_latest_crawl_with_members(spark):
    member_html = '<a class="name_area" href="?code=005930">가온전자</a><a href="?code=000001">no class</a>'
    list_pages = [
        {"html": make_sector_list_html(("001", "Old")), "fetched_at": at(1)},
        {"html": make_sector_list_html(("001", "Replaced")), "fetched_at": at(2)},
        {
            "html": make_sector_list_html(
                ("001", "Chips"), ("001", "Chips"), ("1", "Other id")
            ),
            "fetched_at": at(2),
        },
        {"html": None, "fetched_at": at(2)},
        {"html": make_sector_list_html(("001", "No members")), "fetched_at": at(3)},
    ]
    member_pages = [
        {"sector_id": "001", "html": html, "fetched_at": at(n)}
        for n, html in enumerate([member_html, member_html, None], 1)
    ]
    list_pages = make_table_df(spark, SECTOR_LIST_PAGES, list_pages)
    member_pages = make_table_df(spark, SECTOR_PAGES, member_pages)
    assert (
        rows(
            sectors.get_latest_memberships(list_pages, member_pages),
            *sectors.MEMBERSHIP_COLUMNS,
        )
        == [("Chips", "005930", "가온전자")] * 2
    )
    assert (
        sectors.get_latest_memberships(list_pages, member_pages.filter("html IS NULL"))
        is None
    )
    assert rows(sectors.failed_sector_pages(member_pages), "page_id") == [(3,)]


def test_sector_links_and_members_match_reference_parser(spark, medium):
    expected_links = [
        (page["page_id"], page["fetched_at"], link.digits_after("no="), link.text)
        for page in read_records(medium, "sector_list_pages")
        for link in page_model.parse_html(page["html"] or "").all("a")
        if "sise_group_detail" in link.attributes["href"] and link.digits_after("no=")
    ]
    expected_members = [
        (
            page["page_id"],
            page["sector_id"],
            page["fetched_at"],
            link.digits_after("code="),
            link.text,
        )
        for page in read_records(medium, "sector_pages")
        for link in page_model.parse_html(page["html"] or "").all("a", "name_area")
        if link.digits_after("code=")
    ]
    assert_same_rows(
        sectors.parse_sector_links(
            Folder(spark, medium).read(SECTOR_LIST_PAGES)
        ).collect(),
        expected_links,
    )
    assert_same_rows(queries.sector_members(spark, medium).collect(), expected_members)
