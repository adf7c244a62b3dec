"""Unoptimized reference page parser that builds an element tree, used to verify the Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from closingbell.ingest.layout import HEADER_COLUMNS

_VOID_TAGS = {"br", "hr", "img", "input", "meta"}
_CELLS = {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot"}
_IMPLIED_END_TAGS = {
    "a": {"a"},
    **dict.fromkeys(_CELLS, _CELLS),
    "tr": _CELLS | {"tr"},
    **dict.fromkeys(_SECTIONS, _CELLS | _SECTIONS | {"tr"}),
}


@dataclass(eq=False)
class Element:
    name: str
    attributes: dict = field(default_factory=dict)
    parent: Element | None = None
    children: list = field(default_factory=list)

    def walk(self) -> Iterator:
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def is_a(self, name: str, css_class: str | None = None) -> bool:
        return self.name == name and css_class in (
            None,
            *self.attributes.get("class", "").split(),
        )

    def all(
        self, name: str, css_class: str | None = None, within: str | None = None
    ) -> list[Element]:
        scopes = self.all(within) if within else [self]
        descendants = (
            node
            for scope in scopes
            for node in scope.walk()
            if isinstance(node, Element)
        )
        return [
            element
            for element in dict.fromkeys(descendants)
            if element.is_a(name, css_class)
        ]

    def first(self, name: str, css_class: str | None = None) -> Element | None:
        return next(iter(self.all(name, css_class)), None)

    @property
    def text(self) -> str:
        return "".join(node for node in self.walk() if isinstance(node, str)).strip()

    def digits_after(self, prefix: str) -> str | None:
        return next(
            iter(re.findall(f"{prefix}([0-9]+)", self.attributes.get("href", ""))), None
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document")]

    def handle_starttag(self, tag, attrs):
        self._close(_IMPLIED_END_TAGS.get(tag, set()), outermost=True)
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.open[-1]
        )
        self.open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self._close({tag}, outermost=False)

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def _close(self, names: set[str], outermost: bool) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth].name
            if name in names:
                del self.open[depth:]
            if name == "table" or (name in names and not outermost):
                return


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


@dataclass
class ListingPage:
    """Parsed contents of one raw listing page."""

    record: dict
    headers: list[str] | None = None
    kept: list[tuple[str, dict[str, str]]] = field(default_factory=list)
    rejects: list[tuple[int, str]] = field(default_factory=list)
    last_page: int | None = None
    field_ids: list[str | None] | None = None

    def __post_init__(self):
        if self.record["html"] is None:
            self.rejects.append((0, "no_html"))
            return
        document = parse_html(self.record["html"])
        self._read_controls(document)
        if container := document.first("div", "box_type_l"):
            self._read_table(container)
        else:
            self.rejects.append((0, "no_table"))

    @property
    def error(self) -> str | None:
        checks = {
            "no_html": self.record["html"],
            "bad_link": self.last_page,
            "no_fields": self.field_ids,
        }
        return next((reason for reason, value in checks.items() if value is None), None)

    def raw_rows(self) -> list[dict]:
        market = {"0": "KOSPI", "1": "KOSDAQ"}.get(self.record["market_code"])
        return [
            {"page_id": self.record["page_id"], "row_no": row_no}
            | {column: cells.get(header) for header, column in HEADER_COLUMNS.items()}
            | {
                "stock_code": code,
                "market_type": market,
                "ingested_at": self.record["fetched_at"],
            }
            for row_no, (code, cells) in enumerate(self.kept, 1)
        ]

    def _read_controls(self, document: Element) -> None:
        hrefs = [
            link.attributes.get("href", "")
            for link in document.all("a")
            if link.parent.is_a("td", "pgRR")
        ]
        page_match = re.search(r"=\s*([+-]?[0-9]+)\s*\Z", hrefs[0] if hrefs else "=1")
        self.last_page = (
            int(page_match[1])
            if page_match and -(2**31) <= int(page_match[1]) < 2**31
            else None
        )
        if field_selector := document.first("div", "subcnt_sise_item_top"):
            self.field_ids = [
                checkbox.attributes.get("value")
                for checkbox in field_selector.all("input")
            ]

    def _read_table(self, container: Element) -> None:
        header_cells = container.all("th", within="thead")
        self.headers = [cell.text for cell in header_cells[1 : len(header_cells) - 1]]
        for position, row in enumerate(container.all("tr", within="tbody"), 1):
            rank, link, numeric_cells = (
                row.first("td", "no"),
                row.first("a", "tltle"),
                row.all("td", "number"),
            )
            checks = {
                "no_rank": rank,
                "no_link": link,
                "no_code": link and link.digits_after("code="),
                "cell_count": len(numeric_cells) + 3 == len(header_cells),
            }
            failures = [reason for reason, passed in checks.items() if not passed]
            if not failures:
                cells = {
                    header: cell.text
                    for header, cell in zip(
                        self.headers, [link, *numeric_cells], strict=True
                    )
                }
                self.kept.append((checks["no_code"], cells))
            elif rank or link:
                self.rejects.append((position, failures[0]))


def get_latest_sector_memberships(
    list_pages: list[dict], member_pages: list[dict]
) -> list[tuple[str, str, str]]:
    """Return the membership rows from the latest non-empty sector crawl."""
    fetched_pages = sorted(
        (page for page in list_pages if page["html"] is not None),
        key=lambda page: page["page_id"],
    )
    links_by_date = {
        page["fetched_at"].date(): parse_html(page["html"]).all("a")
        for page in fetched_pages
    }
    rows_by_date = {}
    for page in member_pages:
        crawl_date = page["fetched_at"].date()
        links = [
            link
            for link in links_by_date.get(crawl_date, [])
            if "sise_group_detail" in link.attributes.get("href", "")
        ]
        for member in parse_html(page["html"] or "").all("a", "name_area"):
            for link in links:
                if (
                    member.digits_after("code=")
                    and link.digits_after("no=") == page["sector_id"]
                ):
                    rows_by_date.setdefault(crawl_date, []).append(
                        (link.text, member.digits_after("code="), member.text)
                    )
    return rows_by_date[max(rows_by_date)] if rows_by_date else []
