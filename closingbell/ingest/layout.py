"""Selectors and header mappings for the scraped pages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps listing table headers to raw column names.
HEADER_COLUMNS = {
    "종목명": "stock_name",
    "현재가": "current_price",
    "전일비": "price_change",
    "등락률": "change_rate",
    "거래량": "volume",
    "시가총액": "market_cap",
    "매출액": "sales",
    "매출액증가율": "sales_growth",
    "영업이익": "operating_profit",
    "ROE": "roe",
    "PER": "per",
    "PBR": "pbr",
}


@dataclass(frozen=True)
class PageLayout:
    """CSS classes, URL patterns and form values used by the site. Pass a modified copy when the site changes."""

    table_class: str = "box_type_l"
    rank_class: str = "no"
    name_class: str = "tltle"
    figure_class: str = "number"
    last_page_class: str = "pgRR"
    fields_class: str = "subcnt_sise_item_top"
    member_class: str = "name_area"
    sector_link: str = "sise_group_detail"
    stock_code_pattern: str = "code=([0-9]+)"
    sector_id_pattern: str = "no=([0-9]+)"
    menu: str = "market_sum"
    header_columns: Mapping[str, str] = field(default_factory=HEADER_COLUMNS.copy)


DEFAULT_LAYOUT = PageLayout()
