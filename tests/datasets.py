"""Edge-case variants of the test tables. All injected values are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Maps every input table to its non-nullable columns.
_NON_NULL_COLUMNS = {
    "raw_prices": {"id", "stock_code", "trade_date"},
    "raw_listings": {"id"},
    "raw_sectors": {"id"},
    "listing_pages": {"page_id", "crawl_id", "market_code", "page", "fetched_at"},
    "sector_list_pages": {"page_id", "fetched_at"},
    "sector_pages": {"page_id", "sector_id", "fetched_at"},
    "quotes": {"download_id", "row_no", "ticker", "fetched_at"},
    "flash_quotes": {"download_id", "row_no", "ticker", "fetched_at"},
    "quote_frames": {"frame_id", "fetched_at"},
    "quality_log": {"id", "check_name", "table_name"},
    "read_requests": {"request_id", "endpoint"},
    "supplied_stocks": set(),
    "default_stocks": {"stock_code", "ticker"},
}
_EDGE_CASE_INTEGERS = [0, -1, 1, 2**63 - 1, 10**15]
_EDGE_CASE_DOUBLES = [
    float("nan"),
    float("inf"),
    2.0**63,
    1e17,
    -0.9,
    2.675,
    99999999.995,
]
_EDGE_CASE_NUMERIC_STRINGS = [
    "",
    "N/A",
    "N,/A",
    " 1,2.345\t",
    "1e2",
    "-.5E-1",
    "0.005",
    "99999999.995",
    "1e400",
    str(2**63),
    "１２",
    "1d",
    "7\n",
]
_EDGE_CASE_STRINGS = ["", " ", "N/A", "\\N", 'say "so", then\r\nstop', "KOSPI", "😀"]
# The first value falls in the DST gap of the test session's time zone.
_EDGE_CASE_TIMESTAMPS = [
    dt.datetime(2025, 3, 9, 2, 30),
    dt.datetime(2025, 2, 1),
    dt.datetime(2025, 1, 1),
    dt.datetime(2025, 3, 17),
]
_EDGE_CASE_VALUES = {
    "raw_prices": dict.fromkeys(("open", "high", "low", "close"), _EDGE_CASE_INTEGERS)
    | {"ingested_at": _EDGE_CASE_TIMESTAMPS},
    "raw_listings": dict.fromkeys(
        ("roe", "per", "pbr", "market_cap", "current_price"), _EDGE_CASE_NUMERIC_STRINGS
    )
    | {
        "stock_name": _EDGE_CASE_STRINGS,
        "market_type": _EDGE_CASE_STRINGS,
        "ingested_at": _EDGE_CASE_TIMESTAMPS,
    },
    "quotes": dict.fromkeys(("open", "close"), _EDGE_CASE_DOUBLES)
    | {"ts": ["2025-3-4", "2025-02-29", " 2025-03-24"]},
    "supplied_stocks": dict.fromkeys(("roe", "per", "pbr"), _EDGE_CASE_DOUBLES),
    "quality_log": {
        "status": ["FAIL", "WARN", "pass", ""],
        "checked_at": _EDGE_CASE_TIMESTAMPS,
    },
    "read_requests": {
        "row_limit": [0, 1, 100, 101, 365, 366, 500, 501],
        "endpoint": ["Prices", ""],
    },
}


def write_edge_case_copy(source: str, target: Path) -> str:
    """Copy the input tables in shuffled row order, injecting nulls and edge-case values where allowed."""
    rng = random.Random(7)
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        records, edge_case_values = table.to_pylist(), _EDGE_CASE_VALUES.get(name, {})
        for record in records:
            for column in record:
                random_value = rng.random()
                if random_value < 0.03 and column not in non_null_columns:
                    record[column] = None
                elif random_value > 0.97 and column in edge_case_values:
                    record[column] = rng.choice(edge_case_values[column])
        if name == "quotes":
            records = list(
                {
                    (record["download_id"], record["row_no"]): record
                    for record in records
                }.values()
            )
        if name in ("quotes", "supplied_stocks"):
            records += rng.sample(records, len(records) // 4)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Write empty copies of the input tables, except `default_stocks`, which keeps its rows."""
    for name in _NON_NULL_COLUMNS:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            table if name == "default_stocks" else table.slice(0, 0),
            target / f"{name}.parquet",
        )
    return str(target)


def write_recent_copy(
    source: str, target: Path, first_trade_date: dt.date, fetched_before: dt.date
) -> str:
    """Copy the input tables, keeping prices since `first_trade_date` and rows fetched before `fetched_before`."""
    for name in _NON_NULL_COLUMNS:
        table = pq.read_table(f"{source}/{name}.parquet")
        if name == "raw_prices":
            table = table.filter(pc.field("trade_date") >= first_trade_date)
        if "fetched_at" in table.column_names:
            table = table.filter(pc.field("fetched_at") < fetched_before)
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)
