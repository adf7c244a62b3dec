"""Schema, key and partition layout definitions for all tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit


class PartitionLayout(Enum):
    """Partitioning scheme of a stored table; the value is the partition column."""

    LOADS = "load_id"
    SNAPSHOT = "snapshot"
    DATES = "trade_date"
    BUCKETS = "bucket"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `origin` holds the lineage columns that trace each row to its source record.

    Rows with a null in any `required` column are not served. Database exports create the `indexes` and enforce
    NOT NULL on the key and `never_null` columns. `heavy_rows` marks rows as expensive to process, so that even a
    small table is worth repartitioning across all cores.
    """

    name: str
    columns: Mapping[str, str]
    layout: PartitionLayout = PartitionLayout.SNAPSHOT
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    origin: Mapping[str, str] = field(default_factory=dict)
    heavy_rows: bool = False
    indexes: tuple[tuple[str, ...], ...] = ()
    never_null: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def with_origin(self) -> Table:
        """The same table with its lineage columns prepended to the schema."""
        return replace(self, columns={**self.origin, **self.columns}, origin={})

    @property
    def as_served(self) -> Table:
        """The table definition for readers and exports, with decimal types replaced by double."""
        served_columns = {
            name: "double" if dtype.startswith("decimal") else dtype
            for name, dtype in self.columns.items()
        }
        return replace(self, columns=served_columns)

    def is_complete(self) -> Column:
        """Return a predicate that is true when all required columns are non-null."""
        return reduce(and_, map(isnotnull, self.required), lit(True))

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the declared schema, dropping extra columns and filling missing ones with null."""
        input_columns = set(df.columns)
        source_exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).select()).limit(0)


TEXT = "string"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
RATIO = "decimal(10,2)"
RATE = "decimal(10,4)"
DATE = "date"
TIME = "timestamp_ntz"

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("stock_code", "trade_date")
RATIO_COLUMNS = ("roe", "per", "pbr")

_BAR_SCHEMA = dict(
    stock_code=TEXT,
    trade_date=DATE,
    open=BIGINT,
    high=BIGINT,
    low=BIGINT,
    close=BIGINT,
    volume=BIGINT,
)

# Landing tables.

LISTING_PAGES = Table(
    "listing_pages",
    dict(
        page_id=BIGINT,
        crawl_id=BIGINT,
        market_code=TEXT,
        page=INT,
        html=TEXT,
        fetched_at=TIME,
    ),
    key=("page_id",),
    heavy_rows=True,
)
SECTOR_LIST_PAGES = Table(
    "sector_list_pages",
    dict(page_id=BIGINT, html=TEXT, fetched_at=TIME),
    key=("page_id",),
)
SECTOR_PAGES = Table(
    "sector_pages",
    dict(page_id=BIGINT, sector_id=TEXT, html=TEXT, fetched_at=TIME),
    key=("page_id",),
    heavy_rows=True,
)
QUOTES = Table(
    "quotes",
    dict(
        download_id=BIGINT,
        row_no=INT,
        ticker=TEXT,
        ts=TEXT,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        adj_close=DOUBLE,
        volume=DOUBLE,
        fetched_at=TIME,
    ),
)
# Downloads from a secondary feed that arrives earlier but is less reliable. They are screened but never loaded.
FLASH_QUOTES = replace(QUOTES, name="flash_quotes")
QUOTE_FRAMES = Table(
    "quote_frames",
    dict(
        frame_id=BIGINT,
        bar_times="array<string>",
        series="array<struct<field: string, ticker: string, vals: array<double>>>",
        fetched_at=TIME,
    ),
    key=("frame_id",),
)
READ_REQUESTS = Table(
    "read_requests",
    dict(
        request_id=BIGINT,
        endpoint=TEXT,
        stock_code=TEXT,
        market_type=TEXT,
        status=TEXT,
        start_date=DATE,
        end_date=DATE,
        row_limit=INT,
    ),
    key=("request_id",),
)
SUPPLIED_STOCKS = Table(
    "supplied_stocks",
    dict(
        stock_code=TEXT,
        stock_name=TEXT,
        market_type=TEXT,
        roe=DOUBLE,
        per=DOUBLE,
        pbr=DOUBLE,
        market_cap=BIGINT,
    ),
)
DEFAULT_STOCKS = Table(
    "default_stocks", dict(stock_code=TEXT, ticker=TEXT), key=("stock_code",)
)

# Raw layer: every record version as reported. Scraped numeric values are stored as strings.

RAW_LISTINGS = Table(
    "raw_listings",
    dict(
        id=BIGINT,
        rank_no=INT,
        stock_name=TEXT,
        current_price=TEXT,
        price_change=TEXT,
        change_rate=TEXT,
        volume=TEXT,
        market_cap=TEXT,
        sales=TEXT,
        sales_growth=TEXT,
        operating_profit=TEXT,
        roe=TEXT,
        per=TEXT,
        pbr=TEXT,
        stock_code=TEXT,
        market_type=TEXT,
        ingested_at=TIME,
    ),
    PartitionLayout.LOADS,
    key=("id",),
    required=("id",),
    origin=dict(page_id=BIGINT, row_no=INT),
    indexes=(("stock_code", "ingested_at"),),
)
RAW_PRICES = Table(
    "raw_prices",
    dict(id=BIGINT, **_BAR_SCHEMA, source=TEXT, ingested_at=TIME),
    PartitionLayout.LOADS,
    key=("id",),
    required=("id", *BAR_KEY),
    origin=dict(download_id=BIGINT, ticker=TEXT, row_no=INT),
    indexes=(BAR_KEY,),
    never_null=BAR_KEY,
)
RAW_SECTORS = Table(
    "raw_sectors",
    dict(
        id=BIGINT,
        sector_name=TEXT,
        stock_code=TEXT,
        stock_name=TEXT,
        market_type=TEXT,
        ingested_at=TIME,
    ),
    key=("id",),
    required=("id",),
)

# Data marts.

DIM_STOCK = Table(
    "dim_stock",
    dict(
        stock_code=TEXT,
        stock_name=TEXT,
        market_type=TEXT,
        sector=TEXT,
        roe=RATIO,
        per=RATIO,
        pbr=RATIO,
        market_cap=BIGINT,
        updated_at=TIME,
    ),
    key=("stock_code",),
    required=("stock_code", "stock_name"),
)
FACT_DAILY_PRICE = Table(
    "fact_daily_price",
    dict(**_BAR_SCHEMA, change_rate=RATE),
    PartitionLayout.DATES,
    key=BAR_KEY,
    required=BAR_KEY,
    origin=dict(id=BIGINT, ingested_at=TIME),
    indexes=(("trade_date",),),
)
# Only a few rows per day, so a single partition works better than partitioning by date.
MARKET_SUMMARY = Table(
    "agg_market_summary",
    dict(
        trade_date=DATE,
        market_type=TEXT,
        total_stocks=INT,
        avg_per=RATIO,
        avg_pbr=RATIO,
        avg_roe=RATIO,
        total_volume=BIGINT,
        total_market_cap=BIGINT,
        updated_at=TIME,
    ),
    key=("trade_date", "market_type"),
    required=("trade_date", "market_type"),
)

# Audit tables: job logs and skipped or rejected input.

QUALITY_LOG = Table(
    "quality_log",
    dict(
        id=BIGINT,
        check_name=TEXT,
        table_name=TEXT,
        check_type=TEXT,
        status=TEXT,
        expected_value=TEXT,
        actual_value=TEXT,
        details=TEXT,
        checked_at=TIME,
    ),
    PartitionLayout.LOADS,
    key=("id",),
    required=("id", "check_name", "table_name"),
    indexes=(("table_name", "checked_at"),),
    never_null=("check_name", "table_name"),
)
DAILY_RUNS = Table(
    "daily_runs",
    dict(
        run_date=DATE,
        listings_inserted=BIGINT,
        prices_inserted=BIGINT,
        dim_rows=BIGINT,
        fact_rows=BIGINT,
        summary_rows=BIGINT,
        checks_logged=BIGINT,
    ),
    PartitionLayout.LOADS,
    key=("run_date",),
)
LISTING_REJECTS = Table(
    "listing_rejects",
    dict(page_id=BIGINT, row_pos=INT, reason=TEXT),
    PartitionLayout.LOADS,
)
FAILED_SECTOR_PAGES = Table(
    "failed_sector_pages",
    dict(page_id=BIGINT, sector_id=TEXT, fetched_at=TIME),
    PartitionLayout.LOADS,
)
SKIPPED_DOWNLOADS = Table(
    "skipped_downloads",
    dict(
        download_id=BIGINT,
        ticker=TEXT,
        outcome=TEXT,
        landed_rows=BIGINT,
        incomplete_rows=BIGINT,
    ),
    PartitionLayout.LOADS,
)
EMPTY_FRAMES = Table(
    "empty_frames", dict(frame_id=BIGINT, fetched_at=TIME), PartitionLayout.LOADS
)
REJECTED_STOCKS = Table("rejected_stocks", dict(**SUPPLIED_STOCKS.columns, reason=TEXT))
UNSERVED_STOCKS = Table("unserved_stocks", DIM_STOCK.columns)
REJECTED_REQUESTS = Table("rejected_requests", READ_REQUESTS.columns)
MALFORMED_RECORDS = Table(
    "malformed_records", dict(table_name=TEXT, record=TEXT), PartitionLayout.LOADS
)

# Withdrawals: deleted raw prices with their original load ids, and the bars restated as a result.

WITHDRAWN_PRICES = Table(
    "withdrawn_prices",
    dict(raw_load=TEXT, **RAW_PRICES.with_origin.columns),
    PartitionLayout.LOADS,
)
RESTATED_BARS = Table(
    "restated_bars",
    dict(
        stock_code=TEXT,
        trade_date=DATE,
        action=TEXT,
        old_close=BIGINT,
        new_close=BIGINT,
        old_volume=BIGINT,
        new_volume=BIGINT,
        old_change_rate=RATE,
        new_change_rate=RATE,
    ),
    PartitionLayout.LOADS,
)

# Keyed merges: the latest version of each bar, and change logs of the merge action per key.

CURRENT_BARS = Table(
    "current_bars", RAW_PRICES.columns, PartitionLayout.DATES, key=BAR_KEY
)
BAR_CHANGES = Table(
    "bar_changes",
    dict(stock_code=TEXT, trade_date=DATE, action=TEXT),
    PartitionLayout.LOADS,
)
STOCK_CHANGES = Table(
    "stock_changes", dict(stock_code=TEXT, action=TEXT), PartitionLayout.LOADS
)

# The fact table split into valid and quarantined bars, and daily sketches of the raw prices.

VALID_BARS = Table("sound_bars", FACT_DAILY_PRICE.columns, key=BAR_KEY)
QUARANTINED_BARS = Table(
    "quarantined_bars", dict(**VALID_BARS.columns, reasons="array<string>"), key=BAR_KEY
)
DAILY_SKETCHES = Table(
    "daily_sketches",
    dict(trade_date=DATE, raw_rows=BIGINT, stock_sketch="binary"),
    key=("trade_date",),
)

# State and output tables for incremental and streaming jobs.

LATEST_LISTINGS = Table("newest_listings", RAW_LISTINGS.columns, key=("stock_code",))
LOADED_PAGES = Table(
    "loaded_pages", dict(page_id=BIGINT), PartitionLayout.LOADS, key=("page_id",)
)
LOADED_FRAMES = Table(
    "loaded_frames", dict(frame_id=BIGINT), PartitionLayout.LOADS, key=("frame_id",)
)
STOCK_DATE_RANGES = Table(
    "stock_stretches",
    dict(stock_code=TEXT, first_dates="array<date>", last_dates="array<date>"),
    key=("stock_code",),
)
# Exact running totals for the market summary, and the stock snapshot they were computed from.
SUMMARY_TOTALS = Table(
    "summary_totals",
    dict(
        trade_date=DATE,
        market_type=TEXT,
        total_stocks=BIGINT,
        **{
            f"{name}_sum": "decimal(38,0)"
            for name in (*RATIO_COLUMNS, "volume", "market_cap")
        },
        **{
            f"{name}_count": BIGINT for name in (*RATIO_COLUMNS, "volume", "market_cap")
        },
    ),
    key=("trade_date", "market_type"),
)
SUMMARY_STOCK_SNAPSHOT = Table(
    "summed_stocks",
    {
        name: DIM_STOCK.columns[name]
        for name in ("stock_code", "market_type", *RATIO_COLUMNS, "market_cap")
    },
    key=("stock_code",),
)
RECENT_BARS = Table(
    "recent_bars", RAW_PRICES.columns, PartitionLayout.BUCKETS, key=BAR_KEY
)
BOARD_UPDATES = Table(
    "board_updates",
    dict(
        stock_code=TEXT,
        trade_date=DATE,
        close=BIGINT,
        volume=BIGINT,
        prev_date=DATE,
        prev_close=BIGINT,
        change_rate=RATE,
    ),
    PartitionLayout.LOADS,
)
LOAD_CHECKS = Table(
    "load_checks",
    dict(
        load_date=DATE,
        loaded_rows=BIGINT,
        null_closes=BIGINT,
        oldest_trade_date=DATE,
        newest_trade_date=DATE,
        row_count_status=TEXT,
        null_ratio_status=TEXT,
    ),
    key=("load_date",),
)
