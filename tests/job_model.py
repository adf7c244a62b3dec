"""DuckDB reference implementation of the daily Spark jobs, built from the SQL definitions."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from closingbell.definitions import load_statement
from tests import page_model
from tests.support import connect_duckdb, read_records


class ReferenceWarehouse:
    """DuckDB warehouse whose raw tables are seeded from a Parquet folder and updated by each run."""

    def __init__(self, folder: str):
        self.folder = folder
        self.connection = connect_duckdb(folder)
        self.summary = []
        for name in ("raw_listings", "raw_sectors", "raw_prices"):
            self.connection.execute(
                f"DROP VIEW {name}; CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'"
            )

    def rows(self, name: str) -> list[tuple]:
        return self.connection.sql(
            f"FROM {name}" if name.startswith("raw_") else load_statement(name)
        ).fetchall()

    def load_pages(self, day: dt.date | None = None) -> int:
        def read_pages(name: str) -> list[dict]:
            return [
                record
                for record in read_records(self.folder, name)
                if day in (None, record["fetched_at"].date())
            ]

        if memberships := page_model.get_latest_sector_memberships(
            read_pages("sector_list_pages"), read_pages("sector_pages")
        ):
            self.connection.execute("DELETE FROM raw_sectors")
            self.connection.executemany(
                "INSERT INTO raw_sectors (sector_name, stock_code, stock_name) VALUES (?, ?, ?)",
                memberships,
            )
        parsed = [
            row
            for record in read_pages("listing_pages")
            for row in page_model.ListingPage(record).raw_rows()
        ]
        if not parsed:
            return 0
        self.connection.register("parsed", pa.Table.from_pylist(parsed))
        return self._append("raw_listings", "FROM parsed", "page_id, row_no")

    def load_quotes(self, day: dt.date | None = None) -> int:
        quotes = self.connection.read_parquet(f"{self.folder}/quotes.parquet")
        quotes.filter(f"fetched_at::DATE = '{day}'" if day else "true").create_view(
            "quotes"
        )
        bars_sql = f"""
            SELECT b.* REPLACE (t.stock_code AS stock_code)
            FROM ({load_statement("quote_bars")}) AS b JOIN ({load_statement("target_universe")}) AS t ON b.ticker = t.ticker
        """
        return self._append("raw_prices", bars_sql, "download_id, row_no, ticker")

    def end_of_day(self, day: dt.date | None = None) -> tuple[int, ...]:
        """Load pages and then quotes, upsert the market summary by date, and return the run report's counts."""
        loaded_counts = self.load_pages(day), self.load_quotes(day)
        updated_rows = self.rows("market_summary")
        updated_dates = {row[0] for row in updated_rows}
        self.summary = updated_rows + [
            row for row in self.summary if row[0] not in updated_dates
        ]
        return (
            *loaded_counts,
            len(self.rows("dim_stock")),
            len(self.rows("fact_daily_price")),
            len(self.summary),
            7,
        )

    def catch_up(self) -> list[tuple]:
        """Backfill each fetch date in order and return one `daily_runs` row per date."""
        records = read_records(self.folder, "listing_pages") + read_records(
            self.folder, "quotes"
        )
        fetch_dates = {record["fetched_at"].date() for record in records}
        return [(day, *self.end_of_day(day)) for day in sorted(fetch_dates)]

    def _append(self, table: str, query: str, order_by: str) -> int:
        id_expr = (
            f"(SELECT max(id) FROM {table}) + row_number() OVER (ORDER BY {order_by})"
        )
        select_sql = f"SELECT {id_expr} AS id, * EXCLUDE ({order_by}) FROM ({query})"
        return self.connection.execute(
            f"INSERT INTO {table} BY NAME {select_sql}"
        ).fetchall()[0][0]
