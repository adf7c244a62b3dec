"""Tests for streaming jobs, run with one input file per micro-batch and restarted between deliveries."""

from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from closingbell.marts.prices import build_price_fact
from closingbell.marts.stocks import build_stock_dimension
from closingbell.sources import tables
from closingbell.sources.tables import RAW_LISTINGS, RAW_PRICES
from closingbell.streaming import jobs
from closingbell.streaming.board import build_latest_prices
from closingbell.streaming.inbox import read_parquet_stream
from tests.support import (
    at,
    list_data_files,
    day,
    file_scans,
    make_table_df,
    listing,
    price,
    rows,
    stop_at,
    write_table,
)


class StreamingJobHarness:
    """Runs a streaming job with a separate input directory for each source table."""

    def __init__(self, warehouse, job, *input_tables):
        self.warehouse = warehouse
        self.job = job
        self.numbers = count(1)
        self.inboxes = {
            table: Path(warehouse.root).with_name(table.name) for table in input_tables
        }

    def land(self, *batches):
        for (table, input_dir), records in zip(
            self.inboxes.items(), batches, strict=True
        ):
            keyed_records = [
                {table.key[0]: next(self.numbers)} | record for record in records
            ]
            write_table(
                input_dir / f"{next(self.numbers)}.parquet", table, keyed_records
            )
        return self

    def run(self):
        streams = (
            read_parquet_stream(self.warehouse.spark, table, str(input_dir), 1)
            for table, input_dir in self.inboxes.items()
        )
        self.job(*streams, self.warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()

    def run_and_stop_at(self, table):
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_at(table):
            self.run()
        return self


def test_fact_handles_late_corrected_and_stale_bars_across_failure(spark, warehouse):
    harness = StreamingJobHarness(warehouse, jobs.maintain_fact, RAW_PRICES)
    harness.land(
        [price("A", 1, 100, 5), price("A", 30, 120, 30), price("B", 30, 7, 30)]
    ).run()
    harness.land([price("A", 2, 80, 31)]).run_and_stop_at(tables.FACT_DAILY_PRICE)
    harness.land([price("A", 2, 96, 32), price("A", 1, 1, 4)]).run()
    fact_df = warehouse.read(tables.FACT_DAILY_PRICE)
    assert rows(fact_df, "close", "change_rate") == [
        (7, None),
        (96, Decimal("-0.04")),
        (100, None),
        (120, Decimal("0.25")),
    ]
    assert warehouse.read(RAW_PRICES).count() == 6
    assert rows(fact_df) == rows(build_price_fact(warehouse.read(RAW_PRICES)))


def test_dimension_ignores_older_rows_and_applies_newer_nulls(spark, warehouse):
    sectors_df = make_table_df(
        spark, tables.RAW_SECTORS, [{"stock_code": "A", "sector_name": "Chips"}]
    )
    harness = StreamingJobHarness(
        warehouse,
        partial(jobs.maintain_dimension, raw_sectors=sectors_df),
        RAW_LISTINGS,
    )
    harness.land(
        [listing("A", 5, per="5"), listing("B", 5, per="5"), listing(None)]
    ).run()
    harness.land([listing("A", 4, per="4"), listing("B", None)]).run_and_stop_at(
        tables.DIM_STOCK
    )
    harness.land([listing("B", 9, per="9")]).run()
    assert rows(warehouse.read(tables.DIM_STOCK), "stock_code", "sector", "per") == [
        ("A", "Chips", 5),
        ("B", None, None),
    ]


def test_late_listing_does_not_overwrite_newer_stored_listing(spark, warehouse):
    history_df = make_table_df(
        spark, RAW_LISTINGS, [listing("A", 20, per="20"), listing("B", 20, per="20")]
    )
    warehouse.append(RAW_LISTINGS, history_df, "history")
    warehouse.replace(
        tables.DIM_STOCK,
        build_stock_dimension(history_df, tables.RAW_SECTORS.empty(spark), at(20)),
    )
    harness = StreamingJobHarness(warehouse, jobs.maintain_dimension, RAW_LISTINGS)
    harness.land([listing("A", 1, per="1"), listing("B", 21, per="21")]).run()
    assert rows(warehouse.read(tables.DIM_STOCK), "stock_code", "per") == [
        ("A", 20),
        ("B", 21),
    ]


def test_listing_update_scans_fact_only_when_a_metric_changes(spark, warehouse):
    harness = StreamingJobHarness(
        warehouse, jobs.maintain_summary, RAW_PRICES, RAW_LISTINGS
    )
    listings = [listing("A", per="4", market_cap="9"), listing("B", per="1")]
    harness.land([price("A", 1, 10), price("B", 1, 10)], listings).run()
    for updated_listing, should_scan_fact, expected_metrics in [
        (
            listing("A", 2, per="4.00", market_cap="9", stock_name="Renamed"),
            False,
            (Decimal("2.5"), 9),
        ),
        (listing("A", 3, per="6"), True, (Decimal("3.5"), None)),
    ]:
        with file_scans(spark) as scans:
            harness.land([], [updated_listing]).run()
        assert (
            any(f"/{tables.FACT_DAILY_PRICE.name}" in scan for scan in scans)
            == should_scan_fact
        )
        assert rows(
            warehouse.read(tables.MARKET_SUMMARY), "avg_per", "total_market_cap"
        ) == [expected_metrics]


def test_summary_is_recomputed_on_price_and_listing_updates(warehouse):
    def read_summary():
        return rows(
            warehouse.read(tables.MARKET_SUMMARY),
            "trade_date",
            "market_type",
            "total_volume",
        )

    harness = StreamingJobHarness(
        warehouse, jobs.maintain_summary, RAW_PRICES, RAW_LISTINGS
    )
    harness.land([price("A", 1, 10, volume=5), price("B", 2, 10, volume=6)], []).run()
    assert read_summary() == []
    harness.land([], [listing("A"), listing("B")]).run()
    assert read_summary() == [(day(1), "KOSPI", 5), (day(2), "KOSPI", 6)]
    harness.land(
        [price("A", 1, 10, 2, volume=7)], [listing("B", 2, market_type="KOSDAQ")]
    )
    harness.run_and_stop_at(tables.MARKET_SUMMARY).run()
    assert read_summary() == [(day(1), "KOSPI", 7), (day(2), "KOSDAQ", 6)]
    harness.land([price("A", 1, 10, 3, volume=8)], []).run()
    assert read_summary() == [(day(1), "KOSPI", 8), (day(2), "KOSDAQ", 6)]
    harness.land([], [listing("A", 3, market_type=None)]).run()
    assert read_summary() == [(day(2), "KOSDAQ", 6)]
    harness.land([], [listing("B", 3, market_type=None)]).run()
    assert read_summary() == []


def test_new_summary_stream_includes_stored_history(spark, warehouse):
    warehouse.append(
        RAW_LISTINGS,
        make_table_df(spark, RAW_LISTINGS, [listing("A", id=0)]),
        "history",
    )
    warehouse.append(
        RAW_PRICES,
        make_table_df(spark, RAW_PRICES, [price("A", 1, 10, id=0)]),
        "history",
    )
    StreamingJobHarness(
        warehouse, jobs.maintain_summary, RAW_PRICES, RAW_LISTINGS
    ).land([price("A", 2, 10)], []).run()
    assert rows(
        warehouse.read(tables.MARKET_SUMMARY), "trade_date", "total_stocks"
    ) == [(day(1), 1), (day(2), 1)]


def test_price_board_publishes_only_changed_rows(warehouse):
    harness = StreamingJobHarness(warehouse, jobs.maintain_board, RAW_PRICES)
    harness.land([price("A", 2, 100), price("A", 9, 120), price("B", 9, 7)]).run()
    harness.land([price("A", 5, 96), price("B", 9, 7, 2)]).run_and_stop_at(
        tables.RECENT_BARS
    )
    harness.land([price("A", 2, 1, 9), price("A", 1, 1)]).run()
    assert rows(build_latest_prices(warehouse.read(tables.RECENT_BARS))) == [
        ("A", day(9), 120, 1, day(5), 96, Decimal("0.25")),
        ("B", day(9), 7, 1, None, None, None),
    ]
    assert rows(warehouse.read(tables.BOARD_UPDATES), "stock_code", "prev_close") == [
        ("A", 96),
        ("A", 100),
        ("B", None),
    ]


def test_price_board_rewrites_only_state_partitions_of_changed_stocks(warehouse):
    codes = [f"S{i}" for i in range(40)]
    harness = StreamingJobHarness(warehouse, jobs.maintain_board, RAW_PRICES)
    harness.land(
        [price(code, trade_day, 100) for code in codes for trade_day in (8, 9)]
    ).run()
    files_before = list_data_files(warehouse, tables.RECENT_BARS)
    harness.land([price("S0", 10, 110), *(price(code, 1, 1) for code in codes)]).run()
    changed_files = files_before ^ list_data_files(warehouse, tables.RECENT_BARS)
    assert len(files_before) > 20 and len({file.parent for file in changed_files}) == 1
    change_rates = dict(
        rows(
            build_latest_prices(warehouse.read(tables.RECENT_BARS)),
            "stock_code",
            "change_rate",
        )
    )
    assert change_rates == dict.fromkeys(codes, 0) | {"S0": Decimal("0.1")}


def test_late_rows_update_daily_load_check_results(warehouse):
    harness = StreamingJobHarness(warehouse, jobs.check_daily_loads, RAW_PRICES)
    harness.land([price("A", 3, None, 5), price("A", 3, 1, None)]).run()
    assert rows(warehouse.read(tables.LOAD_CHECKS))[1] == (
        day(5),
        1,
        1,
        day(3),
        day(3),
        "FAIL",
        "FAIL",
    )
    harness.land([price("A", 1, 1, 5)] * 9).run_and_stop_at(tables.LOAD_CHECKS).run()
    assert rows(warehouse.read(tables.LOAD_CHECKS)) == [
        (None, 1, 0, day(3), day(3), "FAIL", "PASS"),
        (day(5), 10, 1, day(1), day(3), "PASS", "PASS"),
    ]


def test_quote_frames_are_loaded_once_and_failures_are_recorded(warehouse):
    fields = ("Open", "High", "Low", "Close", "Volume")
    series = [
        {"field": f, "ticker": t, "vals": [v]}
        for f in fields
        for t, v in (("A.KS", 1.5), ("B.KS", float("inf")))
    ]
    harness = StreamingJobHarness(
        warehouse, jobs.ingest_quote_frames, tables.QUOTE_FRAMES
    )
    harness.land(
        [
            {"bar_times": ["2024-01-01"], "series": series, "fetched_at": at(1)},
            {"fetched_at": at(1)},
        ]
    )
    harness.run_and_stop_at(tables.EMPTY_FRAMES).run()
    assert rows(warehouse.read(RAW_PRICES), "id", "stock_code", "close") == [
        (1, "A", 1)
    ]
    assert rows(warehouse.read(tables.SKIPPED_DOWNLOADS), "ticker", "outcome") == [
        ("B.KS", "bad_value")
    ]
    assert rows(warehouse.read(tables.EMPTY_FRAMES), "frame_id") == [(2,)]


def test_redelivered_pages_and_frames_are_deduplicated(warehouse):
    pages = [{"page_id": page_id, "html": None} for page_id in (1, 1, 2)]
    StreamingJobHarness(
        warehouse, jobs.ingest_listing_pages, tables.LISTING_PAGES
    ).land(pages[:2]).land(pages).run()
    assert rows(warehouse.read(tables.LISTING_REJECTS), "page_id") == [(1,), (2,)]

    series = [
        {"field": name.capitalize(), "ticker": "A.KS", "vals": [1.0]}
        for name in tables.OHLCV_COLUMNS
    ]
    frames = [
        {
            "frame_id": 7,
            "bar_times": ["2024-01-01"],
            "series": series,
            "fetched_at": at(1),
        }
    ]
    StreamingJobHarness(warehouse, jobs.ingest_quote_frames, tables.QUOTE_FRAMES).land(
        frames
    ).land(frames).run()
    assert rows(warehouse.read(RAW_PRICES), "stock_code") == [("A",)]


def test_load_ids_include_query_id_and_batch_id(warehouse):
    StreamingJobHarness(
        warehouse, jobs.ingest_listing_pages, tables.LISTING_PAGES
    ).land([{"html": None}]).land([{"html": ""}]).run()
    assert rows(warehouse.read(tables.LISTING_REJECTS), "reason") == [
        ("no_html",),
        ("no_table",),
    ]
    metadata = Path(warehouse.root, "_streams", "listings", "metadata").read_text()
    query_id = metadata.split('"')[3]
    assert warehouse.loads(RAW_LISTINGS) == {
        f"listings-{query_id}-0",
        f"listings-{query_id}-1",
    }
