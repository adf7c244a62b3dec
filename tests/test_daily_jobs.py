import datetime as dt

import pytest

from closingbell.plans import daily, queries
from closingbell.plans.listings import load_sector_pages
from closingbell.plans.prices import run_price_job
from closingbell.plans.run import Run
from closingbell.plans.summary import run_summary_job
from closingbell.quality.log import QualityError
from closingbell.sources import tables
from closingbell.sources.folder import Folder
from closingbell.sources.warehouse import Warehouse
from tests.datasets import write_recent_copy
from tests.job_model import ReferenceWarehouse
from tests.support import (
    Stopped,
    assert_same_rows,
    day,
    make_table_df,
    price,
    rows,
    stop_at,
)

RUN_TIMESTAMP = dt.datetime(2025, 3, 28, 18)


@pytest.fixture(scope="module")
def two_days(medium, tmp_path_factory):
    return write_recent_copy(
        medium,
        tmp_path_factory.mktemp("recent"),
        dt.date(2025, 3, 14),
        dt.date(2025, 3, 26),
    )


def assert_matches_reference(warehouse, reference):
    def normalize_ids(raw_rows):
        """Replace IDs with their dense rank. IDs may have gaps, so only their order is compared."""
        rank_by_id = {
            row_id: rank
            for rank, row_id in enumerate(sorted({row[0] for row in raw_rows}))
        }
        return [(rank_by_id[row_id], *rest) for row_id, *rest in raw_rows]

    for table in (tables.RAW_LISTINGS, tables.RAW_PRICES):
        assert_same_rows(
            normalize_ids(warehouse.read(table).collect()),
            normalize_ids(reference.rows(table.name)),
        )
    for table in (tables.DIM_STOCK, tables.FACT_DAILY_PRICE):
        assert_same_rows(
            warehouse.read(table).drop("updated_at").collect(),
            reference.rows(table.name),
        )
    assert_same_rows(
        warehouse.read(tables.MARKET_SUMMARY).drop("updated_at").collect(),
        reference.summary,
    )


def test_listing_job_matches_reference(spark, rough):
    reference = ReferenceWarehouse(rough)
    reference.load_pages()
    assert_same_rows(
        queries.listing_run(spark, rough).drop("updated_at").collect(),
        reference.rows("dim_stock"),
    )


def test_price_job_matches_reference(spark, two_days):
    reference = ReferenceWarehouse(two_days)
    reference.load_quotes()
    assert_same_rows(
        queries.price_run(spark, two_days).collect(), reference.rows("fact_daily_price")
    )


def test_end_of_day_matches_reference_on_dirty_data(spark, rough, tiny_tasks):
    reference = ReferenceWarehouse(rough)
    reference.end_of_day()
    assert_same_rows(
        queries.end_of_day_run(spark, rough).collect(),
        [(*row, RUN_TIMESTAMP) for row in reference.rows("market_summary")],
    )


def test_rerun_with_same_input_leaves_marts_unchanged(spark, warehouse, two_days):
    source = Folder(spark, two_days)
    reference = ReferenceWarehouse(two_days)
    mart_snapshots = []
    for _ in range(2):
        assert daily.end_of_day(
            warehouse, source, Run(RUN_TIMESTAMP)
        ) == daily.RunReport(*reference.end_of_day())
        assert_matches_reference(warehouse, reference)
        mart_snapshots.append(
            [rows(warehouse.read(mart)) for mart in daily.MART_TABLES]
        )
    assert mart_snapshots[0] == mart_snapshots[1]
    ids = rows(warehouse.read(tables.QUALITY_LOG), "id")
    assert len(ids) == len(set(ids)) == source.read(tables.QUALITY_LOG).count() + 14
    assert not any(
        warehouse.read(table).isEmpty()
        for table in (tables.LISTING_REJECTS, tables.SKIPPED_DOWNLOADS)
    )


def test_catch_up_recovers_from_crash_before_any_write(spark, warehouse, two_days):
    source = Folder(spark, two_days)
    reference = ReferenceWarehouse(two_days)
    first_day_failures = [tables.RAW_LISTINGS, tables.FACT_DAILY_PRICE]
    second_day_failures = [
        tables.DIM_STOCK,
        tables.RAW_PRICES,
        tables.FACT_DAILY_PRICE,
        tables.MARKET_SUMMARY,
        tables.DAILY_RUNS,
    ]
    for completed_days, failing_tables in enumerate(
        [first_day_failures, second_day_failures]
    ):
        for table in failing_tables:
            with pytest.raises(Stopped), stop_at(
                table,
                lambda n=completed_days: len(warehouse.loads(tables.DAILY_RUNS)) == n,
            ):
                daily.catch_up(warehouse, source)

    resumed_warehouse = Warehouse(spark, warehouse.root)
    assert daily.catch_up(resumed_warehouse, source) == [dt.date(2025, 3, 25)]
    assert daily.catch_up(resumed_warehouse, source) == []
    assert rows(resumed_warehouse.read(tables.DAILY_RUNS)) == reference.catch_up()
    assert_matches_reference(resumed_warehouse, reference)
    assert (
        resumed_warehouse.read(tables.QUALITY_LOG).count()
        == source.read(tables.QUALITY_LOG).count() + 14
    )


def test_quality_gate_logs_check_results_and_blocks_summary(spark, warehouse, empty):
    with pytest.raises(
        QualityError,
        match="raw_listings_row_count, raw_prices_freshness, raw_prices_row_count",
    ):
        daily.end_of_day(warehouse, Folder(spark, empty), Run(RUN_TIMESTAMP), gate=True)
    assert warehouse.read(tables.QUALITY_LOG).count() == 6
    assert not warehouse.has(tables.MARKET_SUMMARY)


def test_end_of_day_creates_all_tables_on_empty_input(spark, warehouse, empty):
    assert daily.end_of_day(
        warehouse, Folder(spark, empty), Run(RUN_TIMESTAMP)
    ) == daily.RunReport(0, 0, 0, 0, 0, 7)
    assert all(
        warehouse.has(table) for table in (*daily.HISTORY_TABLES, *daily.MART_TABLES)
    )


def test_price_job_falls_back_to_default_stocks_when_dimension_is_empty(
    spark, warehouse, small
):
    warehouse.create_missing(None, tables.DIM_STOCK)
    assert run_price_job(warehouse, Folder(spark, small), Run(RUN_TIMESTAMP)) > 0
    assert rows(warehouse.read(tables.FACT_DAILY_PRICE)) == rows(
        queries.cold_start_prices(spark, small)
    )


def test_crawl_without_members_leaves_sectors_unchanged(spark, warehouse, small):
    source = Folder(spark, small)
    warehouse.create_missing(source, tables.RAW_SECTORS)
    assert (
        load_sector_pages(
            warehouse,
            source.read(tables.SECTOR_LIST_PAGES),
            tables.SECTOR_PAGES.empty(spark),
            "x",
        )
        == 0
    )
    assert rows(warehouse.read(tables.RAW_SECTORS)) == rows(
        source.read(tables.RAW_SECTORS)
    )


def test_empty_input_leaves_summary_unchanged(spark, warehouse):
    bars_df = make_table_df(spark, tables.RAW_PRICES, [price("A", 1, 1)])
    stocks_df = make_table_df(
        spark, tables.DIM_STOCK, [{"stock_code": "A", "market_type": "KOSPI"}]
    )
    run_summary_job(warehouse, bars_df, stocks_df, Run(RUN_TIMESTAMP))
    for inputs in ((bars_df.limit(0), stocks_df), (bars_df, stocks_df.limit(0))):
        assert rows(
            run_summary_job(warehouse, *inputs, Run()), "status", "actual_value"
        ) == [("PASS", "1")]
    assert rows(warehouse.read(tables.MARKET_SUMMARY), "trade_date", "updated_at") == [
        (day(1), RUN_TIMESTAMP)
    ]


def test_summary_keeps_existing_row_for_date_with_only_null_markets(spark, warehouse):
    def make_stocks_df(**market_by_code):
        return make_table_df(
            spark,
            tables.DIM_STOCK,
            [{"stock_code": c, "market_type": m} for c, m in market_by_code.items()],
        )

    bars_df = make_table_df(
        spark, tables.RAW_PRICES, [price("A", 1, 1), price("A", 2, 1), price("B", 3, 1)]
    )
    run_summary_job(warehouse, bars_df, make_stocks_df(A="KOSPI", B="KOSPI"), Run())
    run_summary_job(
        warehouse,
        bars_df.filter(bars_df.trade_date > day(1)),
        make_stocks_df(A=None, B="KOSPI"),
        Run(),
    )
    assert rows(warehouse.read(tables.MARKET_SUMMARY), "trade_date") == [
        (day(1),),
        (day(2),),
        (day(3),),
    ]
