"""Tests for the per-stock date range index and the refreshes and lookups that use it to prune fact partitions."""

import random
import re

import pytest

from closingbell.marts.prices import resolve_bar_versions, build_price_fact
from closingbell.marts.stretches import (
    find_neighbouring_dates,
    update_date_range_index,
    stock_stretches,
)
from closingbell.plans.prices import rebuild_fact, refresh_fact
from closingbell.plans.restating import FACT_WITH_LINEAGE
from closingbell.serving.reads import stock_prices
from closingbell.serving.recent import read_stock_prices
from closingbell.sources.tables import FACT_DAILY_PRICE, RAW_PRICES, STOCK_DATE_RANGES
from closingbell.sources.warehouse import Warehouse
from tests.support import Stopped, day, file_scans, make_table_df, price, rows, stop_at


def bars(spark, **days_by_stock):
    return make_table_df(
        spark,
        RAW_PRICES,
        [price(code, n, 100 + n) for code, days in days_by_stock.items() for n in days],
    )


def get_scanned_dates(scans: list[str]) -> set[str]:
    """Return the dates in the partition filters of fact table scans, asserting that each scan has a date filter."""
    filters = [
        re.search(r"PartitionFilters: \[(.*?)]", scan)[1]
        for scan in scans
        if FACT_DAILY_PRICE.name in scan
    ]
    dates_per_scan = [
        re.findall(r"\d{4}-\d\d-\d\d", filter_expr) for filter_expr in filters
    ]
    assert all(dates_per_scan)
    return set().union(*dates_per_scan)


def get_listed_dates(scans: list[str]) -> set[str]:
    """Return the date partitions listed by fact table scans; listing the table root yields an empty string."""
    return {
        date
        for scan in scans
        for date in re.findall(
            rf"/{FACT_DAILY_PRICE.name}(?:/trade_date=([\d-]+))?", scan
        )
    }


def assert_matches_full_rebuild(warehouse):
    fact_df = warehouse.read(FACT_DAILY_PRICE)
    assert rows(fact_df) == rows(build_price_fact(warehouse.read(RAW_PRICES)))
    assert rows(warehouse.read(STOCK_DATE_RANGES)) == rows(stock_stretches(fact_df))


def test_gap_longer_than_a_week_starts_new_date_range(spark):
    assert rows(stock_stretches(bars(spark, A=[1, 8, 16, 17, 90], B=[5]))) == [
        ("A", [day(1), day(16), day(90)], [day(8), day(17), day(90)]),
        ("B", [day(5)], [day(5)]),
    ]


@pytest.mark.parametrize(
    ("offered", "needed"),
    [
        (1, [10]),
        (10, [10, 11, 12]),
        (12, [10, 11, 12, 40]),
        (25, [12, 40]),
        (40, [12, *range(40, 48)]),
        (50, range(43, 58)),
        (71, [70]),
        (300, [70]),
    ],
)
def test_index_finds_neighbouring_dates_for_incoming_bar(spark, offered, needed):
    index_df = stock_stretches(bars(spark, A=[10, 12, *range(40, 71)], B=range(1, 99)))
    assert find_neighbouring_dates(
        index_df, bars(spark, A=[offered], unknown=[5])
    ) == list(map(day, needed))


def test_incremental_index_update_matches_full_rebuild(spark):
    rng = random.Random(3)
    days_by_stock = {
        f"S{n}": rng.sample(range(1, 60), rng.randrange(12)) for n in range(300)
    }
    changes = [
        price(code, n, 1, id=rng.choice([None, 1]))
        for code, days in days_by_stock.items()
        for n in {
            *rng.sample(days, rng.randint(0, len(days))),
            *rng.sample(range(1, 60), rng.randrange(3)),
        }
    ]
    resolved_df = resolve_bar_versions(
        bars(spark, **days_by_stock),
        make_table_df(spark, RAW_PRICES, changes),
        overrule=True,
    )
    updated_index_df = update_date_range_index(
        stock_stretches(bars(spark, **days_by_stock)), resolved_df
    )
    assert rows(updated_index_df) == rows(
        stock_stretches(resolved_df.filter("NOT gone"))
    )


def test_refresh_scans_only_neighbouring_dates_for_new_and_resumed_stocks(
    spark, warehouse
):
    warehouse.append(
        RAW_PRICES, bars(spark, steady=range(1, 61), halted=range(1, 13)), "history"
    )
    rebuild_fact(warehouse)
    batch = [
        price(code, 61, 50, id=900 + n)
        for n, code in enumerate(["steady", "halted", "new"])
    ]
    warehouse.append(RAW_PRICES, make_table_df(spark, RAW_PRICES, batch), "next")
    with file_scans(spark) as scans:
        refresh_fact(warehouse)
    assert (
        get_scanned_dates(scans)
        == get_listed_dates(scans)
        == {str(day(n)) for n in (12, 60)}
    )
    assert_matches_full_rebuild(warehouse)


def test_refresh_rebuilds_stale_index(spark, warehouse):
    warehouse.append(RAW_PRICES, bars(spark, A=[1]), "history")
    rebuild_fact(warehouse)
    warehouse.append(
        RAW_PRICES,
        make_table_df(spark, RAW_PRICES, [price("A", 30, 50, id=2)]),
        "repair",
    )
    warehouse.replace_dates(
        FACT_WITH_LINEAGE,
        build_price_fact(warehouse.read(RAW_PRICES), *FACT_DAILY_PRICE.origin),
    )
    warehouse.mark_applied(FACT_DAILY_PRICE, ["repair"])
    warehouse.append(
        RAW_PRICES, make_table_df(spark, RAW_PRICES, [price("A", 60, 75, id=3)]), "next"
    )
    refresh_fact(warehouse)
    assert_matches_full_rebuild(warehouse)


@pytest.mark.parametrize(
    "table", [FACT_DAILY_PRICE, STOCK_DATE_RANGES], ids=lambda table: table.name
)
def test_refresh_recovers_from_failure_between_fact_and_index_writes(
    spark, warehouse, table
):
    warehouse.append(RAW_PRICES, bars(spark, A=[1, 60]), "history")
    rebuild_fact(warehouse)
    warehouse.append(
        RAW_PRICES, make_table_df(spark, RAW_PRICES, [price("A", 30, 50, id=3)]), "late"
    )
    with pytest.raises(Stopped), stop_at(table):
        refresh_fact(warehouse)
    refresh_fact(warehouse)
    assert_matches_full_rebuild(warehouse)


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("indexed")))
    history_df = bars(
        spark, steady=range(1, 31), resumed=[1, 2, 3, 29, 30], sparse=range(1, 31, 5)
    )
    warehouse.append(RAW_PRICES, history_df, "history")
    rebuild_fact(warehouse)
    return warehouse


@pytest.mark.parametrize(
    ("asked", "opened"),
    [
        (("steady", None, None, 3), [28, 29, 30]),
        (("steady", day(9), day(10), 365), [9, 10]),
        (("steady", day(10), day(9), 5), []),
        (("resumed", None, None, 4), [2, 3, 29, 30]),
        (("sparse", None, None, 3), range(6, 27)),
        (("unknown", None, None, None), []),
    ],
)
def test_price_lookup_reads_only_required_partitions(spark, indexed, asked, opened):
    with file_scans(spark) as scans:
        actual_rows = read_stock_prices(indexed, *asked).collect()
    assert actual_rows == stock_prices(indexed.read(FACT_DAILY_PRICE), *asked).collect()
    assert get_listed_dates(scans) == {str(day(n)) for n in opened}


def test_price_lookup_ignores_stale_index_without_rebuilding_it(spark, warehouse):
    assert read_stock_prices(warehouse, "A").isEmpty()
    warehouse.append(RAW_PRICES, bars(spark, A=[1, 2]), "history")
    rebuild_fact(warehouse)
    warehouse.replace_dates(FACT_DAILY_PRICE, bars(spark, A=[30]), [day(2)])
    assert rows(read_stock_prices(warehouse, "A"), "trade_date") == [
        (day(1),),
        (day(30),),
    ]
    assert rows(warehouse.read(STOCK_DATE_RANGES)) == [("A", [day(1)], [day(2)])]
