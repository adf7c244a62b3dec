"""Test the pipeline from raw rows to marts and read queries against a small, hand-computed dataset."""

from decimal import Decimal
from math import inf, nan

import pytest

from closingbell.marts.prices import build_price_fact
from closingbell.marts.stocks import build_stock_dimension, target_universe
from closingbell.marts.summary import market_summary, sector_rollup
from closingbell.marts.supplied import validate_supplied_stocks
from closingbell.serving import batches, reads
from closingbell.sources import tables
from tests.support import at, day, make_table_df, listing, price, rows

RUN_TIMESTAMP = at(9)


@pytest.fixture(scope="module")
def dimension(spark):
    listings = [
        listing("000001", 4, per="99", roe="1", market_cap="900"),
        listing("000001", 5, per="10.00", market_cap="1,000"),
        listing("000002", 5, per="10.01", market_cap="2,000"),
        listing("000003", None, market_type="KOSDAQ", per="N/A", market_cap="N/A"),
        listing("000003", 5, per="1", market_cap="1"),
        listing("000004", 5, market_type=None, per="5", market_cap="50"),
        listing("000005", 5, stock_name=None, market_cap="9,000"),
        listing(None, 5, per="1", market_cap="1"),
    ]
    memberships = [
        ("000001", "Chips"),
        ("000001", "Banks"),
        ("000001", None),
        ("000003", "Games"),
    ]
    sectors_df = make_table_df(
        spark,
        tables.RAW_SECTORS,
        [{"stock_code": code, "sector_name": name} for code, name in memberships],
    )
    return build_stock_dimension(
        make_table_df(spark, tables.RAW_LISTINGS, listings), sectors_df, RUN_TIMESTAMP
    )


@pytest.fixture(scope="module")
def fact(spark):
    prices = [
        price("000001", 5, 20_000, 8, volume=10),
        price("000001", 5, 15_000, 5),
        price("000001", 8, 19_999, 8, volume=20),
        price("000002", 5, 0, 8, volume=30),
        price("000002", 8, 100, 8, volume=40),
        price("000003", 5, 20_000, 8, volume=50),
        price("000003", 8, 1, 8),
        price("000003", 8, 20_003, 8, volume=60),
        price("000004", 8, 10, 8, volume=70),
        price("000009", 8, None, None),
        price("000009", 8, 10, 8),
    ]
    return build_price_fact(make_table_df(spark, tables.RAW_PRICES, prices))


def codes(df):
    return [row.stock_code for row in df.collect()]


def test_dimension_takes_all_columns_from_latest_record(dimension):
    assert rows(
        dimension,
        "stock_code",
        "market_type",
        "sector",
        "roe",
        "per",
        "market_cap",
        "updated_at",
    ) == [
        ("000001", "KOSPI", "Banks", None, Decimal("10.00"), 1000, RUN_TIMESTAMP),
        ("000002", "KOSPI", None, None, Decimal("10.01"), 2000, RUN_TIMESTAMP),
        ("000003", "KOSDAQ", "Games", None, None, None, RUN_TIMESTAMP),
        ("000004", None, None, None, Decimal("5.00"), 50, RUN_TIMESTAMP),
        ("000005", "KOSPI", None, None, None, 9000, RUN_TIMESTAMP),
    ]


def test_fact_keeps_latest_versions_and_rounds_half_away_from_zero(fact):
    assert rows(fact, "stock_code", "trade_date", "close", "change_rate") == [
        ("000001", day(5), 20_000, None),
        ("000001", day(8), 19_999, Decimal("-0.0001")),
        ("000002", day(5), 0, None),
        ("000002", day(8), 100, None),
        ("000003", day(5), 20_000, None),
        ("000003", day(8), 20_003, Decimal("0.0002")),
        ("000004", day(8), 10, None),
        ("000009", day(8), None, None),
    ]


def test_summary_excludes_unknown_stocks_and_markets(fact, dimension):
    assert rows(
        market_summary(fact, dimension, RUN_TIMESTAMP).drop("avg_pbr", "avg_roe")
    ) == [
        (day(5), "KOSDAQ", 1, None, 50, None, RUN_TIMESTAMP),
        (day(5), "KOSPI", 2, Decimal("10.01"), 40, 3000, RUN_TIMESTAMP),
        (day(8), "KOSDAQ", 1, None, 60, None, RUN_TIMESTAMP),
        (day(8), "KOSPI", 2, Decimal("10.01"), 60, 3000, RUN_TIMESTAMP),
    ]


def test_sum_overflow_returns_null_without_failing(spark, dimension):
    prices = [
        price("000001", 1, 1, volume=2**63 - 1),
        price("000002", 1, 1),
        price("000003", 1, 1),
    ]
    bars_df = make_table_df(
        spark, tables.RAW_PRICES, [*prices, price("000005", 1, 1, volume=2**63 - 1)]
    )
    assert rows(
        market_summary(bars_df, dimension, RUN_TIMESTAMP), "market_type", "total_volume"
    ) == [
        ("KOSDAQ", 1),
        ("KOSPI", None),
    ]
    totals_df = sector_rollup(
        bars_df.filter("stock_code <> '000001'"), dimension
    ).filter("level <> 'sector'")
    assert rows(totals_df, "market_type", "total_volume") == [
        (None, None),
        ("KOSDAQ", 1),
        ("KOSPI", None),
    ]


def test_rollup_distinguishes_null_sector_from_market_total(fact, dimension):
    rollup_df = sector_rollup(fact.filter(fact.trade_date == day(5)), dimension)
    assert rows(
        rollup_df, "level", "market_type", "sector", "total_stocks", "total_volume"
    ) == [
        ("all", None, None, 3, 90),
        ("market", "KOSDAQ", None, 1, 50),
        ("market", "KOSPI", None, 2, 40),
        ("sector", "KOSDAQ", "Games", 1, 50),
        ("sector", "KOSPI", None, 1, 30),
        ("sector", "KOSPI", "Banks", 1, 10),
    ]


def test_target_universe_selects_largest_stocks_or_falls_back_to_defaults(
    spark, dimension
):
    defaults_df = make_table_df(
        spark, tables.DEFAULT_STOCKS, [{"stock_code": "777777", "ticker": "777777.KS"}]
    )
    assert rows(target_universe(dimension, defaults_df, 4), "ticker") == [
        (f"00000{suffix}",) for suffix in ("1.KS", "2.KS", "4.KQ", "5.KS")
    ]
    assert rows(target_universe(dimension.limit(0), defaults_df)) == [
        ("777777", "777777.KS")
    ]


def test_supplied_stocks_are_validated_for_required_columns_and_unique_code(spark):
    supplied = [
        *[
            {
                "stock_code": "1",
                "stock_name": "Twice alike",
                "roe": nan,
                "per": 2.675,
                "pbr": -1.005,
            }
        ]
        * 2,
        {"stock_code": "2", "stock_name": "Odd ratios", "roe": inf, "per": 1e8},
        {"stock_code": "2", "stock_name": None},
        {"stock_code": "3", "stock_name": "One"},
        {"stock_code": "3", "stock_name": "Another"},
        {"stock_code": None, "stock_name": "No code"},
    ]
    valid_df, rejected_df = validate_supplied_stocks(
        make_table_df(spark, tables.SUPPLIED_STOCKS, supplied), RUN_TIMESTAMP
    )
    assert rows(valid_df, "stock_code", "roe", "per", "pbr") == [
        ("1", None, Decimal("2.68"), Decimal("-1.01")),
        ("2", None, None, None),
    ]
    assert rows(rejected_df, "stock_code", "reason") == [
        (None, "no_stock_code"),
        ("2", "no_stock_name"),
        *[("3", "repeated_stock_code")] * 2,
    ]


def test_list_stocks_sorts_by_market_cap_with_nulls_last(dimension):
    all_codes = ["000002", "000001", "000004", "000003"]
    assert (
        codes(reads.list_stocks(dimension))
        == codes(reads.list_stocks(dimension, ""))
        == all_codes
    )
    assert codes(reads.list_stocks(dimension, "KOSPI", 1)) == ["000002"]
    assert codes(reads.list_stocks(dimension, "kospi")) == []
    assert codes(reads.get_incomplete_records(dimension, tables.DIM_STOCK)) == [
        "000005"
    ]


def test_get_stock_requires_exact_code_and_non_null_name(dimension):
    assert rows(reads.get_stock(dimension, "000002"), "per") == [(10.01,)]
    assert [
        reads.get_stock(dimension, code).count() for code in ("2", "999999", "000005")
    ] == [0, 0, 0]


@pytest.mark.parametrize(
    ("start", "end", "limit", "days"),
    [
        (None, None, None, [8, 5]),
        (None, None, 1, [8]),
        (8, None, None, [8]),
        (None, 5, None, [5]),
        (8, 5, None, []),
    ],
)
def test_price_date_bounds_are_optional_and_inclusive(fact, start, end, limit, days):
    bars = reads.stock_prices(
        fact, "000001", start and day(start), end and day(end), limit
    ).collect()
    assert [(bar.trade_date, bar.change_rate) for bar in bars] == [
        (day(n), {8: -0.0001}.get(n)) for n in days
    ]


def test_summary_limit_applies_to_row_count(fact, dimension):
    latest_rows = reads.recent_market_summary(
        market_summary(fact, dimension, RUN_TIMESTAMP), limit=3
    ).collect()
    assert [row[:2] for row in latest_rows] == [
        (day(8), "KOSDAQ"),
        (day(8), "KOSPI"),
        (day(5), "KOSDAQ"),
    ]


def test_quality_logs_sort_by_timestamp_descending_with_nulls_first(spark):
    entries = [
        ("FAIL", at(1)),
        ("FAIL", None),
        ("FAIL", at(2)),
        ("FAIL", at(2)),
        ("fail", at(3)),
    ]
    records = [
        {"check_name": "c", "table_name": "t", "status": status, "checked_at": ts}
        for status, ts in entries
    ]
    assert [
        row.id
        for row in reads.quality_logs(
            make_table_df(spark, tables.QUALITY_LOG, records), "FAIL"
        ).collect()
    ] == [2, 4, 3, 1]


@pytest.mark.parametrize(
    ("query", "table", "maximum"),
    [
        (reads.list_stocks, tables.DIM_STOCK, 500),
        (reads.stock_prices, tables.FACT_DAILY_PRICE, 365),
        (reads.recent_market_summary, tables.MARKET_SUMMARY, 100),
        (reads.quality_logs, tables.QUALITY_LOG, 100),
    ],
)
def test_limits_out_of_range_are_rejected(spark, query, table, maximum):
    assert query(table.empty(spark), "any", limit=maximum).isEmpty()
    for limit in (0, maximum + 1):
        with pytest.raises(ValueError, match=f"1 to {maximum}"):
            query(table.empty(spark), "any", limit=limit)


def test_batch_serves_valid_requests_and_reports_invalid_limits(spark, fact):
    requests = [
        {"endpoint": "prices", "stock_code": "000001", "row_limit": limit}
        for limit in (None, 1, 0, 366)
    ]
    requests_df = make_table_df(
        spark, tables.READ_REQUESTS, [*requests, {"endpoint": "stock", "row_limit": 0}]
    )
    responses_df = batches.serve_price_requests(requests_df, fact)
    assert rows(responses_df, "request_id", "place", "trade_date") == [
        (1, 1, day(8)),
        (1, 2, day(5)),
        (2, 1, day(8)),
    ]
    assert rows(batches.get_invalid_limit_requests(requests_df), "request_id") == [
        (3,),
        (4,),
    ]
