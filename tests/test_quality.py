import datetime as dt

import pytest

from closingbell.marts.prices import build_price_fact
from closingbell.quality import audits, log
from closingbell.quality.checks import (
    PRICE_SUITE,
    Freshness,
    NullRatio,
    RowCount,
    CheckSuite,
    ValueRange,
    constraint_suite,
)
from closingbell.quality.quarantine import quarantine_invalid_bars
from closingbell.sources import tables
from closingbell.sources.tables import (
    QUALITY_LOG,
    QUARANTINED_BARS,
    RAW_PRICES,
    VALID_BARS,
)
from tests.support import at, day, make_table_df, listing, price, rows

RUN_TIMESTAMP = at(10, 12)


def verdict(spark, check, records):
    results_df = CheckSuite(RAW_PRICES, [check]).verdicts(
        make_table_df(spark, RAW_PRICES, records), RUN_TIMESTAMP
    )
    return rows(results_df, "status", "expected_value", "actual_value")[0]


@pytest.mark.parametrize(
    ("count", "status"), [(100, "PASS"), (10, "PASS"), (9, "FAIL"), (0, "FAIL")]
)
def test_row_count(spark, count, status):
    assert verdict(spark, RowCount(10), [{}] * count) == (status, ">= 10", str(count))


@pytest.mark.parametrize(
    ("nulls", "total", "limit", "status", "actual"),
    [
        (5, 100, 0.1, "PASS", "0.0500"),
        (10, 100, 0.1, "PASS", "0.1000"),
        (401, 4009, 0.1, "FAIL", "0.1000"),
        (1, 32, 0.1, "PASS", "0.0312"),
        (0, 0, 0.1, "PASS", "0.0000"),
        (20, 100, 0.25, "PASS", "0.2000"),
        (20, 100, 0.15, "FAIL", "0.2000"),
    ],
)
def test_null_ratio(spark, nulls, total, limit, status, actual):
    records = [{}] * nulls + [{"source": ""}] * (total - nulls)
    assert verdict(spark, NullRatio("source", limit), records) == (
        status,
        f"<= {limit}",
        actual,
    )


@pytest.mark.parametrize(
    ("hours", "limit", "status", "actual"),
    [
        (1, 48, "PASS", "1.0h"),
        (48, 48, "PASS", "48.0h"),
        (48.01, 48, "WARN", "48.0h"),
        (5, 2, "WARN", "5.0h"),
        (-3, 48, "PASS", "-3.0h"),
        (None, 48, "FAIL", "no data"),
    ],
)
def test_freshness(spark, hours, limit, status, actual):
    records = [{}, {"ingested_at": hours and RUN_TIMESTAMP - dt.timedelta(hours=hours)}]
    assert verdict(spark, Freshness("ingested_at", limit), records) == (
        status,
        f"<= {limit}h",
        actual,
    )


def test_date_freshness_is_measured_from_midnight(spark):
    assert verdict(spark, Freshness("trade_date"), [{"trade_date": day(8)}]) == (
        "WARN",
        "<= 48h",
        "60.0h",
    )


@pytest.mark.parametrize(
    ("closes", "status", "strays"),
    [([1, 9, None], "PASS", "0"), ([0, 5, 10], "FAIL", "2")],
)
def test_value_range(spark, closes, status, strays):
    records = [{"close": close} for close in closes]
    assert verdict(spark, ValueRange("close", 1, 9), records) == (
        status,
        "0 outside [1, 9]",
        strays,
    )


def test_check_results_are_appended_once_per_run_with_increasing_ids(spark, warehouse):
    warehouse.append(
        QUALITY_LOG,
        make_table_df(spark, QUALITY_LOG, [{"id": 40, "check_name": "old"}]),
        "earlier",
    )
    for load_id in ("first", "first", "second"):
        results_df = log.run_suite(warehouse, PRICE_SUITE, RUN_TIMESTAMP, load_id)
    assert rows(warehouse.read(QUALITY_LOG), "id") == [
        (row_id,) for row_id in range(40, 47)
    ]
    assert rows(
        results_df,
        "check_name",
        "table_name",
        "check_type",
        "status",
        "details",
        "checked_at",
    ) == [
        (
            "raw_prices_close_null_ratio",
            "raw_prices",
            "null_ratio",
            "PASS",
            "",
            RUN_TIMESTAMP,
        ),
        ("raw_prices_freshness", "raw_prices", "freshness", "FAIL", "", RUN_TIMESTAMP),
        ("raw_prices_row_count", "raw_prices", "row_count", "FAIL", "", RUN_TIMESTAMP),
    ]


def test_require_pass_raises_on_any_other_status(spark):
    statuses = {"a": "PASS", "c": "WARN", "b": "FAIL", "d": None}
    results_df = make_table_df(
        spark,
        QUALITY_LOG,
        [{"check_name": name, "status": status} for name, status in statuses.items()],
    )
    log.require_pass(results_df.filter("check_name = 'a'"))
    with pytest.raises(ValueError, match="Quality check failed: b, c, d"):
        log.require_pass(results_df)


def test_incidents_are_resolved_by_next_passing_check(spark):
    statuses = ["FAIL", "WARN", None, "PASS", "PASS", "pass"]
    entries = [
        {"check_name": "c", "status": status, "checked_at": at(n)}
        for n, status in enumerate(statuses, 1)
    ]
    incidents = log.find_incidents(
        make_table_df(
            spark, QUALITY_LOG, [*entries, {"check_name": "c", "status": "PASS"}]
        )
    )
    assert rows(incidents) == [
        (1, "c", at(1), at(3), at(4), 3, 1),
        (6, "c", at(6), at(6), None, 1, 0),
    ]


def test_bars_are_split_into_valid_and_quarantine_tables(spark, warehouse):
    prices = [
        price("A", 1, 100),
        price("A", 2, 130),
        price("A", 3, 170),
        price("B", 1, 0, high=-1, open=None, volume=-1),
    ]
    assert quarantine_invalid_bars(
        warehouse, build_price_fact(make_table_df(spark, RAW_PRICES, prices))
    ) == (2, 2)
    assert rows(warehouse.read(VALID_BARS), "close") == [(100,), (130,)]
    assert rows(warehouse.read(QUARANTINED_BARS), "close", "reasons") == [
        (
            0,
            [
                "missing_value",
                "price_not_positive",
                "negative_volume",
                "high_below_low",
                "outside_range",
            ],
        ),
        (170, ["jump"]),
    ]


def test_constraints_count_duplicates_and_nulls(spark):
    prices = make_table_df(
        spark, RAW_PRICES, [*[price("A", 1, 1, id=7)] * 3, price(None, 1, 1)]
    )
    assert rows(
        constraint_suite(RAW_PRICES).verdicts(prices, RUN_TIMESTAMP),
        "check_name",
        "status",
        "actual_value",
    ) == [
        ("raw_prices_id_not_null", "PASS", "0"),
        ("raw_prices_stock_code_not_null", "FAIL", "1"),
        ("raw_prices_trade_date_not_null", "PASS", "0"),
        ("raw_prices_unique_key", "FAIL", "2"),
    ]


def test_market_cap_outliers_include_undated_and_superseded_rows(spark):
    market_caps = [
        (1, "1,000"),
        (2, "1"),
        (2, "1,000"),
        (3, "1,100"),
        (3, "N/A"),
        (None, "10,000,000,000"),
    ]
    raw_df = make_table_df(
        spark,
        tables.RAW_LISTINGS,
        [listing("A", n, market_cap=cap) for n, cap in market_caps],
    )
    outliers = audits.find_market_cap_outliers(raw_df)
    assert rows(outliers, "id", "market_cap", "usual_market_cap") == [
        (2, 1, 1050),
        (6, 10**10, 1050),
    ]


def test_delivery_summary_classifies_missing_failed_partial_and_complete_targets(spark):
    def make_download(download_id, ticker, value):
        values = dict.fromkeys(tables.OHLCV_COLUMNS, value)
        return {
            "download_id": download_id,
            "row_no": 1,
            "ticker": ticker,
            "ts": "2024-01-01",
            **values,
        }

    targets = make_table_df(
        spark,
        tables.DEFAULT_STOCKS,
        [{"stock_code": code, "ticker": f"{code}.KS"} for code in "ABCD"],
    )
    downloads = [
        ("B.KS", None),
        ("C.KS", 1.0),
        ("C.KS", float("inf")),
        ("D.KS", 1.0),
        ("A.KQ", 1.0),
    ]
    quotes = make_table_df(
        spark,
        tables.QUOTES,
        [
            make_download(download_id, *args)
            for download_id, args in enumerate(downloads)
        ],
    )
    assert rows(audits.summarise_target_deliveries(targets, quotes).drop("ticker")) == [
        ("A", 0, 0, 0, "not_landed"),
        ("B", 1, 0, 0, "failed"),
        ("C", 2, 1, 1, "partial"),
        ("D", 1, 1, 1, "complete"),
    ]
