"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from closingbell.catalogue import discover_queries
from closingbell.marts.views import MartViews
from closingbell.quality.checks import null_ratio_suite
from closingbell.serving import reads
from closingbell.sources.tables import FACT_DAILY_PRICE, RAW_PRICES
from tests.support import (
    at,
    day,
    file_scans,
    make_table_df,
    get_executed_plan,
    price,
    settings,
    watching_plans,
)

QUERIES = discover_queries()


def test_partial_deduplication_runs_before_first_shuffle(spark, small):
    operators = re.findall(
        r"Exchange hashpartitioning|WindowGroupLimit.*Partial",
        get_executed_plan(MartViews(spark, small).fact()),
    )
    assert [operator.split()[0] for operator in operators] == [
        "Exchange",
        "Exchange",
        "WindowGroupLimit",
    ]


def test_summary_scan_prunes_price_columns(spark, small):
    scan = re.search(
        r"FileScan parquet \[([^]]*trade_date[^]]*)]",
        get_executed_plan(MartViews(spark, small).summary()),
    )[1]
    assert re.findall(r"(\w+)#", scan) == [
        "id",
        "stock_code",
        "trade_date",
        "volume",
        "ingested_at",
    ]


@pytest.mark.parametrize("name", ["get_stock", "stock_prices"])
def test_lookup_filter_is_pushed_down_to_every_scan(spark, small, name):
    scans = [
        line
        for line in get_executed_plan(QUERIES[name](spark, small)).splitlines()
        if "FileScan" in line
    ]
    assert scans and all("EqualTo(stock_code,004213)" in scan for scan in scans)


def test_date_range_prunes_fact_table_partitions(spark, warehouse):
    warehouse.replace_dates(
        FACT_DAILY_PRICE, make_table_df(spark, RAW_PRICES, [price("A", 1, 1)])
    )
    plan = get_executed_plan(
        reads.stock_prices(warehouse.read(FACT_DAILY_PRICE), "A", start_date=day(2))
    )
    assert "TakeOrderedAndProject" in plan and re.search(
        r"PartitionFilters: \[[^]]*>= 2024-01-02", plan
    )


def test_check_suite_scans_table_once(spark, small):
    results_df = null_ratio_suite(RAW_PRICES).verdicts(
        MartViews(spark, small).read(RAW_PRICES), at(1)
    )
    assert get_executed_plan(results_df).count("FileScan") == 1


@pytest.mark.parametrize("name", ["listing_cells", "listing_headers", "page_discovery"])
def test_html_is_cleaned_once_without_python_udfs(spark, small, name):
    plan = get_executed_plan(QUERIES[name](spark, small))
    assert len(re.findall(r"regexp_replace\(html#", plan)) == 1 and "Python" not in plan


def test_wide_downloads_are_flattened_without_a_shuffle(spark, small):
    assert "Exchange" not in get_executed_plan(QUERIES["flatten_quotes"](spark, small))


def test_recent_summary_filters_dates_before_joins_and_hash_shuffles(spark, small):
    plans = []
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    ), watching_plans(spark, plans.append):
        QUERIES["recent_market_summary"](spark, small).collect()
    price_plans = [plan for plan in plans if RAW_PRICES.name in plan]
    (unbounded_plan,) = [
        plan
        for plan in price_plans
        if "GreaterThanOrEqual(trade_date,2025-03-" not in plan
    ]
    assert (
        len(price_plans) > 1 and "ReadSchema: struct<trade_date:date>" in unbounded_plan
    )
    assert not re.search("Join|hashpartitioning", unbounded_plan)


def test_page_range_is_repartitioned_before_explode(spark, small):
    operators = re.findall(
        r"Generate|Exchange hashpartitioning.*_start",
        get_executed_plan(QUERIES["page_requests"](spark, small)),
    )
    assert [operator.split()[0] for operator in operators] == [
        "Generate",
        "Exchange",
        "Generate",
    ]


def test_missing_pages_scans_pages_once(spark, small):
    with file_scans(spark) as scans:
        QUERIES["missing_pages"](spark, small).collect()
    assert len(scans) == 1
