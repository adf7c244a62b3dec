import random
from decimal import Decimal
from functools import partial

import pytest

from closingbell.marts import prices
from closingbell.marts.prices import build_price_fact, with_change_rate
from closingbell.plans import maintenance, merges
from closingbell.plans.daily import MART_TABLES
from closingbell.plans.listings import refresh_newest_listings
from closingbell.plans.prices import rebuild_fact, refresh_fact
from closingbell.plans.run import Run
from closingbell.sources import tables
from closingbell.sources.tables import (
    BAR_KEY,
    CURRENT_BARS,
    FACT_DAILY_PRICE,
    RAW_LISTINGS,
    RAW_PRICES,
)
from tests.support import (
    Stopped,
    at,
    list_data_files,
    day,
    file_scans,
    make_table_df,
    listing,
    price,
    rows,
    stop_at,
)


@pytest.mark.parametrize("spacing", [1, 6], ids=["dense dates", "sparse dates"])
def test_incremental_refresh_matches_full_rebuild(spark, warehouse, spacing):
    rng = random.Random(11)
    ids = iter(random.Random(12).sample(range(1000), 1000))

    def make_random_price(start_day):
        trade_day = (start_day + rng.randrange(3)) * spacing
        close = rng.choice([None, 0, 90, 100, 110, 120])
        return price(
            rng.choice("ABCDEFG"),
            trade_day,
            close,
            rng.choice([None, 1, 2, 3]),
            id=next(ids),
        )

    for load_index, (start_day, batch_size) in enumerate(
        [(9, 12), (1, 12), (5, 12), (4, 3), (8, 12), (2, 0), (5, 12), (12, 12)]
    ):
        warehouse.append(
            RAW_PRICES,
            make_table_df(
                spark,
                RAW_PRICES,
                [make_random_price(start_day) for _ in range(batch_size)],
            ),
            f"load-{load_index}",
        )
        if load_index != 3:
            refresh_fact(warehouse)
            assert rows(warehouse.read(FACT_DAILY_PRICE)) == rows(
                build_price_fact(warehouse.read(RAW_PRICES))
            )


def test_late_bar_rewrites_only_its_partition_and_next_bar_partition(spark, warehouse):
    history = [
        price("A", 1, 100),
        price("A", 90, 120),
        price("A", 91, 120),
        *(price("B", n, 7) for n in (2, 50, 90)),
    ]
    warehouse.append(RAW_PRICES, make_table_df(spark, RAW_PRICES, history), "history")
    refresh_fact(warehouse)
    files_before = list_data_files(warehouse, FACT_DAILY_PRICE)
    warehouse.append(
        RAW_PRICES,
        make_table_df(
            spark, RAW_PRICES, [price("A", 2, 96, id=7), price("B", 50, 9, id=0)]
        ),
        "late",
    )
    refresh_fact(warehouse)
    rewritten_partitions = {
        file.parent.name
        for file in list_data_files(warehouse, FACT_DAILY_PRICE) - files_before
    }
    assert rewritten_partitions == {f"trade_date={day(2)}", f"trade_date={day(90)}"}
    assert (day(90), "A", Decimal("0.25")) in rows(
        warehouse.read(FACT_DAILY_PRICE), "trade_date", "stock_code", "change_rate"
    )
    assert warehouse.read(FACT_DAILY_PRICE).count() == 7


def test_refresh_shuffles_only_dates_near_batch_bars(spark, warehouse, monkeypatch):
    history = [price(code, n, 100 + n) for code in "ABC" for n in range(1, 61)]
    warehouse.append(RAW_PRICES, make_table_df(spark, RAW_PRICES, history), "history")
    refresh_fact(warehouse)
    batch = [price("A", 10, 5, id=900), price("A", 61, 6, id=901)]
    warehouse.append(RAW_PRICES, make_table_df(spark, RAW_PRICES, batch), "late")

    window_inputs = []
    monkeypatch.setattr(
        prices,
        "with_change_rate",
        lambda bars_df: window_inputs.append(bars_df) or with_change_rate(bars_df),
    )
    with file_scans(spark) as scans:
        refresh_fact(warehouse)
    assert rows(window_inputs[0], *BAR_KEY) == [
        ("A", day(n)) for n in (*range(3, 18), 60, 61)
    ]
    assert scans and not any("load_id=history" in scan for scan in scans)
    assert rows(warehouse.read(FACT_DAILY_PRICE)) == rows(
        build_price_fact(warehouse.read(RAW_PRICES))
    )


def test_fact_without_version_metadata_is_rebuilt(spark, warehouse):
    warehouse.append(
        RAW_PRICES, make_table_df(spark, RAW_PRICES, [price("A", 1, 100)]), "history"
    )
    refresh_fact(warehouse)
    warehouse.replace_dates(
        FACT_DAILY_PRICE, build_price_fact(warehouse.read(RAW_PRICES))
    )
    warehouse.append(
        RAW_PRICES, make_table_df(spark, RAW_PRICES, [price("A", 1, 90, id=2)]), "late"
    )
    refresh_fact(warehouse)
    assert rows(warehouse.read(FACT_DAILY_PRICE), "close") == [(90,)]


def test_refresh_restores_partition_lost_in_interrupted_overwrite(spark, warehouse):
    warehouse.append(
        RAW_PRICES,
        make_table_df(spark, RAW_PRICES, [price("A", 1, 100), price("B", 1, 7)]),
        "history",
    )
    refresh_fact(warehouse)
    warehouse.append(
        RAW_PRICES, make_table_df(spark, RAW_PRICES, [price("A", 1, 90, id=3)]), "late"
    )
    with pytest.raises(Stopped), stop_at(FACT_DAILY_PRICE):
        refresh_fact(warehouse)
    for file in list_data_files(warehouse, FACT_DAILY_PRICE):
        file.unlink()
    refresh_fact(warehouse)
    assert rows(warehouse.read(FACT_DAILY_PRICE), "close") == [(7,), (90,)]


def test_latest_listings_apply_new_loads_and_rebuild_if_only_markers_remain(
    spark, warehouse
):
    warehouse.append(
        RAW_LISTINGS,
        make_table_df(spark, RAW_LISTINGS, [listing("A", 5), listing("B", 5)]),
        "history",
    )
    warehouse.mark_applied(tables.LATEST_LISTINGS, ["history"])
    assert [refresh_newest_listings(warehouse) for _ in range(2)] == [True, False]
    warehouse.append(
        RAW_LISTINGS,
        make_table_df(
            spark, RAW_LISTINGS, [listing("A", 4, id=3), listing("B", 6, id=4)]
        ),
        "late",
    )
    assert refresh_newest_listings(warehouse)
    assert rows(warehouse.read(tables.LATEST_LISTINGS), "stock_code", "id") == [
        ("A", 1),
        ("B", 4),
    ]


def test_merge_bars_ignores_stale_updates(spark, warehouse):
    existing = [
        price("A", 1, 10, 5),
        price("B", 1, 10, 5),
        price("A", 2, 10, None),
        price("A", 3, 10, 5),
    ]
    batch = [
        price("A", 1, None, 6, id=11),
        price("A", 1, 30, 4, id=12),
        price("A", 2, 20, 9, id=13),
        price("C", 1, 20, id=14),
    ]
    warehouse.replace_dates(CURRENT_BARS, make_table_df(spark, RAW_PRICES, existing))
    files_before = list_data_files(warehouse, CURRENT_BARS)
    merges.merge_bars(warehouse, make_table_df(spark, RAW_PRICES, batch), "first")
    assert rows(
        merges.read_bars_with_merge_actions(warehouse, "first"), "id", "close", "action"
    ) == [
        (2, 10, "untouched"),
        (3, 10, "stale"),
        (4, 10, "untouched"),
        (11, None, "updated"),
        (14, 20, "inserted"),
    ]
    files_after = list_data_files(warehouse, CURRENT_BARS)
    assert {file.parent.name for file in files_after - files_before} == {
        f"trade_date={day(1)}"
    }
    merges.merge_bars(warehouse, make_table_df(spark, RAW_PRICES, batch), "again")
    assert list_data_files(warehouse, CURRENT_BARS) == files_after


def test_dimension_merge_reports_actions_without_deleting_rows(spark, warehouse):
    old_listings = [listing("A", per="1"), listing("B", per="1"), listing("C")]
    new_listings = [
        listing("A", 2, per="1.00"),
        listing("B", 2, per=None),
        listing("D", 2),
    ]
    for load_id, batch in (("old", old_listings), ("new", new_listings)):
        merges.merge_listings(
            warehouse,
            make_table_df(spark, RAW_LISTINGS, batch),
            tables.RAW_SECTORS.empty(spark),
            Run(at(3), load_id),
        )
    assert rows(
        merges.read_dimension_with_merge_actions(warehouse, "new"),
        "stock_code",
        "per",
        "action",
    ) == [
        ("A", Decimal(1), "same"),
        ("B", None, "changed"),
        ("C", None, "absent"),
        ("D", None, "new"),
    ]


def test_retention_rewrites_only_loads_with_expired_rows(spark, warehouse):
    loads = {"old": [1, 2], "mixed": [2, 3, None], "new": [4]}
    for load_id, ingest_days in loads.items():
        warehouse.append(
            RAW_LISTINGS,
            make_table_df(
                spark,
                RAW_LISTINGS.with_origin,
                [listing("A", n, page_id=9) for n in ingest_days],
            ),
            load_id,
        )
    files_before = set(warehouse.read(RAW_LISTINGS).inputFiles())
    assert [
        maintenance.expire(warehouse, RAW_LISTINGS, at(3, 16)) for _ in range(2)
    ] == [3, 0]
    assert rows(warehouse.read(RAW_LISTINGS.with_origin), "ingested_at", "page_id") == [
        (None, 9),
        (at(3, 16), 9),
        (at(4, 16), 9),
    ]
    assert {
        file.split("/")[-2]
        for file in files_before & set(warehouse.read(RAW_LISTINGS).inputFiles())
    } == {"load_id=new"}
    assert [
        folder.rpartition("=")[2] for folder in warehouse.superseded(RAW_LISTINGS)
    ] == ["mixed", "old"]
    assert warehouse.loads(RAW_LISTINGS) == set(loads)


def test_compaction_preserves_revisions_and_fact(spark, warehouse):
    closes = [10, 10, None, None, 10, 10]
    for load_number, close in enumerate(closes, 1):
        record = price(
            "A",
            1,
            close,
            load_number if load_number < 6 else None,
            id=7 - load_number,
            source=str(load_number),
        )
        warehouse.append(
            RAW_PRICES,
            make_table_df(spark, RAW_PRICES, [record]),
            f"load-{load_number}",
        )
    fact_before = rows(build_price_fact(warehouse.read(RAW_PRICES)))
    assert [maintenance.compact_prices(warehouse) for _ in range(2)] == [(6, 3), (3, 3)]
    assert rows(warehouse.read(RAW_PRICES), "source", "close") == [
        ("1", 10),
        ("3", None),
        ("5", 10),
    ]
    assert rows(build_price_fact(warehouse.read(RAW_PRICES))) == fact_before


def test_expiring_prices_preserves_fact_and_returns(spark, warehouse):
    records = [
        price("A", 1, 99),
        price("A", 1, 100),
        price("B", 1, 7),
        price("C", 1, 4),
        price("C", 1, 5, 20),
    ]
    warehouse.append(
        RAW_PRICES,
        make_table_df(spark, RAW_PRICES, [*records, price("A", 20, 110, 20)]),
        "history",
    )
    rebuild_fact(warehouse)
    fact_before = rows(warehouse.read(FACT_DAILY_PRICE))
    assert [maintenance.expire(warehouse, RAW_PRICES, at(10)) for _ in range(2)] == [
        2,
        0,
    ]
    rebuild_fact(warehouse)
    assert rows(warehouse.read(FACT_DAILY_PRICE)) == fact_before and fact_before[1][
        -1
    ] == Decimal("0.1")


@pytest.mark.parametrize(
    "job",
    [
        maintenance.compact_prices,
        partial(maintenance.expire, table=RAW_PRICES, cutoff=at(9)),
    ],
)
def test_crash_at_any_rewrite_step_loses_no_bars(spark, warehouse, monkeypatch, job):
    for load_index, codes in enumerate(["AB", "AB", "ABC"]):
        records = [
            price(code, 1, 10, load_index + 1, id=10 * load_index + n)
            for n, code in enumerate(codes)
        ]
        warehouse.append(
            RAW_PRICES, make_table_df(spark, RAW_PRICES, records), f"load-{load_index}"
        )
    fact_before = rows(build_price_fact(warehouse.read(RAW_PRICES)))
    files_before = list_data_files(warehouse, RAW_PRICES)
    original_mark = warehouse._mark

    def fail_on_marker(failing_load_id, table, load_id, *args):
        if load_id == failing_load_id:
            raise Stopped
        original_mark(table, load_id, *args)

    for failing_load_id in (None, "load-0", "load-1"):
        with monkeypatch.context() as patch, pytest.raises(Stopped), stop_at(
            RAW_PRICES, lambda load_id=failing_load_id: load_id is None
        ):
            patch.setattr(warehouse, "_mark", partial(fail_on_marker, failing_load_id))
            job(warehouse)
        assert rows(build_price_fact(warehouse.read(RAW_PRICES))) == fact_before
    job(warehouse)
    assert (
        warehouse.read(RAW_PRICES).count() == 3
        and rows(build_price_fact(warehouse.read(RAW_PRICES))) == fact_before
    )
    assert (
        files_before <= list_data_files(warehouse, RAW_PRICES)
        and warehouse.last_id(RAW_PRICES) == 22
    )


def test_reload_fully_overwrites_marts(spark, warehouse):
    stocks_df = make_table_df(
        spark,
        tables.SUPPLIED_STOCKS,
        [{"stock_code": "A", "stock_name": "A", "market_type": "KOSPI"}, {}],
    )
    assert (
        maintenance.reload_marts(
            warehouse,
            stocks_df,
            make_table_df(spark, RAW_PRICES, [price("A", 1, 1)]),
            at(1),
        )
        == 1
    )
    assert [warehouse.read(mart).count() for mart in MART_TABLES] == [1, 1, 1]
    assert (
        maintenance.reload_marts(
            warehouse, stocks_df.limit(0), RAW_PRICES.empty(spark), at(2)
        )
        == 0
    )
    assert [warehouse.read(mart).count() for mart in MART_TABLES] == [0, 0, 0]
