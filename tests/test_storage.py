import datetime as dt
import json
import unicodedata
import uuid
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error

from closingbell import runtime
from closingbell.plans.maintenance import restore_dump
from closingbell.sources import files
from closingbell.sources.database import Database
from closingbell.sources.folder import Folder
from closingbell.sources.tables import (
    DIM_STOCK,
    FACT_DAILY_PRICE,
    LOAD_CHECKS,
    MARKET_SUMMARY,
    RAW_LISTINGS,
    RAW_PRICES,
    RECENT_BARS,
)
from tests.support import list_data_files, day, make_table_df, price, rows

# Synthetic strings that exercise edge cases in file formats and databases.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "null",
        "\\N",
        "007",
        " padded\t",
        "#hash",
        "a,b",
        '"',
        '""',
        'say "so"',
        "back\\",
        '\\"',
    ),
    *("two\nlines", "cr\ronly", "both\r\nends\r\n", "\n", "\r"),
    *(unicodedata.normalize("NFD", "가온전자"), "😀", "x" * 50_000),
]


def inject_failure(df):
    return df.repartition(2).withColumn(
        "stock_code", raise_error("disk on fire").cast("string")
    )


@pytest.mark.parametrize("table", [RAW_PRICES, DIM_STOCK, FACT_DAILY_PRICE])
def test_missing_table_reads_as_empty_and_can_be_created(spark, warehouse, table):
    expected_dtypes = list(table.columns.items())
    assert not warehouse.has(table) and warehouse.read(table).dtypes == expected_dtypes
    warehouse.create_missing(None, table)
    assert (
        warehouse.has(table)
        and warehouse.read(table).dtypes == expected_dtypes
        and warehouse.read(table).isEmpty()
    )


def test_existing_tables_are_not_seeded_again(spark, warehouse, small):
    warehouse.append(
        RAW_PRICES, make_table_df(spark, RAW_PRICES, [price("A", 1, 1)]), "own"
    )
    warehouse.create_missing(Folder(spark, small), RAW_PRICES)
    assert warehouse.read(RAW_PRICES).count() == 1


def test_conform_drops_unknown_columns_and_adds_missing_columns(spark):
    conformed_df = DIM_STOCK.conform(
        spark.sql("SELECT 1.005 AS per, '01' AS stock_code, 'x' AS unknown")
    )
    assert conformed_df.dtypes == list(DIM_STOCK.columns.items())
    assert rows(conformed_df, "stock_code", "per", "sector") == [
        ("01", Decimal("1.01"), None)
    ]


def test_append_is_idempotent_and_assigns_ids_above_existing_max(spark, warehouse):
    bars = make_table_df(
        spark, RAW_PRICES, [price("B", 1, 1, id=70), price("A", 1, 1, id=90)]
    )
    warehouse.append(RAW_PRICES, bars, "007")
    assert [
        warehouse.append(RAW_PRICES, bars, "next", number_by=["stock_code"])
        for _ in range(2)
    ] == [2, 2]
    assert (
        warehouse.append(RAW_PRICES, bars.limit(0), "nothing", number_by=["stock_code"])
        == 0
    )
    stored_df = warehouse.read_loads(RAW_PRICES, warehouse.loads(RAW_PRICES))
    assert rows(stored_df, "id", "stock_code", "load_id") == [
        (70, "B", "007"),
        (90, "A", "007"),
        (91, "A", "next"),
        (92, "B", "next"),
    ]


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    bars = make_table_df(spark, RAW_PRICES, [price("A", 1, 1)])
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "_mark", lambda *_: None)
        warehouse.append(RAW_PRICES, bars, "load")
    assert warehouse.read(RAW_PRICES).isEmpty()
    assert (
        warehouse.append(RAW_PRICES, bars, "load")
        == warehouse.read(RAW_PRICES).count()
        == 1
    )


@pytest.mark.parametrize("load_id", ["", "..", "a/b", "*", "a=b"])
def test_rejects_path_unsafe_load_id(spark, warehouse, load_id):
    with pytest.raises(ValueError, match="load id"):
        warehouse.append(RAW_PRICES, RAW_PRICES.empty(spark), load_id)


def test_empty_or_failed_replace_preserves_snapshot_but_empty_reload_clears_it(
    spark, warehouse
):
    old_df, new_df = (
        make_table_df(spark, DIM_STOCK, [{"stock_code": code}])
        for code in ("old", "new")
    )
    assert [
        warehouse.replace(DIM_STOCK, stocks)
        for stocks in (old_df, new_df, old_df.limit(0))
    ] == [1, 1, 0]
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(DIM_STOCK, inject_failure(old_df))
    assert rows(warehouse.read(DIM_STOCK), "stock_code") == [("new",)]
    warehouse.reload(DIM_STOCK, old_df.limit(0))
    assert warehouse.read(DIM_STOCK).isEmpty()


@pytest.mark.parametrize(
    ("table", "name"),
    [(FACT_DAILY_PRICE, "stock_code"), (MARKET_SUMMARY, "market_type")],
)
def test_replace_dates_overwrites_only_dates_in_batch(spark, warehouse, table, name):
    def make_batch(*entries):
        return make_table_df(
            spark,
            table,
            [{"trade_date": day(day_no), name: value} for day_no, value in entries],
        )

    warehouse.replace_dates(table, make_batch((1, "001"), (2, "001"), (2, "002")))
    for batch in (
        make_batch((2, "003"), (3, "003")),
        make_batch((2, "003"), (3, "003")),
        make_batch(),
    ):
        warehouse.replace_dates(table, batch)
        assert rows(warehouse.read(table), "trade_date", name) == [
            (day(1), "001"),
            (day(2), "003"),
            (day(3), "003"),
        ]
    warehouse.reload(table, make_batch((4, "004")))
    assert rows(warehouse.read(table), name) == [("004",)]


def test_replace_dates_does_not_rewrite_other_fact_partitions(spark, warehouse):
    warehouse.replace_dates(
        FACT_DAILY_PRICE,
        make_table_df(spark, RAW_PRICES, [price("A", 1, 1), price("A", 2, 1)]),
    )
    files_before = list_data_files(warehouse, FACT_DAILY_PRICE)
    warehouse.replace_dates(
        FACT_DAILY_PRICE, make_table_df(spark, RAW_PRICES, [price("A", 2, 5)])
    )
    assert {
        file.parent.name
        for file in files_before & list_data_files(warehouse, FACT_DAILY_PRICE)
    } == {"trade_date=2024-01-01"}


def test_upsert_matches_null_keys(spark, warehouse):
    for entries in ([(None, 1), (day(1), 1)], [(None, 2), (day(2), 2)]):
        warehouse.upsert(
            LOAD_CHECKS,
            make_table_df(
                spark,
                LOAD_CHECKS,
                [{"load_date": d, "loaded_rows": n} for d, n in entries],
            ),
        )
    assert rows(warehouse.read(LOAD_CHECKS), "load_date", "loaded_rows") == [
        (None, 2),
        (day(1), 1),
        (day(2), 2),
    ]


def test_csv_dump_round_trips_edge_case_values(spark, warehouse, tmp_path):
    timestamps = [None, dt.datetime(2025, 3, 9, 2, 30, 0, 1), dt.datetime(2025, 1, 1)]
    records = [
        {"stock_name": text, "market_type": text, "ingested_at": timestamps[n % 3]}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    listings = make_table_df(spark, RAW_LISTINGS, records)
    files.dump_csv(listings, RAW_LISTINGS, str(tmp_path / "dump"))
    assert restore_dump(warehouse, RAW_LISTINGS, str(tmp_path / "dump"), "load") == (
        len(EDGE_CASE_STRINGS),
        0,
    )
    assert rows(warehouse.read(RAW_LISTINGS)) == rows(listings)


def test_read_csv_separates_malformed_records(spark, tmp_path):
    # Synthetic records: one valid, one with a non-numeric price, one with too few fields and one with no stock code.
    malformed_lines = [
        "2,01,2024-01-01,many,1,1,1,1,,",
        "3,01",
        "4,,2024-01-01,1,1,1,1,1,,",
    ]
    lines = [
        ",".join(RAW_PRICES.columns),
        '1,01,2024-01-01,,1,1,1,1,"",2024-01-01 17:00:00.5',
        *malformed_lines,
    ]
    (tmp_path / "prices.csv").write_text("\n".join(lines) + "\n")
    valid_df, malformed_df = files.read_csv(
        spark, RAW_PRICES, str(tmp_path / "prices.csv")
    )
    assert rows(valid_df, "stock_code", "open", "source", "ingested_at") == [
        ("01", None, "", dt.datetime(2024, 1, 1, 17, 0, 0, 500_000))
    ]
    assert [
        record.strip() for (record,) in rows(malformed_df, "record")
    ] == malformed_lines


def test_json_export_includes_all_fields_and_overwrites_previous_export(
    spark, tmp_path
):
    bar = {
        "stock_code": "005930",
        "trade_date": day(1),
        "close": 2**63 - 1,
        "change_rate": Decimal("-0.0001"),
    }
    (tmp_path / "unrelated.txt").touch()
    for _ in range(2):
        files.export_json(
            make_table_df(spark, FACT_DAILY_PRICE, [bar]),
            FACT_DAILY_PRICE,
            str(tmp_path),
        )
    assert (tmp_path / "unrelated.txt").exists()
    lines = [
        line
        for file in tmp_path.glob("fact_daily_price/*.json")
        for line in file.read_text().splitlines()
    ]
    expected = (
        dict.fromkeys(FACT_DAILY_PRICE.columns)
        | bar
        | {"trade_date": "2024-01-01", "change_rate": -0.0001}
    )
    assert [json.loads(line) for line in lines] == [expected]


def test_json_export_rejects_missing_required_fields(spark, tmp_path):
    with pytest.raises(Exception, match="lacks its trade_date"):
        files.export_json(
            make_table_df(spark, FACT_DAILY_PRICE, [{"stock_code": "1"}]),
            FACT_DAILY_PRICE,
            str(tmp_path),
        )


def test_publish_round_trips_edge_case_values_and_replaces_existing_rows(spark):
    database = Database(spark, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true")
    codes = [
        "",
        "2500",
        "2500 ",
        "7500",
        "가",
        *(f"{i * 55_555:06d}" for i in range(len(EDGE_CASE_STRINGS))),
    ]
    records = [
        {"stock_code": code, "stock_name": text, "per": Decimal("-1.10")}
        for code, text in zip(codes, EDGE_CASE_STRINGS, strict=False)
    ]
    database.publish(
        DIM_STOCK, make_table_df(spark, DIM_STOCK, [{"stock_code": "gone"}])
    )
    stocks = make_table_df(
        spark,
        DIM_STOCK,
        [
            record | {"updated_at": dt.datetime(2025, 3, 9, 2, 30, 0, 1)}
            for record in records
        ],
    )
    database.publish(DIM_STOCK, stocks)
    assert database.read(DIM_STOCK).dtypes == stocks.dtypes
    assert rows(database.read(DIM_STOCK)) == rows(stocks)


def test_refresh_preserves_database_table_schema(spark):
    database = Database(spark, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true")
    RAW_PRICES.empty(spark).withColumn("own_note", lit(None).cast("int")).write.jdbc(
        database.url, RAW_PRICES.name
    )
    assert database.read(RAW_PRICES).isEmpty()
    prices = make_table_df(
        spark,
        RAW_PRICES,
        [price("A", 1, 1, id=row_id) for row_id in (-5, 0, 1, 2, 2**62)],
    )
    database.publish(RAW_PRICES, prices)
    assert "own_note" in spark.read.jdbc(database.url, RAW_PRICES.name).columns
    assert rows(database.read(RAW_PRICES)) == rows(prices)


def test_publish_enforces_key_constraints_and_refreshes_by_date(spark):
    database = Database.of_session(spark)

    def publish(*bars):
        database.publish(
            FACT_DAILY_PRICE, make_table_df(spark, RAW_PRICES, bars), by_date=True
        )

    publish(price("A", 1, 1), price("A", 2, 1), price("B", 2, 1))
    publish(price("A", 2, 2), price("A ", 2, 3), price("a", 3, 4))
    publish()
    with pytest.raises(Exception, match="duplicate key"):
        publish(price("A", 1, 8), price("A", 1, 9))
    with pytest.raises(Exception, match="cannot accept a NULL"):
        publish(price("A", 1, 9, trade_date=None))
    assert rows(
        database.read(FACT_DAILY_PRICE), "trade_date", "stock_code", "close"
    ) == [
        (day(1), "A", 1),
        (day(2), "A", 2),
        (day(2), "A ", 3),
        (day(3), "a", 4),
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_path, second_path = (runtime.scratch_path(spark, "work") for _ in range(2))
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


def test_parallel_steps_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_upsert_preserves_other_keys_in_affected_buckets(spark, warehouse):
    def make_bars(codes, close):
        return make_table_df(
            spark, RAW_PRICES, [price(code, 1, close) for code in codes]
        )

    codes = [None, *map(str, range(200))]
    warehouse.upsert(RECENT_BARS, make_bars([], 0))
    warehouse.upsert(RECENT_BARS, make_bars(codes, 1))
    warehouse.upsert(RECENT_BARS, make_bars([None, "7", "new"], 2))
    stored_rows = rows(warehouse.read(RECENT_BARS), "stock_code", "close")
    assert len(stored_rows) == 202 and dict(stored_rows) == dict.fromkeys(codes, 1) | {
        None: 2,
        "7": 2,
        "new": 2,
    }
    bucket_rows = rows(
        warehouse.read_buckets(RECENT_BARS, make_bars(["7"], 0)), "stock_code"
    )
    assert ("7",) in bucket_rows and len(bucket_rows) < 20
    with pytest.raises(ValueError, match="stock_code"):
        warehouse.upsert(RECENT_BARS, make_bars(["7"], 3), on=["trade_date"])
