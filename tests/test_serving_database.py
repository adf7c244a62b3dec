"""Tests for the serving tables, using the in-process Derby database bundled with Spark."""

import datetime as dt

import pytest
from closingbell.sources import database as databases
from closingbell.sources.database import Database
from closingbell.sources.tables import (
    DIM_STOCK,
    FACT_DAILY_PRICE,
    QUALITY_LOG,
    RAW_PRICES,
)
from tests.support import day, make_table_df, price, rows


@pytest.fixture
def database(spark) -> Database:
    return Database.of_session(spark)


def verdicts(spark, *records):
    return make_table_df(
        spark,
        QUALITY_LOG,
        [{"check_name": "rows", "table_name": "prices"} | record for record in records],
    )


def list_table_names(database) -> set[str]:
    tables_df = database.spark.read.jdbc(
        database.url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    return {name.lower() for (name,) in tables_df.collect()}


def test_long_keys_round_trip_or_are_rejected_before_writing(spark, database):
    with pytest.raises(ValueError, match="a value has 5002"):
        database.publish(
            DIM_STOCK, make_table_df(spark, DIM_STOCK, [{"stock_code": "😀" * 2501}])
        )
    assert list_table_names(database) == set()
    codes = ["7" * 255, "7" * 255 + " " * 46, "7" * 256, "가" * 5000]
    database.publish(
        DIM_STOCK,
        make_table_df(spark, DIM_STOCK, [{"stock_code": code} for code in codes]),
    )
    assert rows(database.read(DIM_STOCK), "stock_code") == [(code,) for code in codes]


def test_key_width_is_inferred_from_data_when_database_limit_is_unknown(
    spark, database, monkeypatch
):
    monkeypatch.setattr(databases, "_INDEXED_WIDTHS", {})
    database.publish(
        DIM_STOCK, make_table_df(spark, DIM_STOCK, [{"stock_code": "7" * 300}])
    )
    assert database.columns(DIM_STOCK.name)["stock_code"].width == 600


def test_refresh_by_date_uses_trade_date_index(spark, database, monkeypatch):
    history = [price(str(code), n, 1) for code in range(50) for n in range(1, 41)]
    database.publish(FACT_DAILY_PRICE, make_table_df(spark, RAW_PRICES, history))
    statements = []
    original_execute = Database.execute
    monkeypatch.setattr(
        Database,
        "execute",
        lambda db, *args: statements.extend(args) or original_execute(db, *args),
    )
    database.publish(
        FACT_DAILY_PRICE,
        make_table_df(spark, RAW_PRICES, [price("1", 40, 2)]),
        by_date=True,
    )

    (delete_sql,) = [
        statement for statement in statements if statement.startswith("DELETE")
    ]
    with database.connected() as connection:
        connection.createStatement().execute(
            "CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)"
        )
        assert connection.createStatement().executeUpdate(delete_sql) == 1
        plan = connection.createStatement().executeQuery(
            "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
        )
        assert (
            plan.next()
            and "using index FACT_DAILY_PRICE_BY_TRADE_DATE" in plan.getString(1)
        )
