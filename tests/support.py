"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closingbell.operators.skew import HOT_KEY_ROWS_CONF
from closingbell.runtime import create_local_dataframe
from closingbell.sources import warehouse
from closingbell.sources.tables import Table

# Treat keys with more than five rows as hot, and disable coalescing so tiny shuffles still span several tasks.
SMALL_PARTITION_CONF = {
    HOT_KEY_ROWS_CONF: "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=number - 1)


def at(number: int, hour: int = 17) -> dt.datetime:
    return dt.datetime.combine(day(number), dt.time(hour))


def price(
    code: str,
    trade_day: int,
    close: int | None,
    ingest_day: int | None = 1,
    **overrides,
) -> dict:
    """Build a raw price record with identical open, high, low and close prices."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    times = {
        "trade_date": day(trade_day),
        "ingested_at": None if ingest_day is None else at(ingest_day),
    }
    return {"stock_code": code, **times, **prices, "volume": 1, **overrides}


def listing(code: str | None, ingest_day: int | None = 1, **overrides) -> dict:
    """Build a raw listing record for a KOSPI stock."""
    ingested_at = None if ingest_day is None else at(ingest_day, 16)
    return {
        "stock_code": code,
        "stock_name": f"Stock {code}",
        "market_type": "KOSPI",
        "ingested_at": ingested_at,
        **overrides,
    }


def make_table_df(
    spark: SparkSession, table: Table, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the table's schema. Missing columns are null, but bigint keys auto-increment from 1."""
    return create_local_dataframe(
        spark,
        [tuple(record.values()) for record in _fill_missing_columns(table, records)],
        table.ddl,
    )


def write_table(path: Path, table: Table, records: Iterable[Mapping]) -> None:
    """Write records to a single Parquet file, using the same schema and defaults as `make_table_df`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            _fill_missing_columns(table, records),
            to_arrow_schema(StructType.fromDDL(table.ddl)),
        ),
        path,
    )


def read_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, ignoring row order and small floating-point differences."""
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that `df` matches the SQL result, which may omit only the run timestamp, and return the row count."""
    expected = connection.sql(sql)
    actual = df.collect()
    num_columns = len(expected.columns)
    assert df.columns[:num_columns] == expected.columns
    assert df.columns[num_columns:] in ([], ["updated_at"], ["checked_at"])
    run_timestamps = {row[num_columns:] for row in actual}
    assert len(run_timestamps) <= 1 and (None,) not in run_timestamps
    assert_same_rows((row[:num_columns] for row in actual), expected.fetchall())
    return len(actual)


def list_data_files(store: warehouse.Warehouse, table: Table) -> set[Path]:
    return set(Path(store.path(table)).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_plans(
    spark: SparkSession, inspect: Callable[[str], object]
) -> Iterator[None]:
    """Call `inspect` with each DataFrame's physical plan just before it is checkpointed, collected or written."""
    dataframe_class = type(spark.range(0))

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            inspect(get_executed_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    actions = {
        name: wrap_action(getattr(dataframe_class, name))
        for name in ("checkpoint", "collect", "toArrow")
    }
    with mock.patch.multiple(
        dataframe_class,
        write=property(wrap_action(dataframe_class.write.fget)),
        **actions,
    ):
        yield


@contextmanager
def file_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the FileScan nodes of plans executed in this context, with untruncated paths and filters."""
    scans = []
    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}),
        watching_plans(
            spark,
            lambda plan: scans.extend(
                line for line in plan.splitlines() if "FileScan" in line
            ),
        ),
    ):
        yield scans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_at(table: Table, when: Callable[[], bool] = lambda: True) -> Iterator[None]:
    """Raise `Stopped` before any write to the given warehouse table if `when()` is true."""
    original_write = warehouse._write

    def failing_write(df: DataFrame, path: str, *args, **kwargs) -> int:
        if table.name in path.split("/") and when():
            raise Stopped(table.name)
        return original_write(df, path, *args, **kwargs)

    with mock.patch.object(warehouse, "_write", failing_write):
        yield


def _fill_missing_columns(table: Table, records: Iterable[Mapping]) -> list[dict]:
    auto_increment_keys = [
        name for name in table.key if table.columns[name] == "bigint"
    ]
    filled_records = []
    for row_number, record in enumerate(records, 1):
        assert set(record) <= set(
            table.columns
        ), f"{table.name} lacks {set(record) - set(table.columns)}"
        filled_records.append(
            dict.fromkeys(table.columns)
            | dict.fromkeys(auto_increment_keys, row_number)
            | dict(record)
        )
    return filled_records


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    def normalize(value):
        if isinstance(value, list | tuple):
            return _sort_key(value)
        return float(f"{value:.6g}") if isinstance(value, float) else value

    return tuple((0,) if value is None else (1, normalize(value)) for value in row)
