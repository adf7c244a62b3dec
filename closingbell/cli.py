"""The command line: `python -m closingbell --help`, or `spark-submit closingbell/__main__.py ...` on a cluster."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from closingbell.catalogue import discover_queries
from closingbell.marts.prices import collect_trade_dates
from closingbell.marts.stocks import current_stocks
from closingbell.plans import daily, maintenance
from closingbell.plans.run import Run
from closingbell.plans.withdrawals import withdraw_prices, withdrawal_report
from closingbell.quality.log import QualityError
from closingbell.serving import reads
from closingbell.serving.publishing import (
    deliver_verdicts,
    prepare_database,
    publish_marts,
    republish_dates,
)
from closingbell.serving.recent import read_stock_prices
from closingbell.session import build_session
from closingbell.sources import files, tables
from closingbell.sources.database import Database
from closingbell.sources.folder import Folder
from closingbell.sources.tables import Table
from closingbell.sources.warehouse import Warehouse
from closingbell.streaming import jobs
from closingbell.streaming.inbox import read_parquet_stream

_TABLES_BY_NAME = {
    table.name: table for table in (*daily.HISTORY_TABLES, *daily.MART_TABLES)
}
_STREAMING_JOBS = {
    "listings": (jobs.ingest_listing_pages, [tables.LISTING_PAGES]),
    "frames": (jobs.ingest_quote_frames, [tables.QUOTE_FRAMES]),
    "dimension": (jobs.maintain_dimension, [tables.RAW_LISTINGS]),
    "fact": (jobs.maintain_fact, [tables.RAW_PRICES]),
    "summary": (jobs.maintain_summary, [tables.RAW_PRICES, tables.RAW_LISTINGS]),
    "board": (jobs.maintain_board, [tables.RAW_PRICES]),
    "load-checks": (jobs.check_daily_loads, [tables.RAW_PRICES]),
}


class NotFound(LookupError):
    """A table or stock that a command asked for doesn't exist."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON, and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closingbell").setLevel(logging.INFO)
    try:
        report = options.pop("command")(**options)
    except (QualityError, NotFound) as stop:
        print(stop, file=sys.stderr)
        return 1
    print(json.dumps(report, default=str, ensure_ascii=False, indent=2))
    return 0


def _end_of_day(
    warehouse: str,
    landed: str,
    clock: dt.datetime,
    load_id: str | None,
    incremental: bool,
    gate: bool,
):
    """Run the listing, price and aggregation jobs on everything in a folder."""
    run = Run(clock, load_id) if load_id else Run(clock)
    return asdict(
        daily.end_of_day(
            _open_warehouse(warehouse),
            Folder(_get_spark(), landed),
            run,
            incremental,
            gate,
        )
    )


def _catch_up(warehouse: str, landed: str, gate: bool):
    """Do the end-of-day run for each landed day that isn't finished."""
    return {
        "days": daily.catch_up(
            _open_warehouse(warehouse), Folder(_get_spark(), landed), gate
        )
    }


def _reload(warehouse: str, landed: str):
    """Replace the marts from a folder's supplied stocks and the stored raw prices."""
    supplied = Folder(_get_spark(), landed).read(tables.SUPPLIED_STOCKS)
    raw_prices = _read_table(warehouse, tables.RAW_PRICES)
    return {
        "rejected": maintenance.reload_marts(
            _open_warehouse(warehouse), supplied, raw_prices, dt.datetime.now()
        )
    }


def _expire(warehouse: str, table: str, before: dt.datetime):
    """Delete a raw table's rows that were ingested before a time, except for the winning version of each bar."""
    deleted = maintenance.expire(
        _open_warehouse(warehouse), _TABLES_BY_NAME[table], before
    )
    return {
        "deleted": deleted,
        "unused_folders": _open_warehouse(warehouse).superseded(_TABLES_BY_NAME[table]),
    }


def _compact(warehouse: str):
    """Drop raw prices that only repeat a bar's previous version."""
    before, after = maintenance.compact_prices(_open_warehouse(warehouse))
    return {
        "before": before,
        "after": after,
        "unused_folders": _open_warehouse(warehouse).superseded(tables.RAW_PRICES),
    }


def _withdraw(warehouse: str, load_dates: list[dt.date], url: str | None):
    """Take the raw prices ingested on some days out, and restate the fact and the summary."""
    stored, run = _open_warehouse(warehouse), Run()
    _read_table(warehouse, tables.RAW_PRICES)
    has_dimension = stored.has(tables.DIM_STOCK)
    stocks = (
        stored.read(tables.DIM_STOCK)
        if has_dimension
        else current_stocks(stored.read(tables.RAW_LISTINGS))
    )
    withdrawn = withdraw_prices(stored, load_dates, stocks, run)
    if url:
        republish_dates(
            Database(_get_spark(), url),
            stored,
            collect_trade_dates(stored.read(tables.RESTATED_BARS)),
        )
    bars = dict(
        withdrawal_report(stored, run.load_id).groupBy("action").count().collect()
    )
    return {
        "withdrawn": withdrawn,
        "bars": bars,
        "unused_folders": stored.superseded(tables.RAW_PRICES),
    }


def _prepare_database(warehouse: str, url: str):
    """Create the served tables and indexes that a database lacks, and deliver the verdicts that it doesn't have."""
    database = Database(_get_spark(), url)
    verdicts = _read_table(warehouse, tables.QUALITY_LOG)
    return {
        "created": prepare_database(database),
        "delivered": deliver_verdicts(database, verdicts),
    }


def _publish(warehouse: str, url: str, since: dt.date | None):
    """Publish the marts to keyed tables at a JDBC address, the fact and the summary date by date."""
    dimension, fact, summary = (
        _read_table(warehouse, mart) for mart in daily.MART_TABLES
    )
    recent = [
        rows.filter(rows.trade_date >= since) if since else rows
        for rows in (fact, summary)
    ]
    publish_marts(Database(_get_spark(), url), dimension, *recent)
    return {"published": [mart.name for mart in daily.MART_TABLES]}


def _export(warehouse: str, table: str, form: str, target: str, name: str | None):
    """Write a stored table as JSON lines, as a CSV dump, or to a JDBC address."""
    declared = _TABLES_BY_NAME[table]
    rows = _read_table(warehouse, declared)
    if form == "jdbc":
        Database(_get_spark(), target).publish(declared, rows, name)
    elif form == "csv":
        files.dump_csv(rows, declared, target)
    else:
        files.export_json(rows, declared, target)
    return {"exported": table}


def _restore(warehouse: str, table: str, source: str, name: str | None):
    """Load a table from a CSV dump or from a JDBC address."""
    declared = _TABLES_BY_NAME[table]
    load_id = Run().load_id
    if source.startswith("jdbc:"):
        return {
            "loaded": _open_warehouse(warehouse).copy_in(
                declared, Database(_get_spark(), source).read(declared, name), load_id
            )
        }
    loaded, set_aside = maintenance.restore_dump(
        _open_warehouse(warehouse), declared, source, load_id
    )
    return {"loaded": loaded, "set_aside": set_aside}


def _stream(warehouse: str, landed: str, job: str, every: str | None):
    """Apply the files that have landed in a folder's tables since the job last ran."""
    start, inputs = _STREAMING_JOBS[job]
    streams = (
        read_parquet_stream(
            _get_spark(), table, Folder(_get_spark(), landed).path(table)
        )
        for table in inputs
    )
    writer = start(*streams, _open_warehouse(warehouse))
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    query.awaitTermination()
    return {"stream": job, "id": query.id}


def _stocks(warehouse: str, market: str | None, limit: int | None):
    """List the largest stocks."""
    return _collect_records(
        reads.list_stocks(_read_table(warehouse, tables.DIM_STOCK), market, limit)
    )


def _stock(warehouse: str, code: str):
    """Look up one stock."""
    found = _collect_records(
        reads.get_stock(_read_table(warehouse, tables.DIM_STOCK), code)
    )
    if not found:
        raise NotFound(f"No stock has the code {code!r}")
    return found[0]


def _prices(
    warehouse: str,
    code: str,
    start: dt.date | None,
    end: dt.date | None,
    limit: int | None,
):
    """List a stock's newest bars."""
    return _collect_records(
        read_stock_prices(
            _open_warehouse_with_table(warehouse, tables.FACT_DAILY_PRICE),
            code,
            start,
            end,
            limit,
        )
    )


def _summary(warehouse: str, market: str | None, limit: int | None):
    """List the newest rows of the market summary."""
    return _collect_records(
        reads.recent_market_summary(
            _read_table(warehouse, tables.MARKET_SUMMARY), market, limit
        )
    )


def _logs(warehouse: str, status: str | None, limit: int | None):
    """List the newest quality verdicts."""
    return _collect_records(
        reads.quality_logs(_read_table(warehouse, tables.QUALITY_LOG), status, limit)
    )


def _queries():
    """List the ready-made queries."""
    return {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }


def _query(name: str, folder: str, output: str):
    """Run a ready-made query on a folder of tables, and write its result to a new Parquet folder."""
    discover_queries()[name](_get_spark(), folder).write.parquet(output)
    return {"output": output}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closingbell", description="End-of-day equity data on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(function, *positionals: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            function.__name__.strip("_").replace("_", "-"), help=function.__doc__
        )
        command.set_defaults(command=function)
        for name in positionals:
            command.add_argument(name)
        return command

    def add_read(function, *positionals: str) -> argparse.ArgumentParser:
        command = add(function, "warehouse", *positionals)
        limit = reads.ROW_LIMITS[function.__name__.strip("_")]

        def row_limit(text: str) -> int:
            try:
                return limit.checked(int(text))
            except ValueError as error:
                raise argparse.ArgumentTypeError(str(error)) from error

        command.add_argument(
            "--limit",
            type=row_limit,
            help=f"1 to {limit.maximum}; default {limit.default}",
        )
        return command

    gate = {
        "action": "store_true",
        "help": "stop before the summary unless all checks pass",
    }
    command = add(_end_of_day, "warehouse", "landed")
    command.add_argument(
        "--clock",
        type=dt.datetime.fromisoformat,
        default=dt.datetime.now(),
        help="default: now",
    )
    command.add_argument(
        "--load-id",
        help="pass the same id on a retry, so that nothing is appended twice",
    )
    command.add_argument(
        "--incremental",
        action="store_true",
        help="update dimension and fact from the new loads alone",
    )
    command.add_argument("--gate", **gate)
    add(_catch_up, "warehouse", "landed").add_argument("--gate", **gate)
    command = add(_stream, "warehouse", "landed")
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "5 minutes"',
    )

    add(_reload, "warehouse", "landed")
    add(_compact, "warehouse")
    command = add(_expire, "warehouse")
    command.add_argument(
        "table", choices=[tables.RAW_LISTINGS.name, tables.RAW_PRICES.name]
    )
    command.add_argument("before", type=dt.datetime.fromisoformat)
    command = add(_withdraw, "warehouse")
    command.add_argument(
        "load_dates", nargs="+", type=dt.date.fromisoformat, metavar="load_date"
    )
    command.add_argument(
        "--url",
        help="also correct the restated dates in the database at this JDBC address",
    )
    add(_prepare_database, "warehouse", "url")
    command = add(_publish, "warehouse", "url")
    command.add_argument(
        "--since", type=dt.date.fromisoformat, help="leave earlier dates as they are"
    )
    command = add(_export, "warehouse")
    command.add_argument("table", choices=_TABLES_BY_NAME)
    command.add_argument("form", choices=["json", "csv", "jdbc"])
    command.add_argument("target")
    command.add_argument("--name", help="the table's name in the database")
    command = add(_restore, "warehouse")
    command.add_argument("table", choices=_TABLES_BY_NAME)
    command.add_argument("source")
    command.add_argument("--name", help="the table's name in the database")

    add_read(_stocks).add_argument("--market")
    add(_stock, "warehouse", "code")
    command = add_read(_prices, "code")
    command.add_argument("--start", type=dt.date.fromisoformat)
    command.add_argument("--end", type=dt.date.fromisoformat)
    add_read(_summary).add_argument("--market")
    add_read(_logs).add_argument("--status")

    add(_queries)
    command = add(_query)
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument("folder")
    command.add_argument("output")
    return parser


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(root: str) -> Warehouse:
    return Warehouse(_get_spark(), root)


def _open_warehouse_with_table(root: str, table: Table) -> Warehouse:
    """Open a warehouse that must have a table, so that a mistyped path doesn't pass for an empty warehouse."""
    warehouse = _open_warehouse(root)
    if not warehouse.has(table):
        raise NotFound(f"There is no table {table.name} in {root}")
    return warehouse


def _read_table(root: str, table: Table) -> DataFrame:
    return _open_warehouse_with_table(root, table).read(table)


def _collect_records(page: DataFrame) -> list[dict]:
    """The rows of a read query, whose limit keeps them few."""
    return [row.asDict() for row in page.collect()]
