"""Read and write relational database tables over JDBC.

Every write follows the same steps. The batch is profiled, and rejected if a string exceeds its column width. The
executors load a staging table, and a single transaction copies the rows to the target. Writes are therefore atomic:
readers never see a partial batch, and a constraint violation leaves the target unchanged.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, encode, lit, octet_length

from closingbell.runtime import checkpoint, is_local
from closingbell.sources.jdbc import Connector
from closingbell.sources.tables import TEXT, Table

JDBC_URL = "spark.closingbell.jdbcUrl"

# Maximum VARCHAR length each database accepts in an index of a few columns, regardless of the characters stored.
_INDEXED_WIDTHS = {
    "derby": 5000,
    "mysql": 760,
    "postgresql": 10_485_760,
    "sqlserver": 440,
}
_MIN_VARCHAR_LENGTH = 255
# These databases ignore trailing spaces in string comparisons.
_SPACE_PADDING_DIALECTS = ("derby", "db2")
_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class _Batch:
    """A checkpointed DataFrame with its trade dates and each text column's maximum length in UTF-16 code units."""

    rows: DataFrame
    size: int
    dates: list[dt.date]
    longest: dict[str, int]

    @classmethod
    def of(cls, table: Table, df: DataFrame) -> _Batch:
        text_columns = [
            name for name, data_type in table.columns.items() if data_type == TEXT
        ]
        observation = Observation()
        max_byte_lengths = (
            F.max(octet_length(encode(name, "UTF-16BE"))).alias(f"bytes_{name}")
            for name in text_columns
        )
        dates = collect_set(
            "trade_date" if "trade_date" in table.columns else lit(None).cast("date")
        )
        metric_exprs = (
            count(lit(1)).alias("size"),
            dates.alias("dates"),
            *max_byte_lengths,
        )
        df = checkpoint(table.conform(df).observe(observation, *metric_exprs))
        metrics = observation.get
        return cls(
            df,
            metrics["size"],
            metrics["dates"],
            {name: (metrics[f"bytes_{name}"] or 0) // 2 for name in text_columns},
        )


@dataclass(frozen=True)
class Database(Connector):
    """A JDBC database with a limit on concurrent connections per job.

    Methods take a table definition and an optional `name` that overrides the table's name in the database.
    """

    connections: int = 4
    identifier_quote: str = '"'

    @classmethod
    def of_session(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Return the database at `url`, defaulting to the `spark.closingbell.jdbcUrl` setting.

        If neither is set, a local session gets a new in-memory database in the Derby engine bundled with Spark,
        which runs in-process and opens no port.
        """
        url = url or spark.conf.get(JDBC_URL, None)
        if url is None and not is_local(spark):
            raise ValueError(
                f"Set {JDBC_URL} to a database that all executors can reach"
            )
        return cls(
            spark, url or f"jdbc:derby:memory:closingbell{uuid.uuid4().hex};create=true"
        )

    def set_up(
        self,
        table: Table,
        name: str | None = None,
        max_lengths: Mapping[str, int] | None = None,
    ) -> list[str]:
        """Create the table and its declared indexes if missing, and return the names of the created objects.

        An existing table keeps its rows and columns. `max_lengths` is the maximum incoming string length per column.
        """
        name, created = name or table.name, []
        if not self.exists(name):
            self.execute(
                f"CREATE TABLE {name} ({self._definition(table, self._widths(table, max_lengths or {}))})"
            )
            created.append(name)
        for columns in table.indexes:
            if not any(
                index[: len(columns)] == columns for index in self.indexes(name)
            ):
                created.append(f"{name.rpartition('.')[2]}_by_{'_'.join(columns)}")
                self.execute(
                    f"CREATE INDEX {created[-1]} ON {name} ({self._listed(name, columns)})"
                )
        return created

    def publish(
        self,
        table: Table,
        df: DataFrame,
        name: str | None = None,
        by_date: bool = False,
        dates: Collection[dt.date] = (),
    ) -> int:
        """Overwrite a table unless `df` is empty, and return the row count. Creates the table if it is missing.

        With `by_date`, overwrite only the trade dates in `df`, plus those in `dates` even if `df` has no rows for
        them. Raises `ValueError` before writing anything if a string exceeds its column width.
        """
        name, batch = name or table.name, _Batch.of(table, df)
        self._make_room(table, name, batch)
        if by_date:
            # Use equality with a literal so that every query planner uses the date index.
            column = self._listed(name, ["trade_date"])
            deletes = [
                f"DELETE FROM {name} WHERE {column} = {{d '{day}'}}"
                for day in sorted({*batch.dates, *dates})
            ]
        else:
            deletes = [f"DELETE FROM {name}"] if batch.size else []
        return self._insert(table, name, batch, after=deletes)

    def deliver(self, table: Table, df: DataFrame, name: str | None = None) -> int:
        """Append log rows whose `id` is not in the database, even below its highest id, and return the row count.

        Existing rows are never rewritten, and only database ids within the id range of `df` are read.
        """
        name = name or table.name
        if self.exists(name):
            min_id, max_id = df.agg(F.min("id"), F.max("id")).first()
            df = df.join(
                self.read(table, name).filter(col("id").between(min_id, max_id)),
                "id",
                "left_anti",
            )
        batch = _Batch.of(table, df)
        self._make_room(table, name, batch)
        return self._insert(table, name, batch)

    def read(self, table: Table, name: str | None = None) -> DataFrame:
        """Read a table with its declared schema, partitioning the read if it is keyed by id or stock code."""
        name = name or table.name
        split_indices = range(1, self.connections)
        if "id" in table.key:
            key = self._listed(name, ["id"])
            min_id, max_id = self._scan(
                f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {name}) bounds"
            ).first()
            boundaries = (
                []
                if min_id is None
                else [
                    min_id + (max_id - min_id) * i // self.connections
                    for i in split_indices
                ]
            )
        elif "stock_code" in table.key:
            # Digit-only partition boundaries sort the same under every collation.
            key = self._listed(name, ["stock_code"])
            boundaries = [
                f"'{i * 10_000 // self.connections:04d}'" for i in split_indices
            ]
        else:
            key, boundaries = None, []
        df = self._scan(
            name, _build_range_predicates(key, boundaries) if boundaries else None
        )
        return table.conform(df.toDF(*map(str.lower, df.columns)))

    @property
    def _product(self) -> str:
        return self.url.split(":")[1]

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _make_room(self, table: Table, name: str, batch: _Batch) -> None:
        """Validate string lengths, since databases silently truncate spaces, then create the table if it is missing."""
        widths = self._widths(table, batch.longest)
        if exists := self.exists(name):
            widths = {
                column: metadata.width
                for column, metadata in self.columns(name).items()
            }
        for column, length in batch.longest.items():
            if length > widths.get(column, 0) > 0:
                raise ValueError(
                    f"{name}.{column} holds {widths[column]} characters, but a value has {length}"
                )
        if not exists:
            self.set_up(table, name, batch.longest)

    def _widths(self, table: Table, max_lengths: Mapping[str, int]) -> dict[str, int]:
        """Return each indexed text column's width: the dialect's maximum or, if unknown, twice the required length."""
        indexed_columns = [
            column for columns in (table.key, *table.indexes) for column in columns
        ]
        return {
            column: _INDEXED_WIDTHS.get(
                self._product, max(2 * max_lengths.get(column, 0), _MIN_VARCHAR_LENGTH)
            )
            for column in indexed_columns
            if table.columns[column] == TEXT
        }

    def _definition(self, table: Table, widths: Mapping[str, int]) -> str:
        """Build the column and primary key DDL for this dialect. Text without a width uses the unbounded type."""
        clauses, key_columns = [], []
        for column, data_type in table.columns.items():
            sql_type = (
                f"VARCHAR({widths[column]})"
                if column in widths
                else self.type_of(data_type)
            )
            constraint = (
                " NOT NULL" if column in (*table.key, *table.never_null) else ""
            )
            clauses.append(f"{self._quoted(column)} {sql_type}{constraint}")
        for column in table.key:
            key_columns.append(self._quoted(column))
            if (
                table.columns[column] == TEXT
                and self._product in _SPACE_PADDING_DIALECTS
            ):
                # Add the length to the key so that strings differing only in trailing spaces stay distinct.
                key_columns.append(self._quoted(f"{column}_length"))
                clauses.append(
                    f"{key_columns[-1]} INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH({self._quoted(column)}))"
                )
        return ", ".join(
            [*clauses, f"PRIMARY KEY ({', '.join(key_columns)})"]
            if key_columns
            else clauses
        )

    def _insert(
        self, table: Table, name: str, batch: _Batch, after: Sequence[str] = ()
    ) -> int:
        """Run the statements in `after`, then insert the batch, all in one transaction."""
        target_columns = self._listed(name, table.columns)
        source_columns = ", ".join(map(self._quoted, table.columns))
        with self._staged(name, batch) as staging_table:
            self.execute(
                *after,
                f"INSERT INTO {name} ({target_columns}) SELECT {source_columns} FROM {staging_table}",
            )
        return batch.size

    @contextmanager
    def _staged(self, name: str, batch: _Batch) -> Iterator[str]:
        """Yield a new staging table that holds the batch exactly once, retrying on a row count mismatch.

        If an executor is lost just after a task commits, Spark reruns the task and duplicates its rows.
        """
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = f"{name}_{uuid.uuid4().hex[:12]}"
            try:
                writer = batch.rows.write.options(
                    numPartitions=self.connections, batchsize=10_000
                )
                writer.jdbc(self.url, staging_table, properties=dict(self.properties))
                if (
                    self._scan(
                        f"(SELECT COUNT(*) AS staged_rows FROM {staging_table}) counted"
                    ).first()[0]
                    == batch.size
                ):
                    yield staging_table
                    return
            finally:
                if self.exists(staging_table):
                    self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Repeated tasks spoiled the staging of {name} {_MAX_STAGING_ATTEMPTS} times"
        )

    def _listed(self, name: str, columns: Collection[str]) -> str:
        """Return a quoted, comma-separated column list using the database's identifier casing."""
        db_columns = self.columns(name)
        if missing := [column for column in columns if column not in db_columns]:
            raise ValueError(f"The database table {name} has no column {missing[0]}")
        return ", ".join(self._quoted(db_columns[column].name) for column in columns)

    def _quoted(self, column: str) -> str:
        return f"{self.identifier_quote}{column}{self.identifier_quote}"


def _build_range_predicates(key: str, boundaries: list) -> list[str]:
    """Build JDBC partition predicates such that every row matches exactly one."""
    inner_ranges = [
        f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(boundaries)
    ]
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {boundaries[-1]}",
    ]
