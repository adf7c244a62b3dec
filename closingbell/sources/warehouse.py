"""Warehouse storage: Parquet tables under one root directory, written with Spark's built-in writers.

Append-only tables have one partition per load, committed by an empty marker file. Readers see only
committed loads, and retried jobs skip them. A load is never modified in place: its next generation is
written to a new directory and then committed. Snapshot and date-partitioned tables use dynamic partition
overwrite, which stages the new files, swaps them in on commit, and is a no-op for empty input. Bucketed tables
are partitioned by a hash of their first key column, so updating a few keys rewrites only their buckets.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    lit,
    pmod,
    struct,
    substring_index,
    xxhash64,
)

from closingbell.operators.ordered import add_monotonic_ids
from closingbell.runtime import (
    checkpoint,
    checkpoint_and_count,
    run_in_parallel,
    scratch_path,
)
from closingbell.sources import paths
from closingbell.sources.folder import Folder
from closingbell.sources.tables import PartitionLayout, Table

log = logging.getLogger(__name__)

INITIAL_LOAD = "initial"
_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
# Part of the storage format: changing the bucket count breaks lookups of existing rows.
_NUM_BUCKETS = 64


class _LoadMarker(NamedTuple):
    """Metadata encoded in the file name of a load's commit marker."""

    last_id: int = 0
    generation: int = 0


class Warehouse:
    """Reads and writes the raw tables, marts and logs of one deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the session's shared directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table has been written to."""
        if table.layout is PartitionLayout.LOADS:
            return bool(self.loads(table))
        return paths.exists(self.spark, self._data_path(table))

    def loads(self, table: Table) -> set[str]:
        """Return the ids of committed loads: those fully appended to a table or applied to a derived table."""
        return set(self._marks(table))

    def has_load(self, table: Table, load_id: str) -> bool:
        return bool(self._marks(table, _validate_load_id(load_id)))

    def last_id(self, table: Table) -> int:
        """Return the highest id ever appended to a table, or 0, without scanning its data."""
        return max(
            (marker.last_id for marker in self._marks(table).values()), default=0
        )

    def writes(self, table: Table) -> set[str]:
        """Return the ids of writes to a date-partitioned table, complete or not, for detecting stale indexes."""
        return {
            marker_path.rpartition("/")[2]
            for marker_path in paths.glob(self.spark, f"{self.path(table)}/_writes/*")
        }

    def dates(self, table: Table) -> list[dt.date]:
        """Return the sorted partition dates of a date-partitioned table without listing its data files."""
        return sorted(
            dt.date.fromisoformat(path[-10:])
            for path in self._date_folders(table, "????-??-??")
        )

    def superseded(self, table: Table) -> list[str]:
        """Return the directories of superseded load generations, which are no longer read and can be deleted."""
        markers = self._marks(table).items()
        old_paths = (
            self._load_path(table, load_id, gen)
            for load_id, marker in markers
            for gen in range(marker.generation)
        )
        return [path for path in old_paths if paths.exists(self.spark, path)]

    def mark_begun(self, table: Table, load_id: str) -> bool:
        """Record that a raw load is about to be applied to a derived table; return True on the first attempt."""
        return paths.touch(
            self.spark, f"{self.path(table)}/_begun/{_validate_load_id(load_id)}"
        )

    def mark_applied(self, table: Table, load_ids: Collection[str]) -> None:
        """Record that the given raw loads have been applied to a derived table."""
        for load_id in set(load_ids) - self.loads(table):
            self._mark(table, load_id)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, or return an empty DataFrame if it doesn't exist yet."""
        if table.layout is PartitionLayout.LOADS:
            return self.read_loads(table, self.loads(table)).drop("load_id")
        if not self.has(table):
            return table.empty(self.spark)
        return (
            self.spark.read.schema(table.ddl)
            .parquet(self._data_path(table))
            .select(*table.columns)
        )

    def read_loads(self, table: Table, load_ids: Collection[str]) -> DataFrame:
        """Read the given loads of an append-only table, including the `load_id` column."""
        if not load_ids:
            return table.empty(self.spark).withColumn(
                "load_id", lit(None).cast("string")
            )
        reader = self.spark.read.schema(f"{table.ddl}, load_id string").option(
            "basePath", self.path(table)
        )
        markers = self._marks(table)
        load_paths = (
            self._load_path(
                table, load_id, markers.get(load_id, _LoadMarker()).generation
            )
            for load_id in sorted(load_ids)
        )
        return reader.parquet(*load_paths).withColumn(
            "load_id", substring_index("load_id", "~", 1)
        )

    def read_dates(self, table: Table, dates: Collection[dt.date]) -> DataFrame:
        """Read the given trade dates. Unlike filtering `read`, this avoids listing the files of every partition."""
        if not dates:
            return table.empty(self.spark)
        date_filter = col("trade_date").isin(*dates)
        if table.layout is not PartitionLayout.DATES:
            return self.read(table).filter(date_filter)
        partition_paths = self._date_folders(
            table, "{" + ",".join(map(str, dates)) + "}"
        )
        if not partition_paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl).option("basePath", self.path(table))
        return (
            reader.parquet(*partition_paths).filter(date_filter).select(*table.columns)
        )

    def read_buckets(self, table: Table, of: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `of` hash to."""
        if not self.has(table):
            return table.empty(self.spark)
        bucket_ids = [
            bucket
            for (bucket,) in of.select(_bucket_column(table)).distinct().collect()
        ]
        table_df = self.spark.read.schema(
            f"{table.ddl}, {PartitionLayout.BUCKETS.value} int"
        ).parquet(self.path(table))
        return table_df.filter(
            col(PartitionLayout.BUCKETS.value).isin(bucket_ids)
        ).select(*table.columns)

    def create_missing(self, source: Folder | None, *tables: Table) -> None:
        """Create the tables that don't exist yet, seeding them from `source` where available."""

        def create_table(table: Table) -> None:
            seed_df = (
                source.read(table)
                if source and source.has(table)
                else table.empty(self.spark)
            )
            self.copy_in(table, seed_df, INITIAL_LOAD)

        run_in_parallel(
            self.spark,
            *(partial(create_table, table) for table in tables if not self.has(table)),
        )

    def copy_in(self, table: Table, rows: DataFrame, load_id: str) -> int:
        """Import a table from another system: append a load if the table is append-only, otherwise overwrite it."""
        return (
            self.append(table, rows, load_id)
            if table.layout is PartitionLayout.LOADS
            else self.reload(table, rows)
        )

    def append(
        self, table: Table, rows: DataFrame, load_id: str, number_by: Sequence[str] = ()
    ) -> int:
        """Append rows as one load, unless it is already committed, and return the load's row count.

        If `number_by` is given, assign ids ordered by those columns, above the highest existing id.
        """
        if self.has_load(table, load_id):
            return self.read_loads(table, [load_id]).count()
        if number_by:
            rows = add_monotonic_ids(rows, number_by, after=self.last_id(table))
        observation = Observation()
        last_id = F.max("id" if "id" in table.columns else lit(0)).alias("last")
        row_count = _write(
            table.with_origin.conform(rows).observe(observation, last_id),
            self._load_path(table, load_id),
        )
        self._mark(table, load_id, observation.get["last"] or 0)
        return row_count

    def rewrite_loads(
        self, table: Table, load_ids: Collection[str], rows: DataFrame
    ) -> int:
        """Rewrite the given loads to contain only `rows`, and return the remaining row count.

        `rows` must come from `read_loads`. Readers see the previous generation until the new marker is written, so
        an interruption loses no data. Emptied loads stay committed, so a retried job doesn't append them again.
        """
        markers = self._marks(table)
        observation = Observation()
        generation = 1 + max(
            (markers[load_id].generation for load_id in load_ids), default=0
        )
        if len(load_ids) > 1:
            # Rebalance to avoid writing one small file per task into every load partition.
            rows = rows.hint("rebalance", "load_id")
        rows = rows.observe(observation, collect_set("load_id").alias("loads"))
        versioned_df = rows.withColumn(
            "load_id", concat("load_id", lit(f"~{generation}"))
        )
        row_count = _write(
            versioned_df, self.path(table), PartitionLayout.LOADS, dynamic=True
        )
        for load_id in sorted(load_ids):
            if load_id not in observation.get["loads"]:
                _write(
                    table.with_origin.empty(self.spark),
                    self._load_path(table, load_id, generation),
                )
            self._mark(table, load_id, markers[load_id].last_id, generation)
        return row_count

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite a snapshot table and return the number of rows written. Empty input is a no-op."""
        if table.layout is not PartitionLayout.SNAPSHOT:
            raise ValueError(f"{table.name} is not a snapshot table")
        snapshot_df = table.conform(rows).withColumn(
            PartitionLayout.SNAPSHOT.value, lit("current")
        )
        return _write(
            snapshot_df, self.path(table), PartitionLayout.SNAPSHOT, dynamic=True
        )

    def reload(self, table: Table, rows: DataFrame) -> int:
        """Fully overwrite a snapshot or date-partitioned table. Empty input truncates it."""
        if table.layout is not PartitionLayout.DATES:
            return self.replace(table, rows) or _write(
                table.empty(self.spark), self._data_path(table)
            )
        row_count = _write(
            _cluster_by_date(table, rows), self.path(table), PartitionLayout.DATES
        )
        self._mark_write(table)
        return row_count

    def replace_dates(
        self, table: Table, rows: DataFrame, dates: Collection[dt.date] = ()
    ) -> None:
        """Overwrite every trade date present in `rows`, leaving other dates unchanged.

        Dates listed in `dates` but absent from `rows` are cleared.
        """
        if table.layout is PartitionLayout.DATES:
            self._mark_write(table)
            rows = _cluster_by_date(table, rows)
            observation = Observation()
            if dates:
                rows = rows.observe(
                    observation, collect_set("trade_date").alias("dates")
                )
            _write(rows, self.path(table), PartitionLayout.DATES, dynamic=True)
            for day in set(dates).difference(observation.get["dates"]) if dates else ():
                _write(
                    table.empty(self.spark).drop("trade_date"),
                    f"{self.path(table)}/{PartitionLayout.DATES.value}={day}",
                )
        elif dates:
            rows = checkpoint(table.conform(rows))
            unchanged_df = (
                self.read(table)
                .filter(~col("trade_date").isin(*dates))
                .join(rows, "trade_date", "left_anti")
            )
            self.reload(table, unchanged_df.unionByName(rows).hint("rebalance"))
        else:
            self.upsert(table, rows, ["trade_date"])

    def upsert(self, table: Table, rows: DataFrame, on: Sequence[str] = ()) -> None:
        """Upsert `rows` using a null-safe match on the `on` columns, which default to the table key.

        Snapshot tables are rewritten in full. Bucketed tables rewrite only the affected buckets, so `on` must
        include the first key column.
        """
        rows = table.conform(rows)
        is_bucketed = table.layout is PartitionLayout.BUCKETS
        if is_bucketed and table.key[0] not in (on or table.key):
            raise ValueError(
                f"Rows of {table.name} can only be matched together with their {table.key[0]}"
            )
        if self.has(table):
            rows, row_count = checkpoint_and_count(rows)
            if not row_count:
                return
            merge_key = struct(*(on or table.key))
            incoming_keys = rows.select(merge_key.alias("_key"))
            existing_df = (
                self.read_buckets(table, rows) if is_bucketed else self.read(table)
            )
            rows = existing_df.join(
                incoming_keys, merge_key == col("_key"), "left_anti"
            ).unionByName(rows)
        if is_bucketed:
            bucketed_df = rows.select("*", _bucket_column(table)).hint(
                "rebalance", PartitionLayout.BUCKETS.value
            )
            _write(bucketed_df, self.path(table), PartitionLayout.BUCKETS, dynamic=True)
        else:
            self.replace(table, rows.hint("rebalance"))

    def _mark(
        self, table: Table, load_id: str, last_id: int = 0, generation: int = 0
    ) -> None:
        paths.touch(
            self.spark,
            f"{self.path(table)}/_loads/{_validate_load_id(load_id)}.{last_id}.{generation}",
        )

    def _mark_write(self, table: Table) -> None:
        paths.touch(self.spark, f"{self.path(table)}/_writes/{uuid.uuid4().hex}")

    def _marks(self, table: Table, load_pattern: str = "*") -> dict[str, _LoadMarker]:
        """Map each committed load id to the marker of its latest generation."""
        marker_paths = paths.glob(
            self.spark, f"{self.path(table)}/_loads/{load_pattern}.*"
        )
        name_parts = (
            marker_path.rpartition("/")[2].split(".") for marker_path in marker_paths
        )
        return dict(
            sorted(
                (load_id, _LoadMarker(*map(int, fields)))
                for load_id, *fields in name_parts
            )
        )

    def _date_folders(self, table: Table, date_pattern: str) -> list[str]:
        return paths.glob(
            self.spark,
            f"{self.path(table)}/{PartitionLayout.DATES.value}={date_pattern}",
        )

    def _data_path(self, table: Table) -> str:
        return (
            f"{self.path(table)}/snapshot=current"
            if table.layout is PartitionLayout.SNAPSHOT
            else self.path(table)
        )

    def _load_path(self, table: Table, load_id: str, generation: int = 0) -> str:
        return f"{self.path(table)}/load_id={_validate_load_id(load_id)}" + (
            f"~{generation}" if generation else ""
        )


def _validate_load_id(load_id: str) -> str:
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(
            f"A load id consists of letters, digits, '-' and '_', unlike {load_id!r}"
        )
    return load_id


def _write(
    rows: DataFrame,
    path: str,
    layout: PartitionLayout | None = None,
    dynamic: bool = False,
) -> int:
    """Write Parquet in overwrite mode, then log and return the row count observed during the write."""
    observation = Observation()
    writer = rows.observe(observation, count(lit(1)).alias("rows")).write.mode(
        "overwrite"
    )
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path, partitionBy=layout.value if layout else None)
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def _bucket_column(table: Table) -> Column:
    bucket_key = col(table.key[0]).cast(table.columns[table.key[0]])
    return (
        pmod(xxhash64(bucket_key), lit(_NUM_BUCKETS))
        .cast("int")
        .alias(PartitionLayout.BUCKETS.value)
    )


def _cluster_by_date(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by trade date to avoid small files and split skewed partitions, then sort for key lookups."""
    sort_columns = [name for name in table.key if name != "trade_date"]
    return (
        table.conform(rows)
        .hint("rebalance", "trade_date")
        .sortWithinPartitions("trade_date", *sort_columns)
    )
