"""Read-only access to a directory of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from closingbell.functions.times import is_on_date
from closingbell.sources import paths
from closingbell.sources.tables import Table

_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class Folder:
    """A Parquet source for landed pages and quotes, or exported raw tables. Set `day` to filter by fetch date."""

    spark: SparkSession
    location: str
    day: dt.date | None = None

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return paths.exists(self.spark, self.path(table))

    def fetched_on(self, day: dt.date) -> Folder:
        return replace(self, day=day)

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(self.path(table))
        if self.day is not None and "fetched_at" in table.columns:
            df = df.filter(is_on_date("fetched_at", self.day))
        return self._spread(df, table) if table.heavy_rows else df

    def _spread(self, df: DataFrame, table: Table) -> DataFrame:
        """Repartition small inputs across all cores, since a few small files can still be expensive to process."""
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            len(df.inputFiles()) < parallelism
            and paths.size(self.spark, self.path(table)) < parallelism * _BYTES_PER_TASK
        ):
            return df.repartition(parallelism, *table.key)
        return df
