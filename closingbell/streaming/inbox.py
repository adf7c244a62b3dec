"""Streaming file sources and helpers for replaying historical data through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from closingbell.runtime import run_in_parallel, scratch_path
from closingbell.sources import paths
from closingbell.sources.folder import Folder
from closingbell.sources.tables import Table

_MIN_ROWS_PER_FILE = 20_000


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def replay(
    source: Folder,
    tables: Sequence[Table],
    job: Callable[..., DataStreamWriter],
    batches: int = 3,
) -> None:
    """Replay entire source tables through a streaming job in arrival order, e.g. to backfill a new stream.

    `job` takes one stream per table. The query is restarted for each batch, so every batch resumes
    from the checkpoint alone.
    """
    spark = source.spark
    root = scratch_path(source.spark, "replay")
    run_in_parallel(
        spark,
        *(
            partial(
                _write_batches_by_id_range,
                source.read(t),
                t.key[0],
                batches,
                f"{root}/staged/{t.name}",
            )
            for t in tables
        ),
    )
    for batch_id in range(batches):
        for table in tables:
            for staged_path in paths.glob(
                spark, f"{root}/staged/{table.name}/batch={batch_id}"
            ):
                paths.move(spark, staged_path, f"{root}/inbox/{table.name}/{batch_id}")
        streams = (
            read_parquet_stream(spark, table, f"{root}/inbox/{table.name}/*")
            for table in tables
        )
        job(*streams).trigger(availableNow=True).start().awaitTermination()


def _write_batches_by_id_range(
    rows: DataFrame, id_column: str, batches: int, path: str
) -> None:
    """Write rows as similarly sized batches of consecutive id ranges, each with enough files to use every core."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    row_count, upper_bounds = rows.agg(
        count(lit(1)), percentile_approx(id_column, quantiles, 100)
    ).first()
    batch_id = sum(
        ((col(id_column) > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )
    rows_per_file = max(
        row_count // (batches * rows.sparkSession.sparkContext.defaultParallelism) + 1,
        _MIN_ROWS_PER_FILE,
    )
    rows.withColumn("batch", batch_id).write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path, partitionBy="batch")
