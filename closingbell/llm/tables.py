"""Corpus table definitions and helpers for materializing intermediate tables in shared storage."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closingbell.runtime import scratch_path
from closingbell.sources.folder import Folder
from closingbell.sources.tables import INT, TEXT, BIGINT, Table

DOCUMENTS = Table(
    "documents",
    {"doc_id": BIGINT, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": BIGINT},
    key=("doc_id",),
    heavy_rows=True,
)
LABELS = Table(
    "labels", {"doc_id": BIGINT, "quality": INT, "toxic": INT}, key=("doc_id",)
)
BENCHMARK = Table("benchmark", {"item_id": BIGINT, "text": TEXT}, key=("item_id",))
CONVERSATIONS = Table(
    "conversations", {"conv_id": BIGINT, "turn": BIGINT, "role": TEXT, "text": TEXT}
)

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps each overridden (session, setting) to its original value and the number of active writes.
_WRITES: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_WRITES_LOCK = threading.Lock()


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return Folder(spark, folder).read(table)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new table in shared storage, where it survives executor loss, and read it back."""
    return write_table(df, scratch_path(df.sparkSession, label))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back.

    The upstream shuffle files are not needed after the write and can be as large as the corpus,
    so Spark is configured to delete them immediately instead of waiting for garbage collection.
    """
    with while_writing(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def while_writing(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a Spark setting for the duration of a write.

    The setting is session-wide, so with concurrent writes the last one to finish restores the original value.
    """
    with _WRITES_LOCK:
        original_value, active_writes = _WRITES.get((spark, setting)) or (
            spark.conf.get(setting),
            0,
        )
        _WRITES[spark, setting] = original_value, active_writes + 1
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _WRITES_LOCK:
            original_value, active_writes = _WRITES.pop((spark, setting))
            if active_writes > 1:
                _WRITES[spark, setting] = original_value, active_writes - 1
            else:
                spark.conf.set(setting, original_value)
