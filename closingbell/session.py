"""SparkSession builders tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Checkpoints are intermediate results, so Spark can clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run overflows the default codegen cache, evicting classes that the next day or batch could reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that uses the master passed to `spark-submit`."""
    config = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("closingbell").config(map=config).getOrCreate()


def build_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session that partitions even small inputs across all its cores."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_config, **(settings or {})})
