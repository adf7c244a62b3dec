"""Hadoop FileSystem operations that Spark's readers and writers lack. They work on any storage Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to a path that doesn't exist yet."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Couldn't move {path} to {target}")


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it doesn't exist, and return whether it was created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)
