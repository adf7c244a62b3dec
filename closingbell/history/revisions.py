"""Detect changes between successive downloaded versions of each daily bar."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from closingbell.functions.times import date_of
from closingbell.operators.ordered import lag_and_total_parts
from closingbell.operators.versions import oldest_first, recency
from closingbell.sources.tables import BAR_KEY, OHLCV_COLUMNS

_VERSION_COLUMNS = ("id", *BAR_KEY, *OHLCV_COLUMNS, "ingested_at")


def classify_versions(raw_prices: DataFrame) -> DataFrame:
    """Add `kind`: `arrival` for a bar's first version, `revision` if it differs from the previous one, else `repeat`."""
    return reduce(DataFrame.unionByName, _split_and_classify_versions(raw_prices))


def drop_unchanged_versions(raw_prices: DataFrame) -> DataFrame:
    """Drop consecutive duplicate versions of each bar. The remaining rows produce the same fact table."""
    return classify_versions(raw_prices).filter(col("kind") != "repeat").drop("kind")


def find_revised_bars(raw_prices: DataFrame) -> DataFrame:
    """Return the bars whose values changed between downloads, with their first and last close and volume."""
    is_revision = col("kind") == "revision"
    values = struct("close", "volume")
    aggregations = (
        count(lit(1)).alias("versions"),
        count_if(is_revision).alias("revisions"),
        min_by(values, recency())["close"].alias("first_close"),
        max_by(values, recency())["close"].alias("last_close"),
        min_by(values, recency())["volume"].alias("first_volume"),
        max_by(values, recency())["volume"].alias("last_volume"),
        F.max(when(is_revision, recency()))["ingested_at"].alias("last_revised_at"),
    )
    summaries = (
        df.groupBy(*BAR_KEY).agg(*aggregations)
        for df in _split_and_classify_versions(raw_prices.select(*_VERSION_COLUMNS))
    )
    return reduce(DataFrame.unionByName, summaries).filter(col("revisions") > 0)


def compute_arrival_delays(raw_prices: DataFrame) -> DataFrame:
    """Count arrivals, revisions and repeats by the number of days between trade date and ingestion."""
    delay = datediff(date_of("ingested_at"), "trade_date").alias("delay_days")
    counts = [
        count_if(col("kind") == kind).alias(f"{kind}s")
        for kind in ("arrival", "revision", "repeat")
    ]
    return (
        classify_versions(raw_prices.select(*_VERSION_COLUMNS))
        .groupBy(delay)
        .agg(*counts)
    )


def _split_and_classify_versions(raw_prices: DataFrame) -> list[DataFrame]:
    """Add `kind` to each row and return the rows as DataFrames with disjoint bar keys."""
    values = struct(*OHLCV_COLUMNS)
    parts = lag_and_total_parts(
        raw_prices, BAR_KEY, oldest_first(), previous={"_before": values}
    )
    kind = (
        when(isnull("_before"), "arrival")
        .when(values == col("_before"), "repeat")
        .otherwise("revision")
    )
    return [df.withColumn("kind", kind).drop("_before") for df in parts]
