"""Validation of stock rows supplied for a bulk load against the dimension's schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from closingbell.functions.times import timestamp_ntz_literal
from closingbell.operators.skew import lookup_join
from closingbell.runtime import checkpoint
from closingbell.sources.tables import DIM_STOCK, RATIO, RATIO_COLUMNS


def validate_supplied_stocks(
    stocks: DataFrame, updated_at: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Drop exact duplicates, then split `stocks` into valid dimension rows and rejected rows with a `reason`.

    Rows with a null required column are rejected first. If a stock code is still duplicated, all of its rows are
    rejected, since there is no way to tell which is correct. Ratios that can't be cast to their type become null.
    """
    missing_reason = coalesce(
        *(when(isnull(name), f"no_{name}") for name in DIM_STOCK.required)
    )
    deduplicated = checkpoint(stocks.distinct().withColumn("reason", missing_reason))
    duplicate_codes = (
        deduplicated.filter(isnull("reason"))
        .groupBy("stock_code")
        .count()
        .filter(col("count") > 1)
    )
    flagged = lookup_join(deduplicated, duplicate_codes, ["stock_code"], "left")
    flagged = flagged.withColumn(
        "reason", coalesce("reason", when(isnotnull("count"), "repeated_stock_code"))
    )
    ratio_casts = {name: col(name).try_cast(RATIO) for name in RATIO_COLUMNS}
    valid_stocks = flagged.filter(isnull("reason")).withColumns(
        {**ratio_casts, "updated_at": timestamp_ntz_literal(updated_at)}
    )
    return DIM_STOCK.conform(valid_stocks), flagged.filter(isnotnull("reason")).drop(
        "count"
    )
