"""Validate daily bars and quarantine the invalid ones."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, size

from closingbell.functions.arrays import matching_names
from closingbell.marts.prices import DAILY_PRICE_LIMIT
from closingbell.runtime import checkpoint, run_in_parallel
from closingbell.sources.tables import (
    OHLCV_COLUMNS,
    PRICE_COLUMNS,
    QUARANTINED_BARS,
    VALID_BARS,
)
from closingbell.sources.warehouse import Warehouse


def with_rule_violations(fact: DataFrame) -> DataFrame:
    """Add `reasons`, the validation rules that each bar violates. A comparison with null is not a violation."""
    low, high = col("low"), col("high")
    rules = {
        "missing_value": reduce(or_, map(isnull, OHLCV_COLUMNS)),
        "price_not_positive": least(*PRICE_COLUMNS) <= 0,
        "negative_volume": col("volume") < 0,
        "high_below_low": high < low,
        "outside_range": (least("open", "close") < low)
        | (greatest("open", "close") > high),
        "jump": F.abs("change_rate") > DAILY_PRICE_LIMIT,
    }
    return fact.withColumn("reasons", matching_names(rules))


def quarantine_invalid_bars(warehouse: Warehouse, fact: DataFrame) -> tuple[int, int]:
    """Write each bar to the quarantine or valid bars table, and return the (quarantined, valid) row counts."""
    validated = with_rule_violations(checkpoint(fact))
    is_valid = size("reasons") == 0
    quarantined_count, valid_count = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.reload(QUARANTINED_BARS, validated.filter(~is_valid)),
        lambda: warehouse.reload(VALID_BARS, validated.filter(is_valid)),
    )
    return quarantined_count, valid_count
