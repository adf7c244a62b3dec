"""Pairing every document with the next one by id, as when each version of a text is compared with its successor.

Ids are cut into ranges by their leading bits, and a table names the first id of each range and the range before it.
The document that opens a range is also sent to the end of that earlier one. So texts are shuffled once, nothing is
sorted across tasks, and only one number reaches the submitting process. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from closingbell.operators.ordered import add_lags_and_totals
from closingbell.operators.skew import lookup_join
from closingbell.runtime import checkpoint

_IDS_PER_RANGE = 1024
_SHIFTS = list(range(10, 64, 4))
_NULL_RANGE = 2**63 - 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """Give each `doc_id` and `text` the `next` text in the order of ids; after the last comes the first.

    A null text is the empty one, and long texts are passed whole. Null ids come last, rows with the same id are in
    the order of their texts, and a repeated row comes once. A single document is its own next, and no documents give
    no rows. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    placed = texts.withColumn(
        "range",
        coalesce(shiftright("doc_id", _choose_range_bits(texts)), lit(_NULL_RANGE)),
    )
    opens = col("doc_id").eqNullSafe(col("first_id"))
    homes = when(opens, array("range", "range_before")).otherwise(array("range"))
    seats = lookup_join(placed, _build_range_index(placed), ["range"]).select(
        "doc_id", "text", posexplode(homes)
    )
    seats = seats.toDF("doc_id", "text", "guest", "range")

    seat = struct("guest", "doc_id", "text")
    backwards = [desc("guest"), desc_nulls_first("doc_id"), desc("text")]
    paired = add_lags_and_totals(seats, ["range"], backwards, previous={"next": seat})
    distinct = paired.filter((col("guest") == 0) & (col("next") != seat))
    return distinct.select("doc_id", "text", col("next.text").alias("next"))


def _choose_range_bits(texts: DataFrame) -> int:
    """The most low bits that ids may differ in without any range getting too many, however the ids cluster."""
    shifted = (
        texts.select("doc_id").distinct().withColumn("bits", explode(lit(_SHIFTS)))
    )
    sizes = shifted.groupBy("bits", expr("shiftright(doc_id, bits)")).count()
    largest = sizes.groupBy("bits").agg(F.max("count").alias("ids"))
    return (
        largest.filter(col("ids") <= _IDS_PER_RANGE).agg(F.max("bits")).first()[0]
        or _SHIFTS[0]
    )


def _build_range_index(placed: DataFrame) -> DataFrame:
    """Each `range` with its `first_id` and the `range_before` it; before the first comes the last."""
    ranges = checkpoint(placed.groupBy("range").agg(F.min("doc_id").alias("first_id")))
    ring = ranges.withColumn("lap", lit(1)).union(
        ranges.agg(F.max("range"), lit(None), lit(0))
    )
    linked = add_lags_and_totals(
        ring.withColumn("ring", lit(0)),
        ["ring"],
        ["lap", "range"],
        {"range_before": col("range")},
    )
    return linked.filter(col("lap") == 1).select("range", "first_id", "range_before")
