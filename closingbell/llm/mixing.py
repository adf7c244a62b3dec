"""Mixing sources to target weights with hash thresholds, without sorting or shuffling the documents.

A source is taken a whole number of times, and then once more up to a threshold on its documents' hashes. To find
the threshold, sizes are summed by source and hash bucket. The running sum shows in which bucket the budget ends,
and only that bucket is split further, until it holds a single document. All budgets use the same hashes, so
every mix contains the smaller ones. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from closingbell.llm.tables import stored
from closingbell.operators.ordered import add_lags_and_totals
from closingbell.operators.skew import lookup_join
from closingbell.runtime import checkpoint, checkpoint_and_count

MAX_PASSES = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60
_BITS_PER_LEVEL = 10


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Store each row's `doc_id`, `source` and `size`, by default its words, so that texts are read only once.

    A null or empty text, like a null or negative size, counts 0. Other columns are ignored.
    """
    size = regexp_count("text", lit(_WORD_PATTERN)) if size is None else size
    return stored(
        docs.select(
            "doc_id", "source", greatest(size, lit(0)).cast("long").alias("size")
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, by code point with null last, the weights of `cycle` over and over."""
    sources = sizes.select("source", lit(0).alias("corpus")).distinct()
    ranked = add_lags_and_totals(
        sources, ["corpus"], [asc_nulls_last("source")], totals={"rank": lit(1)}
    )
    return ranked.select(
        "source",
        lit([float(w) for w in cycle])[col("rank") % len(cycle)].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Plan a mix of `sizes` (doc_id, source, size) by `weights` (source, weight) for each of `budgets`.

    A budget is a multiple of the total size. Sources share it by weight, but none gets more than `max_passes`
    times its own size; the excess is shared out again. Each source and `budget` gets its `source_size`, its
    `target`, its whole `passes`, and the `threshold` below which a document is taken once more. What is taken
    is within half a document of the target; on a tie the document is taken.

    Null is a source like any other. A source without a positive weight, or of size 0, gets nothing, and of
    several weights the largest counts. Rows with the same id, or none, are taken or left together. No rows give
    an empty plan.
    """
    targets = checkpoint(_compute_source_targets(sizes, weights, budgets, max_passes))
    hashed = sizes.filter(col("size") > 0).select(
        _source_key(), _sampling_hash().alias("draw"), "size"
    )
    rest = F.round("target").cast("long") - col("passes") * col("source_size")
    boundaries = targets.select(
        "key", "budget", lit(0).cast("long").alias("prefix"), rest.alias("rest")
    )

    settled = []
    is_single = col("lowest") == col("highest")
    for shift in range(_HASH_BITS, 0, -_BITS_PER_LEVEL):
        refined, unsettled = checkpoint_and_count(
            _refine_boundaries(hashed, boundaries, shift), (~is_single).cast("int")
        )
        settled.append(refined.filter(is_single))
        boundaries = refined.filter(~is_single).select(*boundaries.columns)
        if not unsettled:
            break

    threshold = col("lowest") + (2 * col("rest") >= col("size")).cast("int")
    thresholds = reduce(DataFrame.union, settled).select(
        "key", "budget", threshold.alias("threshold")
    )
    planned = targets.join(thresholds, ["key", "budget"], "left").fillna(
        {"threshold": 0}
    )
    return planned.select(
        "source", "budget", "source_size", "target", "passes", "threshold"
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """For every row of `sizes` and budget of `plan`: how many `copies` the mix holds, and the size so `taken`."""
    counted = _with_copy_counts(sizes.select("doc_id", "source", "size"), plan)
    taken = (col("copies") * col("row.size")).alias("taken")
    return counted.select("row.*", "budget", "source_size", "target", "copies", taken)


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return each row of `docs`, with all its columns, as many times as the planned `budget` takes it."""
    counted = _with_copy_counts(docs, plan.filter(col("budget") == budget))
    return counted.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _source_key() -> Column:
    """The source as a join key that is never null."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("key")


def _sampling_hash() -> Column:
    return shiftrightunsigned(
        xxhash64(lit("mix"), col("doc_id").cast("string")), 64 - _HASH_BITS
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Each source's share. The windows see one row per source and budget."""
    totals = sizes.groupBy(_source_key(), "source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = totals.join(
        weights.groupBy(_source_key()).agg(F.max("weight").alias("weight")),
        "key",
        "left",
    )
    sources = weighted.withColumn("weight", greatest("weight", lit(0.0))).withColumn(
        "budget", explode(lit(sorted(set(map(float, budgets)))))
    )
    weight = col("weight")
    ceiling = col("source_size") * max_passes

    # Sources fill up in the order of ceiling per weight. Suppose that those before one are full, and share what is
    # left among the rest. A wrong guess always gives too little per weight, so the largest guess is right.
    whole = Window.partitionBy("budget")
    filling = whole.orderBy(try_divide(ceiling, weight).asc_nulls_last(), "key")
    left = (
        col("budget") * F.sum("source_size").over(whole)
        - F.sum(ceiling).over(filling)
        + ceiling
    )
    sharing = F.sum(weight).over(whole) - F.sum(weight).over(filling) + weight
    guessed = sources.withColumn("guess", when(weight > 0, try_divide(left, sharing)))
    shared = guessed.withColumn(
        "target", least(ceiling, weight * coalesce(F.max("guess").over(whole), lit(0)))
    )
    return shared.withColumn(
        "passes", expr("CAST(round(target) AS bigint) DIV greatest(source_size, 1)")
    )


def _refine_boundaries(
    hashed: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket by the next bits, and keep the part in which its `rest` of the budget ends."""
    inside = lookup_join(
        hashed.withColumn("prefix", shiftright("draw", shift)),
        boundaries,
        ["key", "prefix"],
    )
    finer = inside.withColumn("prefix", shiftright("draw", shift - _BITS_PER_LEVEL))
    histogram = finer.groupBy("key", "budget", "rest", "prefix").agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    before = F.sum("size").over(
        Window.partitionBy("key", "budget").orderBy("prefix")
    ) - col("size")
    return histogram.withColumn("rest", col("rest") - before).filter(
        col("rest").between(1, col("size"))
    )


def _with_copy_counts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    wrapped = rows.select(
        struct("*").alias("row"), _source_key(), _sampling_hash().alias("draw")
    )
    joined = lookup_join(wrapped, plan.withColumn("key", _source_key()), ["key"])
    return joined.withColumn(
        "copies", col("passes") + (col("draw") < col("threshold")).cast("int")
    )
