"""Order-dependent operations on groups of any size: row numbering, lags, running totals and consecutive runs.

A window sends a whole group to one task. Here, hot groups are instead range-partitioned into sorted slices
that are processed independently, with one or two rows per slice carrying state to the next.
Large tables get more partitions than the session's shuffle default, so the per-task sort size stays bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    every,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from closingbell.operators.skew import (
    fingerprint,
    get_hot_key_threshold,
    estimate_key_sizes,
    estimate_sort_partitions,
)
from closingbell.runtime import checkpoint

_SLICE_COL = "_slice"
_SEQ_COL = "_seq"
_MAX_IDS_PER_ROW = 10_000


def add_monotonic_ids(
    df: DataFrame, order: Sequence[str], after: int = 0, place: str | None = None
) -> DataFrame:
    """Add a unique `id` greater than `after` that increases in the given order, possibly with gaps.

    The first order column usually holds near-consecutive ids of small groups, such as pages or downloads. Each
    group then gets an equal-sized id range, which avoids a global sort, and needs no shuffle if the `place` column
    already numbers each group's rows from 1. Falls back to sequential ids if the ranges would be too sparse.
    Either way, the ids depend only on the data and not on its partitioning.
    """
    group = col(order[0])
    if isinstance(df.schema[order[0]].dataType, IntegralType):
        if place:
            sizes = df
            max_size_expr = F.max(place)
            row_count_expr = count(place)
        else:
            sizes = df.groupBy(group).count()
            max_size_expr = F.max("count")
            row_count_expr = F.sum("count")
        stats = sizes.agg(
            F.min(group),
            F.max(group),
            max_size_expr,
            row_count_expr,
            every(group.isNotNull()),
        )
        min_group, max_group, max_group_size, row_count, all_non_null = stats.first()
        if (
            all_non_null
            and (max_group - min_group) * max_group_size < _MAX_IDS_PER_ROW * row_count
        ):
            if place:
                row_number = col(place)
            elif max_group_size <= get_hot_key_threshold(df.sparkSession):
                row_number = F.row_number().over(
                    Window.partitionBy(group).orderBy(*order)
                )
            else:
                df = add_lags_and_totals(df, order[:1], order, totals={"id": lit(1)})
                row_number = col("id") + 1
            return df.withColumn(
                "id",
                (group.cast("long") - min_group) * max_group_size + row_number + after,
            )
    return add_sequential_ids(df, order, after)


def add_sequential_ids(
    df: DataFrame, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Add a consecutive `id` starting at `after + 1` in the given order, without a single-partition sort."""
    sliced = _range_partition_and_sort(df, order)
    slice_stats = (
        sliced.groupBy(_SLICE_COL).agg(F.min(_SEQ_COL), count(lit(1))).collect()
    )
    offsets = [0] * (max((slice_id for slice_id, _, _ in slice_stats), default=0) + 1)
    next_id = after + 1
    for slice_id, first_seq, row_count in sorted(slice_stats):
        offsets[slice_id] = next_id - first_seq
        next_id += row_count
    offset = expr("array({})".format(", ".join(f"{value}L" for value in offsets)))[
        col(_SLICE_COL)
    ]
    return sliced.withColumn("id", col(_SEQ_COL) + offset).drop(_SLICE_COL, _SEQ_COL)


def add_lags_and_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    previous: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag and running total columns within each group.

    Each `previous` column holds its expression's value on the preceding row, or null on a group's first row.
    Each `totals` column holds its expression's sum over all preceding rows, or 0 on a group's first row.
    """
    return reduce(
        DataFrame.unionByName, lag_and_total_parts(df, keys, order, previous, totals)
    )


def lag_and_total_parts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    previous: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> list[DataFrame]:
    """Return the result of `add_lags_and_totals` as one or two DataFrames with disjoint groups.

    Grouping each by `keys` reuses the sort of the non-hot groups. Their union would be sorted and shuffled again.
    """
    previous, totals = previous or {}, totals or {}

    def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        lags = {name: lag(name).over(window) for name in previous}
        sums = {name: coalesce(F.sum(name).over(preceding), lit(0)) for name in totals}
        return input_df.withColumns(lags | sums)

    non_hot_df, hot_df, hot_partitions = _split_hot_groups(
        df.withColumns({**previous, **totals}), keys, order
    )
    result = apply_window(non_hot_df, Window.partitionBy(*keys).orderBy(*order))
    if hot_df is None:
        return [result]

    slice_summaries = hot_df.groupBy(*keys, _SLICE_COL).agg(
        *(max_by(name, _SEQ_COL).alias(name) for name in previous),
        *(F.sum(name).alias(name) for name in totals),
    )
    # Prepend one carry-over row to each slice, summarising all earlier slices of its group.
    carry_over = apply_window(
        slice_summaries, Window.partitionBy(*keys).orderBy(_SLICE_COL)
    )
    with_carry_over = _repartition_for_window(
        hot_df.unionByName(carry_over, allowMissingColumns=True),
        [*keys, _SLICE_COL],
        hot_partitions,
    )
    hot_result = apply_window(
        with_carry_over,
        Window.partitionBy(*keys, _SLICE_COL).orderBy(asc_nulls_first(_SEQ_COL)),
    )
    return [
        result,
        hot_result.filter(col(_SEQ_COL).isNotNull()).drop(_SLICE_COL, _SEQ_COL),
    ]


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    label: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Collapse each group's consecutive rows with the same label (null-safe) into runs, as in gaps and islands.

    Each run has the keys, its `label`, the sums of `totals`, and three structs of the `order` columns:
    `first` and `last` from its boundary rows, and `next` from the following row (null for a group's last run).
    """
    non_hot_df, hot_df, hot_partitions = _split_hot_groups(df, keys, order)

    def build_runs(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        position = struct(*order)
        boundary_cols = [
            position.alias("first"),
            position.alias("last"),
            when(lit(False), position).alias("next"),
        ]
        single_row_runs = input_df.select(
            *group_cols,
            label.alias("label"),
            *boundary_cols,
            *(value.alias(name) for name, value in totals.items()),
        )
        return _merge_adjacent_runs(single_row_runs, group_cols, list(totals))

    runs = build_runs(non_hot_df, keys)
    if hot_df is not None:
        partial_runs = build_runs(
            _repartition_for_window(hot_df, [*keys, _SLICE_COL], hot_partitions),
            [*keys, _SLICE_COL],
        ).drop(_SLICE_COL)
        at_slice_boundary = (col("_run") == 1) | col("next").isNull()
        runs = runs.unionByName(partial_runs.filter(~at_slice_boundary)).unionByName(
            _merge_adjacent_runs(
                partial_runs.filter(at_slice_boundary), keys, list(totals)
            )
        )
    return runs.drop("_run")


def _merge_adjacent_runs(
    partial_runs: DataFrame, group_cols: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Merge adjacent runs with the same label, unless the earlier one is already closed (its `next` is set)."""
    window = Window.partitionBy(*group_cols).orderBy("first")
    continues_run = lag(isnull("next")).over(window) & lag("label").over(
        window
    ).eqNullSafe(col("label"))
    flagged = partial_runs.withColumns(
        {
            "_starts": when(continues_run, 0).otherwise(1),
            "next": coalesce("next", lead("first").over(window)),
        }
    )
    numbered = flagged.withColumn(
        "_run", F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*group_cols, "_run", "label").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        max_by("next", "first").alias("next"),
        *(F.sum(name).alias(name) for name in totals),
    )


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None, int | None]:
    """Return the non-hot rows and, if any groups are hot, their sliced rows and `estimate_sort_partitions` result."""
    sizes = estimate_key_sizes(df, keys)
    num_partitions, hot_partitions = (
        estimate_sort_partitions(df.sparkSession, size)
        for size in (sizes.other_rows, sizes.hot_rows)
    )
    if not sizes.hot:
        return _repartition_for_window(df, keys, num_partitions), None, None
    is_hot = fingerprint(keys).isin(list(sizes.hot))
    hot_df = _range_partition_and_sort(
        df.filter(is_hot), [*keys, *order], hot_partitions
    )
    return (
        _repartition_for_window(df.filter(~is_hot), keys, num_partitions),
        hot_df,
        hot_partitions,
    )


def _repartition_for_window(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Set the partition count, if given, for a window over `keys`. This shuffle replaces the window's own."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally, adding each row's slice (partition) id and a sequence number that is consecutive within it.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent for all consumers.
    The source partition id is the final tiebreaker, so that large sets of tied rows can also be split.
    """
    df = df.withColumn("_source", spark_partition_id())
    order = [*order, "_source"]
    sorted_df = (
        df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
        if num_partitions
        else df.orderBy(*order)
    )
    position_cols = {
        _SLICE_COL: spark_partition_id(),
        _SEQ_COL: monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.drop("_source").withColumns(position_cols))
