"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    flatten,
    get,
    lit,
    transform,
    when,
)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Map each element to an array with `func` and flatten the result."""
    return flatten(transform(items, func))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` references it multiple times."""
    return transform(array(value), func)[0]


def count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than `value` in a sorted array of length `size`, using binary search."""
    steps = lit([1 << bit for bit in range(size.bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(sorted_array, idx + step - 1) < value, idx + step
        ).otherwise(idx),
    )
