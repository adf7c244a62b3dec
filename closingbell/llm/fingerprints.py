"""Subtractable document fingerprints, built as invertible Bloom lookup table (IBLT) sketches of a text's paragraphs.

Each paragraph digest is hashed to three cells. A cell stores the count of its digests, their XOR, and the XOR of
their checksums. Subtracting two sketches cancels the shared paragraphs. A pure cell, one with a single digest left,
can be decoded, and peeling that digest from its other cells exposes more pure cells. A fixed-size fingerprint can
therefore identify the paragraphs that differ between two versions of any length. If too many differ, the decoding
failure is detected and the comparison is retried with larger sketches.

Only built-in, row-level expressions are used: there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    explode,
    flatten,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from closingbell.functions.arrays import flat_map, evaluate_once

# Number of bands per sketch. Each digest is hashed to one cell in each band.
_NUM_BANDS = 3
# Cells per band for fingerprints (enough for about twenty differing paragraphs) and for retries.
_SKETCH_WIDTH = 16
_RETRY_WIDTHS = [_SKETCH_WIDTH * 4**attempt for attempt in range(1, 13)]
# Number of hex digits for each cell field in a serialized fingerprint.
_DIGITS_PER_FIELD = {"cell": 2, "count": 8, "digests": 16, "checksums": 8}


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Return a text's sketch as a string of at most 1,632 characters, empty if the text has no paragraphs."""
    return _serialize_sketch(
        _build_sketch(paragraph_digests(text, separator), lit(_SKETCH_WIDTH))
    )


def compare_fingerprints(
    df: DataFrame, old: str, new: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Diff two columns of stored fingerprints without the original texts.

    Returns `kept` and `difference`, as in `compare_versions`. `difference` is null if too many paragraphs differ.
    """
    sketches_df = df.select(
        struct(*keep).alias("kept"),
        _deserialize_sketch(old).alias("old"),
        _deserialize_sketch(new).alias("new"),
    )
    subtracted_df = _with_column_evaluated_once(
        sketches_df, "cells", _subtract_sketches(col("old"), col("new"))
    )
    decoded_df = _with_column_evaluated_once(
        subtracted_df, "peeled", _peel(col("cells"), lit(_SKETCH_WIDTH))
    )
    old_paragraph_count = (
        aggregate("old.count", lit(0).cast("long"), lambda total, count: total + count)
        / _NUM_BANDS
    )
    return decoded_df.select(
        "kept", _with_similarity(col("peeled"), old_paragraph_count).alias("difference")
    )


def compare_versions(
    df: DataFrame,
    base: str,
    versions: Sequence[str],
    keep: Sequence[Column | str] = (),
    separator: str = "\n",
) -> DataFrame:
    """Fingerprint the `base` and `versions` text columns of each row, and diff each version against the base.

    Returns three structs: `kept` with the `keep` columns, `base` with its `fingerprint` and `paragraphs` count, and
    `versions` with one field per version. Each field holds the version's `fingerprint`, the sorted digests of the
    `removed` and `added` paragraphs, the number of `cells` needed to decode them, and `likeness`, the Jaccard
    similarity of the two texts' paragraphs.

    Paragraphs are the non-empty substrings between matches of `separator`. Order is ignored, but every occurrence
    counts. Null is treated as empty text, and two texts without paragraphs have similarity 1. Rows are processed
    independently: duplicates are preserved and empty input gives empty output. Column names in `df` cannot collide
    with output columns.
    """
    digests = col("digests")
    sketches = col("sketches")
    width = lit(_SKETCH_WIDTH)

    def retry_decode(initial_result: Column, version_index: Column) -> Column:
        def try_width(result: Column, retry_width: Column) -> Column:
            signed_entries = concat(
                _build_cell_entries(digests[0], 1, retry_width),
                _build_cell_entries(digests[version_index + 1], -1, retry_width),
            )
            return coalesce(result, _peel(_sum_cells(signed_entries), retry_width))

        return aggregate(lit(_RETRY_WIDTHS), initial_result, try_width)

    def build_version_result(version_index: int) -> Column:
        difference = _with_similarity(col("peeled")[version_index], F.size(digests[0]))
        return difference.withField(
            "fingerprint", _serialize_sketch(sketches[version_index + 1])
        )

    texts = array(base, *versions)
    steps = {
        "digests": transform("texts", lambda text: paragraph_digests(text, separator)),
        "sketches": transform(
            digests, lambda text_digests: _build_sketch(text_digests, width)
        ),
        "subtracted": transform(
            F.slice(sketches, 2, len(versions)),
            lambda sketch: _subtract_sketches(sketches[0], sketch),
        ),
        "attempted": transform("subtracted", lambda cells: _peel(cells, width)),
        "peeled": transform("attempted", retry_decode),
    }
    df = df.select(struct(*keep).alias("kept"), texts.alias("texts"))
    for name, step in steps.items():
        df = _with_column_evaluated_once(df, name, step)
    return df.select(
        "kept",
        struct(
            _serialize_sketch(sketches[0]).alias("fingerprint"),
            F.size(digests[0]).alias("paragraphs"),
        ).alias("base"),
        struct(
            *(build_version_result(i).alias(name) for i, name in enumerate(versions))
        ).alias("versions"),
    )


def paragraph_digests(text: Column | str, separator: str = "\n") -> Column:
    """Return a 64-bit digest per paragraph: `xxhash64(xxhash64(paragraph), n)` for its n-th occurrence (zero-based)."""
    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")
    hashes = sort_array(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))
    return flat_map(
        _group_sorted_by_key(hashes, lambda value: value),
        lambda group: transform(group, lambda h, n: xxhash64(h, n)),
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row. Spark may inline a plain projection into every later use."""
    return df.withColumn(name, explode(array(value)))


def _build_sketch(digests: Column, width: Column) -> Column:
    """Build a sparse sketch of sorted, non-empty cells. Cost scales with the number of digests, not the width."""
    return _sum_cells(_build_cell_entries(digests, 1, width))


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build the cell updates for inserting each digest `count` times."""

    def build_digest_cells(digest: Column) -> Column:
        cell_indices = (
            band * width + pmod(xxhash64(digest, width, lit(band)), width)
            for band in range(_NUM_BANDS)
        )
        return array(
            *(
                _build_cell(index, lit(count), digest, _checksum(digest))
                for index in cell_indices
            )
        )

    return flat_map(digests, build_digest_cells)


def _subtract_sketches(old: Column, new: Column) -> Column:
    negated = transform(
        new,
        lambda cell: _build_cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checksums"]
        ),
    )
    return _sum_cells(concat(old, negated))


def _build_cell(*fields: Column) -> Column:
    return struct(
        *(
            value.cast("long").alias(name)
            for name, value in zip(_DIGITS_PER_FIELD, fields, strict=True)
        )
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _sum_cells(cells: Column) -> Column:
    """Aggregate entries by cell index and drop cells that cancel to zero."""

    def merge_cells(a: Column, b: Column) -> Column:
        xors = (a[name].bitwiseXOR(b[name]) for name in ("digests", "checksums"))
        return _build_cell(b["cell"], a["count"] + b["count"], *xors)

    groups = _group_sorted_by_key(sort_array(cells), lambda cell: cell["cell"])
    totals = transform(
        groups,
        lambda group: aggregate(
            F.slice(group, 2, F.size(group)), group[0], merge_cells
        ),
    )
    return F.filter(
        totals,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checksums"] != 0),
    )


def _group_sorted_by_key(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Split a sorted array into subarrays of items with equal keys."""

    def split_groups(items: Column) -> Column:
        def slice_group(start: Column, end: Column) -> Column:
            return F.slice(items, start + 1, end - start)

        group_ends = transform(
            items,
            lambda item, n: when(~key(item).eqNullSafe(key(get(items, n + 1))), n + 1),
        )
        return evaluate_once(
            array_compact(group_ends),
            lambda ends: transform(
                ends,
                lambda end, n: slice_group(coalesce(get(ends, n - 1), lit(0)), end),
            ),
        )

    return evaluate_once(sorted_items, split_groups)


def _peel(difference: Column, width: Column) -> Column:
    """Decode the difference of two sketches into `removed` and `added` digests, or return null if peeling fails."""

    def build_state(*fields: Column) -> Column:
        names = ("cells", "removed", "added", "moving")
        return struct(
            *(field.alias(name) for name, field in zip(names, fields, strict=True))
        )

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda c: (c["count"] == count)
            & (c["checksums"] == _checksum(c["digests"])),
        )
        return array_distinct(pure_cells["digests"])

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            remaining = _sum_cells(
                concat(
                    state["cells"],
                    _build_cell_entries(pure_digests[0], -1, width),
                    _build_cell_entries(pure_digests[1], 1, width),
                )
            )
            removed = concat(state["removed"], pure_digests[0])
            added = concat(state["added"], pure_digests[1])
            return build_state(
                remaining, removed, added, F.size(flatten(pure_digests)) > 0
            )

        pure_digests = array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return when(
            state["moving"], evaluate_once(pure_digests, remove_digests)
        ).otherwise(state)

    def finish(state: Column) -> Column:
        digests = (sort_array(state[name]).alias(name) for name in ("removed", "added"))
        return when(
            F.size(state["cells"]) == 0,
            struct(*digests, (width * _NUM_BANDS).alias("cells")),
        )

    empty = array().cast("array<bigint>")
    # Each pass that makes progress permanently empties a cell, so the cell count bounds the number of passes.
    return evaluate_once(
        difference,
        lambda cells: aggregate(
            cells, build_state(cells, empty, empty, lit(True)), peel_once, finish
        ),
    )


def _with_similarity(decoded: Column, old_paragraph_count: Column) -> Column:
    similarity = try_divide(
        old_paragraph_count - F.size(decoded["removed"]),
        old_paragraph_count + F.size(decoded["added"]),
    )
    return decoded.withField("likeness", coalesce(similarity, lit(1.0)))


def _serialize_sketch(sketch: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        return concat(
            *(
                lpad(F.hex(cell[name]), size, "0")
                for name, size in _DIGITS_PER_FIELD.items()
            )
        )

    return array_join(transform(sketch, serialize_cell), "")


def _deserialize_sketch(column: str) -> Column:
    def deserialize_cell(digits: Column) -> Column:
        starts = [
            sum(list(_DIGITS_PER_FIELD.values())[:n]) + 1
            for n in range(len(_DIGITS_PER_FIELD))
        ]
        return _build_cell(
            *(
                conv(digits.substr(*field), 16, -10)
                for field in zip(starts, _DIGITS_PER_FIELD.values(), strict=True)
            )
        )

    hex_cells = regexp_extract_all(
        coalesce(column, lit("")), lit(f".{{{sum(_DIGITS_PER_FIELD.values())}}}"), 0
    )
    return transform(hex_cells, deserialize_cell)
