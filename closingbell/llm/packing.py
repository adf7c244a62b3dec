"""Serialize columns into a single binary payload, with low overhead even for only a few hundred entries.

Ascending columns are delta-encoded. Unused high bytes are then dropped from numeric values, and the remaining bytes
are split into byte planes and compressed, so small values take only a few bits.
"""

from __future__ import annotations

import marshal
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from closingbell.llm.ragged import to_string_array, lengths_to_offsets, string_bytes

# Columns sorted in ascending order, which are delta-encoded.
ADDRESS_COLUMNS = ("home", "key")

# Numeric columns are NumPy arrays, and string columns are Arrow arrays.
Columns = dict[str, np.ndarray | pa.Array]


def pack(**columns: np.ndarray | pa.Array) -> bytes:
    """Serialize columns, which may differ in length, into a single payload."""
    encoded = {
        name: _encode_column(name, column, np.array([0, len(column)]))[0]
        for name, column in columns.items()
    }
    return marshal.dumps(encoded)


def pack_runs(bounds: np.ndarray, **columns: np.ndarray | pa.Array) -> list[bytes]:
    """Serialize each run of rows into its own payload.

    `bounds` holds the run offsets, from 0 to the row count. Encoding is vectorized; only compression is done per run.
    """
    runs = zip(
        *(_encode_column(name, column, bounds) for name, column in columns.items()),
        strict=True,
    )
    return [marshal.dumps(dict(zip(columns, run, strict=True))) for run in runs]


def unpack(packed: Iterable[pa.Scalar]) -> Columns:
    """Deserialize one or more payloads with the same schema and concatenate their columns."""
    return unpack_runs(packed)[0]


def unpack_runs(packed: Iterable[pa.Scalar]) -> tuple[Columns, np.ndarray]:
    """Deserialize the output of `pack_runs`, returning the columns and each payload's row offsets."""
    payloads = [marshal.loads(scalar.as_py()) for scalar in packed]
    columns, bounds = zip(
        *(
            _decode_column([payload[name] for payload in payloads])
            for name in payloads[0]
        ),
        strict=True,
    )
    return dict(zip(payloads[0], columns, strict=True)), bounds[0]


def _encode_column(
    name: str, column: np.ndarray | pa.Array, bounds: np.ndarray
) -> list[tuple]:
    """Encode each run as `(values,)` for a numeric column or `(lengths, bytes)` for a string column."""
    if not isinstance(column, pa.Array):
        return [
            (run,)
            for run in _encode_numbers(
                column, bounds, ascending=name in ADDRESS_COLUMNS
            )
        ]
    data, offsets = string_bytes(column)
    return list(
        zip(
            _encode_numbers(np.diff(offsets), bounds),
            _encode_numbers(data, offsets[bounds]),
            strict=True,
        )
    )


def _decode_column(runs: Sequence[tuple]) -> tuple[np.ndarray | pa.Array, np.ndarray]:
    (values, bounds), *data = map(_decode_numbers, zip(*runs, strict=True))
    return (
        to_string_array(data[0][0], lengths_to_offsets(values), pa.string())
        if data
        else values
    ), bounds


def _encode_numbers(
    values: np.ndarray, bounds: np.ndarray, ascending: bool = False
) -> list[tuple]:
    raw = np.ascontiguousarray(values).view(f"<u{values.itemsize}")
    non_empty = np.diff(bounds) > 0
    starts = bounds[:-1][non_empty]
    max_values = np.zeros(len(non_empty), raw.dtype)
    if ascending:
        deltas = np.empty_like(raw)
        np.subtract(raw[1:], raw[:-1], out=deltas[1:])
        deltas[starts] = raw[starts]
        raw = deltas
    max_values[non_empty] = np.maximum.reduceat(raw, starts)
    widths = [max((value.bit_length() + 7) // 8, 1) for value in max_values.tolist()]
    planes = np.ascontiguousarray(
        raw.view(np.uint8).reshape(-1, raw.itemsize)[:, : max(widths, default=1)].T
    )
    codec, dtype = pa.Codec("zstd"), values.dtype.str
    return [
        (
            dtype,
            end - start,
            width,
            ascending,
            codec.compress(planes[:width, start:end].tobytes(), asbytes=True),
        )
        for width, (start, end) in zip(widths, pairwise(bounds.tolist()), strict=True)
    ]


def _decode_numbers(runs: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray]:
    dtypes, sizes, widths, ascending, compressed = zip(*runs, strict=True)
    if len(set(dtypes)) > 1:
        raise ValueError(
            f"A column was packed with several types: {sorted(set(dtypes))}"
        )
    codec = pa.Codec("zstd")
    bounds = lengths_to_offsets(sizes)
    planes = np.zeros((max(widths), bounds[-1]), np.uint8)
    values = np.zeros(bounds[-1], dtypes[0])
    for start, size, width, data in zip(
        bounds[:-1].tolist(), sizes, widths, compressed, strict=True
    ):
        decompressed = codec.decompress(data, size * width, asbytes=True)
        planes[:width, start : start + size] = np.ndarray(
            (width, size), np.uint8, decompressed
        )
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    if ascending[0]:
        for start, end in pairwise(bounds.tolist()):
            np.add.accumulate(values[start:end], out=values[start:end])
    return values, bounds
