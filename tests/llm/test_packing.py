"""Tests for batch serialization of column runs."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closingbell.llm.packing import pack, pack_runs, unpack, unpack_runs
from closingbell.llm.ragged import lengths_to_offsets

ROWS = st.tuples(
    st.integers(-(2**63), 2**63 - 1),
    st.integers(0, 300),
    st.floats(width=32, allow_nan=False),
    st.text(),
)


@settings(deadline=None)
@given(st.lists(st.lists(ROWS, max_size=4), min_size=1, max_size=5))
def test_runs_round_trip_individually_and_in_batch(runs):
    keys, counts, weights, texts = (
        [row[index] for run in runs for row in run] for index in range(4)
    )
    columns = {
        "key": np.array(keys, np.int64),
        "count": np.array(counts, np.int32),
        "weight": np.array(weights, np.float32),
        "text": pa.array(texts, pa.string()),
    }
    offsets = lengths_to_offsets([len(run) for run in runs])
    packed = pack_runs(offsets, **columns)
    for value, (start, end) in zip(pa.array(packed), pairwise(offsets), strict=True):
        assert pa.table(unpack([value])).equals(pa.table(columns)[start:end])

    unpacked, unpacked_offsets = unpack_runs(pa.array(packed))
    assert pa.table(unpacked).equals(pa.table(columns))
    assert unpacked_offsets.tolist() == offsets.tolist()


def test_pack_runs_returns_empty_list_for_no_runs():
    assert (
        pack_runs(
            np.array([0]), key=np.array([], np.int64), text=pa.array([], pa.string())
        )
        == []
    )


def test_unpack_rejects_mismatched_types():
    with pytest.raises(ValueError, match="several types"):
        unpack(
            pa.array(
                [
                    pack(count=np.array([-1], np.int32)),
                    pack(count=np.array([-1], np.int64)),
                ]
            )
        )
