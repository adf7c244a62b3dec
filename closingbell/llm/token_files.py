"""Token store file format and key-based lookups. This module doesn't need Spark, so training jobs can use it too.

All numbers are little-endian.

- `tokens-<shard>.bin`: raw token ids as unsigned 16-bit or 32-bit integers.
- `index-<part>.mph`: the key count (64 bits), the pilots of a minimal perfect hash (32 bits each), and one
  `INDEX_ENTRY_DTYPE` record per key. A key is a (document id, copy number) pair. The index is hash-partitioned by key.
- `store.json`: the id dtype and index partition count. It is written last, so a store without it is incomplete.

A lookup takes four reads regardless of store size: the key count, a pilot, an index entry and the token ids.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from closingbell.llm.hashing import assign_buckets, mix
from closingbell.llm.perfect_hash import (
    find_pilots,
    pilot_count,
    get_pilot_indices,
    get_slots,
)

# `offset` is a document's token offset within its shard; `start` is its token offset within the whole store.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<u4"),
    ]
)

_SIZE, _PILOT = np.dtype("<u8"), np.dtype("<i4")
_METADATA_FILE = "store.json"
# The overhead of a separate read is roughly the cost of reading this many extra bytes.
_BYTES_PER_READ = 64 << 10


def key_fingerprints(doc_ids: np.ndarray, copy_numbers: np.ndarray) -> np.ndarray:
    """Hash keys to fingerprints. Collision-free per copy number, so a missing id never matches another's first copy."""
    return mix(mix(doc_ids) + copy_numbers.astype(np.uint64))


@dataclass(frozen=True)
class TokenStore:
    """The location and format of a token store, on any file system that Arrow supports."""

    location: str
    id_type: str
    index_parts: int

    @classmethod
    def open(cls, location: str) -> TokenStore:
        with _open_input(location, _METADATA_FILE) as file:
            return cls(location, **json.loads(file.read()))

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including the EOS token, or None if it isn't stored."""
        fingerprints = key_fingerprints(np.array([doc_id], np.int64), np.array([copy]))
        entries, found = self.find(self.part_of(fingerprints)[0], fingerprints)
        return (
            next(
                self.payloads(
                    entries["shard"][0], entries["offset"], entries["n_tokens"]
                )
            )
            if found[0]
            else None
        )

    def part_of(self, fingerprints: np.ndarray) -> np.ndarray:
        return assign_buckets(mix(fingerprints), self.index_parts)

    def find(
        self, partition_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition. Return the entries and a mask of those whose fingerprint matches."""
        with _open_input(self.location, _index_name(partition_id)) as file:
            num_keys = int(np.frombuffer(file.read(_SIZE.itemsize), _SIZE)[0])
            if num_keys == 0:
                return np.zeros(len(fingerprints), INDEX_ENTRY_DTYPE), np.zeros(
                    len(fingerprints), bool
                )
            pilots = _read_records(
                file, _SIZE.itemsize, _PILOT, get_pilot_indices(fingerprints, num_keys)
            )
            entries_offset = _SIZE.itemsize + _PILOT.itemsize * pilot_count(num_keys)
            entries = _read_records(
                file,
                entries_offset,
                INDEX_ENTRY_DTYPE,
                get_slots(fingerprints, pilots, num_keys),
            )
        return entries, entries["fingerprint"] == fingerprints

    def payloads(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        bytes_per_id = np.dtype(self.id_type).itemsize
        with _open_input(self.location, _shard_name(shard)) as file:
            for offset, length in zip(offsets.tolist(), lengths.tolist(), strict=True):
                yield np.frombuffer(
                    file.read_at(length * bytes_per_id, offset * bytes_per_id),
                    self.id_type,
                    length,
                )

    def shard_writer(self, shard: int):
        return _open_atomic_output(self.location, _shard_name(shard))

    def write_index(self, partition_id: int, entries: np.ndarray) -> None:
        fingerprints = np.ascontiguousarray(entries["fingerprint"])
        num_keys = len(entries)
        pilots = find_pilots(fingerprints)
        table = np.empty(num_keys, INDEX_ENTRY_DTYPE)
        table[
            get_slots(
                fingerprints,
                pilots[get_pilot_indices(fingerprints, num_keys)],
                num_keys,
            )
        ] = entries
        with _open_atomic_output(self.location, _index_name(partition_id)) as file:
            for section in (np.array([num_keys], _SIZE), pilots.astype(_PILOT), table):
                file.write(section.tobytes())

    def finish(self) -> None:
        with _open_atomic_output(self.location, _METADATA_FILE) as file:
            file.write(
                json.dumps(
                    {"id_type": self.id_type, "index_parts": self.index_parts}
                ).encode()
            )


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:07d}.bin"


def _index_name(partition_id: int) -> str:
    return f"index-{partition_id:07d}.mph"


def _read_records(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read fixed-size records by index, using a single range read if they are close together."""
    first = int(indices.min())
    span = int(np.ptp(indices)) + 1
    if span * dtype.itemsize <= len(indices) * _BYTES_PER_READ:
        return np.frombuffer(
            file.read_at(span * dtype.itemsize, base_offset + first * dtype.itemsize),
            dtype,
        )[indices - first]
    records = (
        file.read_at(dtype.itemsize, base_offset + index * dtype.itemsize)
        for index in indices.tolist()
    )
    return np.frombuffer(b"".join(records), dtype)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location)


def _open_input(location: str, name: str) -> pa.NativeFile:
    filesystem, folder = _resolve(location)
    return filesystem.open_input_file(f"{folder}/{name}")


@contextmanager
def _open_atomic_output(location: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Task retries are safe because they write identical bytes."""
    filesystem, folder = _resolve(location)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, f"{folder}/{name}")
