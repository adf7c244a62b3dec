"""Aggregate per-word or per-shingle entries across the corpus and return the results, without a Spark row per entry.

Documents are partitioned into task-sized blocks. Each block is a node in a routing network, and each key is assigned
to a home node. A node packs all entries for the same destination into one message row, and Spark shuffles
the messages. This cuts the cost per entry from about thirty bytes to a few.

Node IDs are mixed-radix numbers, and each hop routes on one digit of the home node's ID. Entries are aggregated by key
between hops, so regardless of corpus size, no task receives more than `fanOut` messages, or entries per key.
Replies follow the reverse route in entry order, so they need no keys, and a node only receives its own results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from closingbell.llm.packing import (
    ADDRESS_COLUMNS,
    Columns,
    pack,
    pack_runs,
    unpack,
    unpack_runs,
)
from closingbell.llm.ragged import (
    segment_ids,
    run_boundaries,
    segment_sums,
    fast_argsort,
)
from closingbell.operators.skew import fingerprint, find_hot_keys
from closingbell.runtime import checkpoint

# Config keys for the text bytes per block and the maximum number of messages a task sends or receives per hop.
BLOCK_BYTES_CONF = "spark.closingbell.llm.blockBytes"
FAN_OUT_CONF = "spark.closingbell.llm.fanOut"

MESSAGE_SCHEMA = "to bigint, sender bigint, parcel binary"

_DEFAULT_BLOCK_BYTES = 6 << 20
_DEFAULT_FAN_OUT = 256
_BYTES_PER_ROW = 16


def build_message_rows(
    destinations: Iterable[int], sender: int, payloads: list[bytes]
) -> pa.Table:
    """Build a `MESSAGE_SCHEMA` table with one row per payload."""
    node_columns = pa.array(destinations, pa.int64()), pa.array(
        [sender] * len(payloads), pa.int64()
    )
    return pa.table(
        [*node_columns, pa.array(payloads, pa.binary())], ["to", "sender", "parcel"]
    )


def build_replies(messages: pa.Table, results: Iterable[Columns]) -> pa.Table:
    """Build a reply to each message a node received, from result columns aligned with that message's entries."""
    return build_message_rows(
        messages["sender"].to_numpy(),
        messages["to"][0].as_py(),
        [pack(**columns) for columns in results],
    )


def read_replies(replies: pa.Table) -> Columns:
    """Unpack the replies a node received into columns aligned with the entries it sent."""
    return unpack(replies.sort_by("sender")["parcel"])


def group_by_node(df: DataFrame, column: str = "to") -> GroupedData:
    """Group rows by node, using fresh column IDs to avoid ambiguity when cogrouping with a derived DataFrame."""
    return df.toDF(*df.columns).groupBy(column)


class Inbox:
    """The messages received by one `node`, merged into sorted `entries` with counts summed per key."""

    def __init__(self, messages: pa.Table):
        self.node = messages["to"][0].as_py()
        self.senders = messages["sender"].to_numpy()
        received, self.parcel_bounds = unpack_runs(messages["parcel"])
        address = {
            name: received.pop(name) for name in ADDRESS_COLUMNS if name in received
        }
        sort_keys = [_to_sort_keys(column) for column in reversed(address.values())]
        order = np.lexsort(sort_keys) if "home" in address else fast_argsort(*sort_keys)
        bounds = run_boundaries(*(column[order] for column in sort_keys))
        group_sizes = np.diff(bounds)
        self.entries = {
            name: column.take(order[bounds[:-1]]) for name, column in address.items()
        }
        self.entries |= {
            name: segment_sums(column[order], group_sizes)
            for name, column in received.items()
        }
        self.place = np.empty(len(order), np.int32)
        self.place[order] = segment_ids(group_sizes)

    def reply(self, **results: np.ndarray) -> pa.Table:
        """Build a reply to each sender with the results for its keys. `results` must be aligned with `entries`."""
        reply_columns = {
            name: column.take(self.place) for name, column in results.items()
        }
        return build_message_rows(
            self.senders, self.node, pack_runs(self.parcel_bounds, **reply_columns)
        )


@dataclass(frozen=True)
class Network:
    """A routing network whose zero-based node IDs are mixed-radix numbers with the given `radices`."""

    radices: tuple[int, ...]

    @classmethod
    def of(cls, min_nodes: int, fan_out: int) -> Network:
        """Create a network with at least `min_nodes` nodes and as few hops as `fan_out` allows."""
        hops = next(hops for hops in count(1) if fan_out**hops >= min_nodes)
        radix = next(radix for radix in count(1) if radix**hops >= min_nodes)
        return cls((math.ceil(min_nodes / radix ** (hops - 1)), *[radix] * (hops - 1)))

    @property
    def nodes(self) -> int:
        return math.prod(self.radices)

    def send(
        self,
        node: int,
        home: np.ndarray,
        key: np.ndarray | pa.Array,
        **counts: np.ndarray,
    ) -> pa.Table:
        """Pack a node's entries into `MESSAGE_SCHEMA` rows inside a task. Entries must be sorted by `home`."""
        return self._hop(0, node, {"home": home, "key": key, **counts})

    def deliver(self, messages_df: DataFrame) -> RoutedMessages:
        """Route the sent entries to their home nodes."""
        hops = [messages_df.repartition("to")]
        for hop in range(1, len(self.radices)):
            hops.append(
                group_by_node(hops[-1])
                .applyInArrow(self._relay(hop), MESSAGE_SCHEMA)
                .repartition("to")
            )
        return RoutedMessages(hops)

    def _relay(self, hop: int):
        def forward(messages: pa.Table) -> pa.Table:
            inbox = Inbox(messages)
            return self._hop(hop, inbox.node, inbox.entries)

        return forward

    def _hop(self, hop: int, node: int, entries: Columns) -> pa.Table:
        radix = self.radices[hop]
        stride = math.prod(self.radices[hop + 1 :])
        bounds = run_boundaries(entries["home"] // stride)
        destinations = (
            node
            + (entries["home"][bounds[:-1]] // stride % radix - node // stride % radix)
            * stride
        )
        outgoing = {
            name: column
            for name, column in entries.items()
            if name != "home" or hop + 1 < len(self.radices)
        }
        return build_message_rows(destinations, node, pack_runs(bounds, **outgoing))


@dataclass(frozen=True)
class RoutedMessages:
    """One DataFrame of messages per hop."""

    hops: list[DataFrame]

    def at_homes(self) -> GroupedData:
        """Group the final hop's messages by home node, as input for an `Inbox`."""
        return group_by_node(self.hops[-1])

    def back(self, replies_df: DataFrame) -> DataFrame:
        """Route the home nodes' replies back until they are addressed to the original senders."""

        def relay_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
            return Inbox(messages).reply(**read_replies(replies))

        for hop_df in reversed(self.hops[:-1]):
            replies_df = (
                group_by_node(hop_df)
                .cogroup(group_by_node(replies_df))
                .applyInArrow(relay_replies, MESSAGE_SCHEMA)
            )
        return replies_df


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned by a `block` number, their count, and a network with one node per block."""

    rows: DataFrame
    documents: int
    network: Network

    def grouped(self) -> GroupedData:
        return group_by_node(self.rows, "block")


def partition_into_blocks(docs: DataFrame) -> DocumentBlocks:
    """Partition `docs` (doc_id, text) into similarly sized blocks, salting hot keys to spread duplicate rows."""
    spark = docs.sparkSession
    num_docs, text_bytes = docs.agg(
        F.count(lit(1)), F.sum(octet_length("text"))
    ).first()
    total_bytes = (text_bytes or 0) + _BYTES_PER_ROW * num_docs
    min_blocks = math.ceil(
        total_bytes / int(spark.conf.get(BLOCK_BYTES_CONF, str(_DEFAULT_BLOCK_BYTES)))
    )
    fan_out = max(int(spark.conf.get(FAN_OUT_CONF, str(_DEFAULT_FAN_OUT))), 2)
    network = Network.of(
        max(min_blocks, spark.sparkContext.defaultParallelism), fan_out
    )

    hashed_df = docs.withColumn("block", xxhash64("doc_id", "text"))
    if hot_keys := find_hot_keys(docs, ["doc_id"]):
        # Identical rows hash to the same block, so salt them. The checkpoint keeps salts stable across task retries.
        is_hot = fingerprint(["doc_id"]).isin(list(hot_keys))
        salted_df = checkpoint(
            docs.filter(is_hot).withColumn(
                "block", xxhash64(monotonically_increasing_id())
            )
        )
        hashed_df = hashed_df.filter(~is_hot).union(salted_df)
    partitioned_df = hashed_df.withColumn(
        "block", pmod("block", lit(network.nodes))
    ).repartition("block")
    return DocumentBlocks(partitioned_df, num_docs, network)


def _to_sort_keys(column: np.ndarray | pa.Array) -> np.ndarray:
    """Return numeric sort keys with the same ordering as the column's values."""
    return (
        pc.rank(column, tiebreaker="dense").to_numpy()
        if isinstance(column, pa.Array)
        else column
    )
