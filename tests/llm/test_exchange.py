import threading
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when

from closingbell.llm.exchange import (
    MESSAGE_SCHEMA,
    Inbox,
    Network,
    group_by_node,
    partition_into_blocks,
    read_replies,
)
from closingbell.llm.hashing import mix
from closingbell.llm.packing import pack, unpack
from closingbell.llm.tables import SHUFFLE_CLEANUP_CONF, stored
from closingbell.runtime import run_in_parallel


def test_pack_round_trip_preserves_values_and_dtypes():
    columns = {
        "key": mix(np.arange(999)),
        "count": np.arange(999, dtype=np.int32),
        "real": np.ones(999, np.float32),
    }
    unpacked = unpack(pa.array([pack(**columns)] * 2))
    for name, column in columns.items():
        assert (
            unpacked[name].dtype == column.dtype
            and (unpacked[name] == np.tile(column, 2)).all()
        )


@pytest.mark.parametrize(
    ("least", "fan_out", "radices"),
    [(1, 2, (1,)), (257, 256, (16, 17)), (50, 4, (4, 4, 4))],
)
def test_network_uses_minimum_hops_for_fan_out(least, fan_out, radices):
    assert Network.of(least, fan_out).radices == radices


@pytest.mark.parametrize(("fan_out", "hops"), [(64, 1), (3, 3)])
def test_each_node_receives_totals_only_for_requested_keys(spark, fan_out, hops):
    network = Network.of(18, fan_out)
    rng = np.random.default_rng(0)
    # Key 0 is a hot key shared by every node except the last, which has no keys.
    keys = [
        np.unique([0, *rng.integers(0, 10 * network.nodes, 30)])
        for _ in range(network.nodes - 1)
    ]
    requests = [
        network.send(node, node_keys // 10, node_keys, uses=node_keys + node)
        for node, node_keys in enumerate([*keys, keys[0][:0]])
    ]
    totals = sum(
        (
            Counter({key: key + node for key in node_keys})
            for node, node_keys in enumerate(keys)
        ),
        Counter(),
    )

    def reply_with_totals(messages):
        inbox = Inbox(messages)
        return inbox.reply(total=inbox.entries["uses"])

    def read_totals(key, replies):
        return pa.table(
            {"node": [key[0].as_py()], "totals": [read_replies(replies)["total"]]}
        )

    delivery = network.deliver(spark.createDataFrame(pa.concat_tables(requests)))
    replies_df = delivery.back(
        delivery.at_homes().applyInArrow(reply_with_totals, MESSAGE_SCHEMA)
    )
    received = (
        group_by_node(replies_df)
        .applyInArrow(read_totals, "node bigint, totals array<bigint>")
        .collect()
    )
    assert dict(received) == {
        node: [totals[key] for key in node_keys] for node, node_keys in enumerate(keys)
    }

    assert len(delivery.hops) == hops
    final_hop_entries = unpack(
        delivery.hops[-1].filter(col("to") == 0).toArrow()["parcel"]
    )
    assert np.count_nonzero(final_hop_entries["key"] == 0) <= fan_out


def test_duplicate_rows_are_distributed_evenly_across_blocks(spark):
    docs_df = spark.range(40_000).select(
        when(col("id") < 100, col("id")).alias("doc_id"), lit("a").alias("text")
    )
    blocks = partition_into_blocks(docs_df)
    sizes = [size for _, size in blocks.rows.groupBy("block").count().collect()]
    assert (
        sum(sizes) == blocks.documents == 40_000
        and max(sizes) < 1.1 * 40_000 / blocks.network.nodes
    )


def test_concurrent_writes_restore_shuffle_cleanup_conf(spark, monkeypatch):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    original_write = DataFrameWriter.parquet
    first_started, second_started, first_finished = (
        threading.Event() for _ in range(3)
    )

    def write_in_order(writer, path):
        started, can_proceed = (
            (first_started, second_started)
            if "/first-" in path
            else (second_started, first_finished)
        )
        started.set()
        assert can_proceed.wait(60) and spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_in_order)
    run_in_parallel(
        spark,
        lambda: (stored(spark.range(1), "first"), first_finished.set()),
        lambda: (first_started.wait(60), stored(spark.range(1), "second")),
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
