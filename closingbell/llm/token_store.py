"""Write a corpus as raw token ids with a minimal perfect hash index, and read documents back by key.

See `token_files` for the file format. The index doesn't contain the keys, so they go in a separate Parquet table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from closingbell.llm.ragged import to_string_array, lengths_to_offsets, run_boundaries
from closingbell.llm.tables import (
    ARROW_BATCH_BYTES_CONF,
    stored,
    while_writing,
    write_table,
)
from closingbell.llm.texts import chunks, release_memory
from closingbell.llm.token_files import INDEX_ENTRY_DTYPE, TokenStore, key_fingerprints
from closingbell.llm.tokenizing import ENCODED_BYTES, Encoder, Vocabulary
from closingbell.operators.ordered import add_lags_and_totals
from closingbell.operators.skew import lookup_join
from closingbell.sources import paths

SHARD_BYTES = 96 << 20
KEYS_PER_PART = 1 << 20

_DOC_LOCATION_SCHEMA = "shard int, offset bigint, n_tokens bigint"
_IDS_PER_BATCH = 2 << 20

_log = logging.getLogger(__name__)


def write_token_store(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize `docs` (doc_id, text) in full, append `eos_id` to each, and store the ids in ascending `doc_id` order.

    `location` must not exist yet and must be accessible to all executors. Each shard covers about `shard_bytes` of
    input text. Token ids are stored in 16 bits if the vocabulary fits, otherwise 32.

    Null or empty text is stored as just the EOS token. Rows with duplicate ids are all stored, ordered by text
    hash, and distinguished by a zero-based `copy` number. Rows with a null id have no key and are dropped. Empty
    input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    if paths.exists(spark, location):
        raise FileExistsError(location)
    docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    num_docs, text_bytes = docs.agg(
        count(lit(1)), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    cores = spark.sparkContext.defaultParallelism
    id_type = "<u2" if max(vocabulary.largest_id, eos_id) < 1 << 16 else "<u4"
    store = TokenStore(
        location, id_type, max(math.ceil(num_docs / keys_per_part), cores)
    )

    num_shards = cores * max(
        math.ceil((text_bytes + num_docs) / shard_bytes / cores), 1
    )
    # Transferring a batch to Python keeps several copies in memory, so cap its size at the encoding chunk size.
    with while_writing(spark, ARROW_BATCH_BYTES_CONF, str(ENCODED_BYTES)):
        doc_locations = stored(
            _write_shards(docs, store, vocabulary, eos_id, num_shards), "token-places"
        )
    keys = write_table(_build_index_entries(doc_locations), f"{location}/keys.parquet")
    _write_index(keys, store)
    store.finish()
    _log.info("Stored the tokens of %d documents in %s", num_docs, location)
    return store


def read_stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the `doc_id` and `copy` of every stored document."""
    return spark.read.schema("doc_id bigint, copy bigint").parquet(
        f"{store.location}/keys.parquet"
    )


def read_documents(keys: DataFrame, store: TokenStore) -> DataFrame:
    """Look up `keys` (doc_id, copy) in the index and read their token ids from the shards.

    Each matched key is returned with `start` (its token offset in the store), `n_tokens` and `ids` (packed
    little-endian unsigned 32-bit integers). Unmatched keys are dropped, and duplicate keys produce duplicate rows.
    """

    def lookup_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_label(
            batches, lambda batch: batch["part"].to_numpy()
        ):
            entries, found = store.find(
                batch["part"][0].as_py(), _batch_fingerprints(batch)
            )
            location_cols = [
                entries["start"],
                entries["shard"],
                entries["offset"],
                entries["n_tokens"].astype(np.int64),
            ]
            names = ["doc_id", "copy", "start", "shard", "offset", "n_tokens"]
            yield pa.record_batch(
                [batch["doc_id"], batch["copy"], *location_cols], names=names
            ).filter(found)

    def assign_read_groups(batch: pa.RecordBatch) -> np.ndarray:
        return (
            batch["shard"].to_numpy()
            + lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1] // _IDS_PER_BATCH
        )

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_label(batches, assign_read_groups):
            lengths = batch["n_tokens"].to_numpy()
            payloads = list(
                store.payloads(
                    batch["shard"][0].as_py(), batch["offset"].to_numpy(), lengths
                )
            )
            ids = to_string_array(
                np.concatenate(payloads, dtype="<u4"),
                4 * lengths_to_offsets(lengths),
                pa.binary(),
            )
            yield batch.select(["doc_id", "copy", "start", "n_tokens"]).append_column(
                "ids", ids
            )

    keys = keys.select(col("doc_id").cast("long"), col("copy").cast("long")).dropna()
    lookup_keys = (
        keys.withColumn("part", _index_partition_id(store))
        .repartition("part")
        .sortWithinPartitions("part")
    )
    doc_locations = lookup_keys.mapInArrow(
        lookup_locations,
        f"doc_id bigint, copy bigint, start bigint, {_DOC_LOCATION_SCHEMA}",
    )
    # These rows are small but each expands to many tokens, so set the partition count to prevent AQE coalescing.
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = doc_locations.repartition(
        num_partitions, floor(col("start") / _IDS_PER_BATCH)
    ).sortWithinPartitions("start")
    return partitioned.mapInArrow(
        read_tokens,
        "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_shards(
    docs: DataFrame,
    store: TokenStore,
    vocabulary: Vocabulary,
    eos_id: int,
    num_shards: int,
) -> DataFrame:
    """Write one shard per partition and return each document's location within its shard."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encoder = Encoder(vocabulary)
        tokens_written = 0
        with store.shard_writer(shard) as file:
            for batch in batches:
                for chunk in chunks(batch["text"], ENCODED_BYTES):
                    ids, lengths = encoder.encode(batch["text"][chunk])
                    file.write(
                        np.insert(ids.astype(store.id_type), np.cumsum(lengths), eos_id)
                    )
                    offsets = tokens_written + lengths_to_offsets(lengths + 1)
                    tokens_written = offsets[-1]
                    location_cols = [
                        np.full(len(lengths), shard, np.int32),
                        offsets[:-1],
                        lengths + 1,
                    ]
                    yield pa.record_batch(
                        [batch["doc_id"][chunk], *location_cols],
                        ["doc_id", "shard", "offset", "n_tokens"],
                    )
        del encoder
        release_memory()

    # The source partition id is the last sort key so that heavily duplicated rows can span several shards.
    sort_cols = ["doc_id", "version", "source"]
    keyed_docs = docs.withColumns(
        {"version": xxhash64("text"), "source": spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        num_shards, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    texts = sorted_docs.select("doc_id", make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(write_shard, f"doc_id bigint, {_DOC_LOCATION_SCHEMA}")


def _build_index_entries(doc_locations: DataFrame) -> DataFrame:
    shard_sizes = doc_locations.groupBy(lit(0).alias("store"), "shard").agg(
        F.sum("n_tokens").alias("size")
    )
    shard_starts = add_lags_and_totals(
        shard_sizes, ["store"], ["shard"], totals={"start": col("size")}
    ).select("shard", "start")
    with_copy_numbers = add_lags_and_totals(
        doc_locations, ["doc_id"], ["shard", "offset"], totals={"copy": lit(1)}
    )
    return lookup_join(with_copy_numbers, shard_starts, ["shard"]).withColumn(
        "start", col("start") + col("offset")
    )


def _write_index(keys: DataFrame, store: TokenStore) -> None:
    def write_partition(partition: pa.Table, partition_keys: pa.Table) -> pa.Table:
        entries = np.empty(len(partition_keys), INDEX_ENTRY_DTYPE)
        for name in INDEX_ENTRY_DTYPE.names:
            entries[name] = (
                _batch_fingerprints(partition_keys)
                if name == "fingerprint"
                else partition_keys[name].to_numpy()
            )
        store.write_index(partition["part"][0].as_py(), entries)
        return partition

    partitions = keys.sparkSession.range(store.index_parts).toDF("part").groupBy("part")
    written = partitions.cogroup(
        keys.withColumn("part", _index_partition_id(store)).groupBy("part")
    ).applyInArrow(write_partition, "part bigint")
    written.write.format("noop").mode("overwrite").save()


def _index_partition_id(store: TokenStore) -> Column:
    def get_partition_ids(doc_ids: pa.Array, copy_numbers: pa.Array) -> pa.Array:
        return pa.array(
            store.part_of(key_fingerprints(doc_ids.to_numpy(), copy_numbers.to_numpy()))
        )

    return arrow_udf(get_partition_ids, "bigint")("doc_id", "copy")


def _batch_fingerprints(keys: pa.Table | pa.RecordBatch) -> np.ndarray:
    return key_fingerprints(keys["doc_id"].to_numpy(), keys["copy"].to_numpy())


def _split_batches_by_label(
    batches: Iterator[pa.RecordBatch], label
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(run_boundaries(label(batch))):
            yield batch[start:end]
