"""Approximate nearest-neighbour search over stocks by the cosine similarity of their daily returns.

Stocks are clustered by spherical k-means, and each is assigned to its few nearest clusters. An oversized cluster is
sorted by random-hyperplane LSH signature and split into blocks, so that each block holds stocks with similar
returns. Each task finds the top peers within one block. A probe sample, whose exact top peers are found in a
single scan of all stocks, is used to measure the similarity shortfall. The search repeats with new centroids and
more clusters per stock until that shortfall is small, or until a blockwise brute-force search would be cheaper.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from closingbell.models.vectors import (
    ReturnVectors,
    top_k_indices,
    top_k_pairs,
    split_batches,
    normalise_rows,
)
from closingbell.operators.ordered import add_lags_and_totals
from closingbell.operators.versions import top_per_key
from closingbell.runtime import checkpoint, checkpoint_and_count, create_local_dataframe

_PAIR_SCHEMA = "stock_code string, peer_code string, similarity double"
# Cap on centroids, since every task receives all of them. Beyond it, clusters are split into more blocks instead.
_CENTRES = 2048
_BLOCK_SIZE = 2048
_NUM_HYPERPLANES = 48
_INITIAL_SEARCH_CLUSTERS = 3
_CLUSTER_ITERATIONS = 2
_PROBE_SAMPLE_SIZE = 256


def find_similar_stocks(
    fact: DataFrame,
    count: int = 5,
    max_shortfall: float = 0.04,
    cluster_size: int = 128,
) -> DataFrame:
    """Find `count` peers for every stock, each with its exact cosine `similarity`.

    Either the probe sample's total similarity is within `max_shortfall` of the optimum, or the result is exact.
    """
    vectors = ReturnVectors.of(fact)
    count = min(count, vectors.stocks - 1)
    peers = create_local_dataframe(fact.sparkSession, [], _PAIR_SCHEMA)
    if count < 1:
        return peers

    probes = _sample_stocks(vectors, _PROBE_SAMPLE_SIZE, seed=-1)
    is_probe = col("stock_code").isin(probes["stock_code"].to_pylist())
    optimal_similarity = _similarity_sum(
        _top_peers_per_stock(_search_exact_for_probes(vectors, probes, count), count)
    )
    num_clusters = min(math.ceil(vectors.stocks / cluster_size), _CENTRES)
    comparisons_per_stock = 0
    for attempt in itertools.count():
        centroids = _fit_centroids(vectors, num_clusters, seed=attempt)
        clusters_per_stock = _INITIAL_SEARCH_CLUSTERS + 2 * attempt
        candidates = _search_clusters(
            vectors, centroids, clusters_per_stock, count, seed=attempt
        )
        peers, num_pairs = checkpoint_and_count(
            _top_peers_per_stock(peers.unionByName(candidates), count)
        )
        shortfall = optimal_similarity - _similarity_sum(peers.filter(is_probe))
        if (
            num_pairs == vectors.stocks * count
            and shortfall <= max_shortfall * abs(optimal_similarity) + 1e-9
        ):
            return peers
        comparisons_per_stock += min(clusters_per_stock, num_clusters) * min(
            vectors.stocks / num_clusters, _BLOCK_SIZE
        )
        if comparisons_per_stock >= vectors.stocks:
            return _top_peers_per_stock(_search_brute_force(vectors, count), count)


def _sample_stocks(vectors: ReturnVectors, size: int, seed: int) -> pa.Table:
    """Return a reproducible random sample of at most `size` stocks."""
    return vectors.rows.orderBy(xxhash64(lit(seed), "stock_code")).limit(size).toArrow()


def _fit_centroids(vectors: ReturnVectors, num_clusters: int, seed: int) -> np.ndarray:
    def update_centroids(centroids: np.ndarray) -> np.ndarray:
        def sum_by_cluster(block: np.ndarray) -> np.ndarray:
            sums = np.zeros_like(centroids)
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), normalise_rows(block))
            return sums

        return normalise_rows(vectors.total(centroids.shape, sum_by_cluster))

    centroids = normalise_rows(
        vectors.matrix_reader()(_sample_stocks(vectors, num_clusters, seed))
    )
    for _ in range(
        _CLUSTER_ITERATIONS if num_clusters > _INITIAL_SEARCH_CLUSTERS else 0
    ):
        centroids = update_centroids(centroids)
    return centroids


def _search_clusters(
    vectors: ReturnVectors,
    centroids: np.ndarray,
    clusters_per_stock: int,
    count: int,
    seed: int,
) -> DataFrame:
    """Find each stock's top peers within its block in each of its `clusters_per_stock` nearest clusters."""
    read_matrix = vectors.matrix_reader()

    def compute_cluster_sizes(centroids: np.ndarray) -> np.ndarray:
        def count_assignments(block: np.ndarray) -> np.ndarray:
            return np.bincount(
                top_k_indices(block @ centroids.T, clusters_per_stock).ravel(),
                minlength=len(centroids),
            )

        return vectors.total((len(centroids),), count_assignments)

    # Drop clusters too small to supply `count` peers. The remaining clusters can only grow as a result.
    cluster_sizes = compute_cluster_sizes(centroids)
    if (too_small := cluster_sizes <= min(count, cluster_sizes.max() - 1)).any():
        centroids = centroids[~too_small]
        cluster_sizes = compute_cluster_sizes(centroids)
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (len(vectors.dates), _NUM_HYPERPLANES)
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            unit_vectors = normalise_rows(read_matrix(batch))
            for cluster_ids in top_k_indices(
                unit_vectors @ centroids.T, clusters_per_stock
            ).T:
                # Project out the shared centroid direction, so signatures reflect differences within the cluster.
                residuals = (
                    unit_vectors
                    - (unit_vectors * centroids[cluster_ids]).sum(axis=1, keepdims=True)
                    * centroids[cluster_ids]
                )
                signatures = (residuals @ hyperplanes > 0) @ (
                    1 << np.arange(hyperplanes.shape[1])
                )
                assigned_batch = batch.append_column(
                    "cluster", pa.array(cluster_ids)
                ).append_column("sides", pa.array(signatures))
                yield assigned_batch.append_column(
                    "members", pa.array(cluster_sizes[cluster_ids].astype(np.int64))
                )

    def search_block(block: pa.Table) -> pa.Table:
        unit_vectors = normalise_rows(read_matrix(block))
        return pa.Table.from_batches(
            [
                top_k_pairs(
                    block["stock_code"],
                    block["stock_code"],
                    unit_vectors @ unit_vectors.T,
                    count,
                )
            ]
        )

    schema = (
        f"{vectors.rows.schema.toDDL()}, cluster bigint, sides bigint, members bigint"
    )
    assignments = vectors.rows.mapInArrow(assign_clusters, schema).withColumn(
        "place", lit(0)
    )
    if cluster_sizes.max() > _BLOCK_SIZE:
        assignments = add_lags_and_totals(
            checkpoint(assignments),
            ["cluster"],
            ["sides", "stock_code"],
            totals={"place": lit(1)},
        )
    block_id = floor(col("place") / col("members") * ceil(col("members") / _BLOCK_SIZE))
    return (
        assignments.withColumn("block", block_id)
        .groupBy("cluster", "block")
        .applyInArrow(search_block, _PAIR_SCHEMA)
    )


def _search_brute_force(vectors: ReturnVectors, count: int) -> DataFrame:
    """Find each stock's top peers in every block, as a fallback for returns too unstructured to cluster."""
    read_matrix = vectors.matrix_reader()
    num_blocks = math.ceil(vectors.stocks / _BLOCK_SIZE)

    def search_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        similarity = (
            normalise_rows(read_matrix(queries))
            @ normalise_rows(read_matrix(candidates)).T
        )
        return pa.Table.from_batches(
            [
                top_k_pairs(
                    queries["stock_code"], candidates["stock_code"], similarity, count
                )
            ]
        )

    block_id = pmod(F.hash("stock_code"), lit(num_blocks))
    all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    queries = (
        vectors.rows.withColumn("row", block_id)
        .withColumn("column", all_block_ids)
        .groupBy("row", "column")
    )
    candidates = (
        vectors.rows.withColumn("column", block_id)
        .withColumn("row", all_block_ids)
        .groupBy("row", "column")
    )
    return queries.cogroup(candidates).applyInArrow(search_block_pair, _PAIR_SCHEMA)


def _search_exact_for_probes(
    vectors: ReturnVectors, probes: pa.Table, count: int
) -> DataFrame:
    """Find each probe's exact top peers within every batch of stocks."""
    read_matrix = vectors.matrix_reader()
    probe_codes = probes["stock_code"]
    probe_vectors = normalise_rows(read_matrix(probes))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_SIZE):
            yield top_k_pairs(
                probe_codes,
                batch["stock_code"],
                probe_vectors @ normalise_rows(read_matrix(batch)).T,
                count,
            )

    return vectors.rows.mapInArrow(search_batches, _PAIR_SCHEMA)


def _top_peers_per_stock(pairs: DataFrame, count: int) -> DataFrame:
    unique_pairs = pairs.groupBy("stock_code", "peer_code").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_key(
        unique_pairs, ["stock_code"], [desc("similarity"), asc("peer_code")], count
    ).drop("place")


def _similarity_sum(pairs: DataFrame) -> float:
    return pairs.agg(F.sum("similarity")).first()[0] or 0.0
