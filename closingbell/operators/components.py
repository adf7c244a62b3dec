"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from closingbell.operators.skew import salted_join
from closingbell.runtime import checkpoint, checkpoint_and_count

# A label mapping has at most two rows per edge.
_MAX_LINKS_TO_BROADCAST = 200_000


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return the `component` label of every `node` that has an edge `(a, b)` to another node.

    Each iteration relabels every node with the lowest-hashing label among itself and its neighbours, then drops
    self-loops. The hash seed changes only every other iteration, so a star collapses in two and a path halves
    in one. The iteration count is logarithmic in the longest path, and the graph shrinks each time.
    """
    edges, edge_count = checkpoint_and_count(_deduplicate_edges(raw_edges))
    mappings = []
    while edge_count:
        use_broadcast = edge_count <= _MAX_LINKS_TO_BROADCAST
        mapping = checkpoint(_min_neighbour_labels(edges, seed=len(mappings) // 2))
        mappings.append((mapping, use_broadcast))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, use_broadcast),
            "b",
            mapping,
            use_broadcast,
        )
        edges, edge_count = checkpoint_and_count(_deduplicate_edges(relabelled))

    # Compose the mappings in reverse, smallest first, so the largest is joined only once.
    components = edges.select(col("a").alias("node"), col("b").alias("component"))
    for mapping, use_broadcast in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components, use_broadcast)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("name")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["name"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Replace each label in `column` with its `component`; labels missing from `mapping` are unchanged."""
    lookup = mapping.select(col("node").alias(column), col("component").alias("_name"))
    joined = (
        df.join(broadcast(lookup), column, "left")
        if use_broadcast
        else salted_join(df, lookup, [column], "left")
    )
    return joined.withColumn(column, coalesce("_name", column)).select(*df.columns)
