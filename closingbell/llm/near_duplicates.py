"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

1. Count each shingle's exact document frequency df over all N documents. Its weight in a text is its term
   frequency times `1 + ln(N / df) / ln(N)`. Boilerplate is thus down-weighted to no less than half the weight of
   unique text: otherwise a text with millions of near duplicates would be outweighed by their edits.
2. Split each text's consistent weighted samples into LSH bands. Texts that match in a band share a bucket.
3. Verify each bucket's members against its leader, the lowest-weight member, by exact weighted Jaccard similarity.
4. If a bucket still spans multiple clusters, verify each text against those in the larger clusters. Candidates come
   from its LSH buckets or, if cheaper, from prefix filtering on its rarest shingles; both cover all its matches.
   Pages generated from one template create hot buckets but share no rare shingles, so they are never paired.

Comparisons run in tiles of bounded size, and each tile emits only the edges that merge clusters. Buckets are
therefore never truncated, and none emits all its pairs.

A text's similarity to any other is bounded by the fraction of its weight in shingles that also occur elsewhere.
Texts whose bound is below the threshold, which is most of a corpus, cannot match and are not sampled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from closingbell.llm.exchange import (
    MESSAGE_SCHEMA,
    Inbox,
    group_by_node,
    partition_into_blocks,
    read_replies,
)
from closingbell.llm.hashing import assign_buckets, mix
from closingbell.llm.ragged import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    segment_sums,
    string_bytes,
)
from closingbell.llm.tables import stored
from closingbell.llm.texts import release_memory
from closingbell.llm.weighted_sets import (
    MEMBER_DTYPE,
    TOLERANCE,
    WeightedJaccard,
    Shingles,
    lsh_band_keys,
    consistent_weighted_samples,
    build_filter_prefixes,
)
from closingbell.operators.components import connected_components
from closingbell.operators.skew import lookup_join, salted_join

# `set_id` identifies a weighted set. At most one row per set and block has `bands`, `members` and `prefix` populated.
_WEIGHTED_SET_SCHEMA = (
    "doc_id bigint, set_id bigint, size bigint, mass double, bands array<bigint>, members binary,"
    " prefix array<struct<shingle: bigint, reach: float>>"
)
# Replicating a single leader is cheap, so leader tiles are made this many times smaller to spread hot buckets evenly.
_LEADER_SPLIT = 8
# Minimum cost of a text, in shingles. This also bounds the number of texts per tile.
_MIN_COST = 512


@dataclass(frozen=True)
class Settings:
    """Near-duplicate settings. With 25 bands of 5 samples, LSH misses 1 in 20,000 pairs of similarity 0.8."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    samples_per_band: int = 5
    tile_shingles: int = 1 << 18


_DEFAULT_SETTINGS = Settings()


def cluster_near_duplicates(
    docs: DataFrame, settings: Settings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each `doc_id` in `docs` (doc_id, text) a `class_id`: the lowest id among transitively similar texts.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The similarity threshold
    is inclusive. A text shorter than one shingle matches only texts with the same words, and a text with no words
    matches only identical texts. Null text is treated as empty.

    Rows with a null id are ignored. The result has one row per id; a duplicate id with different texts gets the
    lowest of their `class_id` values. Texts are never truncated, and empty input produces an empty result. Other
    columns are ignored.
    """
    weighted_sets = stored(_build_weighted_sets(docs, settings), "weighted-sets")
    signatures = weighted_sets.filter(size("bands") > 0)
    followers = stored(_get_bucket_followers(signatures, settings), "buckets")

    leader_tiles = stored(_build_leader_tiles(followers), "tiles")
    first_pass = stored(
        connected_components(_verify_candidates(leader_tiles, signatures, settings)),
        "classes",
    )
    candidate_tiles = stored(
        _build_candidate_tiles(followers, first_pass, signatures, settings), "tiles"
    )
    second_pass = connected_components(
        _verify_candidates(candidate_tiles, signatures, settings)
    )

    clustered = _with_cluster(
        _with_cluster(weighted_sets.select("doc_id", "set_id"), first_pass),
        second_pass,
        of="class",
    )
    cluster_stats = clustered.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), count(lit(1)).alias("rows")
    )
    labeled = lookup_join(
        clustered, cluster_stats.filter(col("rows") > 1), ["class"], "left"
    )
    return labeled.groupBy("doc_id").agg(
        F.min(coalesce("class_id", "doc_id")).alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: Settings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate to the row with the lowest id in each cluster, preserving all columns. Null ids are dropped."""
    clusters = cluster_near_duplicates(docs, settings)
    id_counts = (
        docs.groupBy("doc_id").agg(count(lit(1)).alias("rows")).join(clusters, "doc_id")
    )
    is_canonical = col("doc_id") == col("class_id")
    duplicates = id_counts.filter(~is_canonical | (col("rows") > 1)).select(
        "doc_id", is_canonical.alias("repeated")
    )

    wrapped = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    flagged = lookup_join(wrapped, duplicates, ["doc_id"], "left")
    # Only the few ids with multiple rows need a shuffle to deduplicate.
    deduplicated = (
        flagged.filter("repeated")
        .groupBy("doc_id")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return (
        flagged.filter(col("repeated").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _build_weighted_sets(docs: DataFrame, settings: Settings) -> DataFrame:
    blocks = partition_into_blocks(
        docs.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"), "text"
        )
    )
    network = blocks.network
    log_num_docs = math.log(max(blocks.documents, 2))

    def request_frequencies(key: tuple, block: pa.Table) -> pa.Table:
        shingles = Shingles.of(block["text"], settings.shingle_words)
        counts = np.bincount(shingles.place).astype(np.int32)
        return network.send(
            key[0].as_py(),
            assign_buckets(shingles.hashes, network.nodes),
            shingles.hashes,
            texts=counts,
        )

    def reply_with_frequencies(messages: pa.Table) -> pa.Table:
        inbox = Inbox(messages)
        return inbox.reply(texts=inbox.entries["texts"])

    def compute_weights(block: pa.Table, replies: pa.Table) -> pa.Table:
        shingles = Shingles.of(block["text"], settings.shingle_words)
        doc_freq = read_replies(replies)["texts"]
        idf = (2 - np.log(doc_freq) / log_num_docs).astype(np.float32)
        weighted = pa.table(
            {
                "doc_id": block["doc_id"],
                **_compute_set_signatures(shingles, idf, doc_freq, settings),
            }
        )
        del shingles, doc_freq, idf
        release_memory()
        return weighted

    requests = network.deliver(
        blocks.grouped().applyInArrow(request_frequencies, MESSAGE_SCHEMA)
    )
    replies = requests.back(
        requests.at_homes().applyInArrow(reply_with_frequencies, MESSAGE_SCHEMA)
    )
    return (
        blocks.grouped()
        .cogroup(group_by_node(replies))
        .applyInArrow(compute_weights, _WEIGHTED_SET_SCHEMA)
    )


def _compute_set_signatures(
    shingles: Shingles, idf: np.ndarray, doc_freq: np.ndarray, settings: Settings
) -> dict:
    sizes = shingles.sizes
    hashes = shingles.hashes[shingles.place]
    doc_freq = doc_freq[shingles.place]
    weights = idf[shingles.place] * shingles.count.astype(np.float32)
    set_ids = segment_sums(mix(hashes + shingles.count.astype(np.uint64)), sizes).view(
        np.int64
    )

    is_sampled = np.zeros(len(sizes), bool)
    total_weights = segment_sums(weights, sizes)
    is_sampled[np.unique(set_ids, return_index=True)[1]] = True
    is_sampled &= (
        segment_sums(weights * (doc_freq > 1), sizes)
        >= (settings.threshold - TOLERANCE) * total_weights
    )

    shingle_mask = np.repeat(is_sampled, sizes)
    members = np.rec.fromarrays(
        [hashes[shingle_mask], weights[shingle_mask]], dtype=MEMBER_DTYPE
    ).view(np.ndarray)
    samples = consistent_weighted_samples(
        members, sizes[is_sampled], settings.bands * settings.samples_per_band
    )
    prefixes = build_filter_prefixes(
        members, doc_freq[shingle_mask], sizes[is_sampled], settings.threshold
    )
    return {
        "set_id": set_ids,
        "size": sizes,
        "mass": total_weights,
        "bands": to_list_array(
            lsh_band_keys(samples, settings.bands).ravel(), is_sampled * settings.bands
        ),
        "members": to_string_array(
            members.tobytes(),
            lengths_to_offsets(is_sampled * sizes) * MEMBER_DTYPE.itemsize,
            pa.binary(),
        ),
        "prefix": prefixes.take(pa.array(np.cumsum(is_sampled) - 1, mask=~is_sampled)),
    }


def _get_bucket_followers(signatures: DataFrame, settings: Settings) -> DataFrame:
    """Return each bucket's members except the lowest-weight one, with that `leader` and the split count (`ways`)."""
    cost = greatest("size", lit(_MIN_COST)).alias("cost")
    sets = signatures.select("set_id", cost, "mass", "bands").dropDuplicates(["set_id"])
    entries = sets.select(
        "set_id", "cost", "mass", posexplode("bands").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(struct("mass", "set_id"))["set_id"].alias("leader"),
        _num_splits(_LEADER_SPLIT * F.sum("cost"), settings).alias("ways"),
        count("cost").alias("sets"),
    )
    candidates = lookup_join(entries, buckets.filter(col("sets") > 1), ["bucket"])
    return candidates.filter(col("set_id") != col("leader"))


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build tiles of one leader and a subset of its followers, deduplicating pairs that share multiple buckets."""
    pairs = followers.groupBy("leader", "set_id").agg(F.max("ways").alias("ways"))
    tile = xxhash64("leader", pmod("set_id", "ways")).alias("tile")
    assignments = pairs.select(
        tile, posexplode(array("leader", "set_id")).alias("size", "set_id")
    ).distinct()
    roles = [(col("size") == 0).alias("probe"), (col("size") == 1).alias("target")]
    return assignments.select(
        "tile",
        lit(0).alias("band"),
        "set_id",
        "size",
        col("set_id").alias("class"),
        *roles,
    )


def _build_candidate_tiles(
    followers: DataFrame, clusters: DataFrame, signatures: DataFrame, settings: Settings
) -> DataFrame:
    """Build tiles that pair each set (the probe) with all its candidates of a higher `rank` (the targets).

    Clusters are ranked by size, so the largest cluster in a hot bucket is never on the probe side.
    """
    sizes = clusters.groupBy(col("component").alias("class")).count()
    with_sizes = lookup_join(
        _with_cluster(followers.filter(col("sets") > 2), clusters),
        sizes,
        ["class"],
        "left",
    )
    rank = struct(coalesce("count", lit(1)).alias("size"), "class").alias("rank")
    by_bucket = _find_multi_cluster_groups(
        with_sizes.select(col("bucket").alias("key"), "band", "set_id", "cost", rank),
        "bucket",
    )
    by_prefix = _find_multi_cluster_groups(
        _build_rare_prefix_entries(
            by_bucket.select("set_id", "cost", "rank").distinct(), signatures
        ),
        "rarity",
    )
    entries = by_bucket.union(by_prefix)
    is_outranked = col("rank") < col("highest")

    cost_delta = when(
        is_outranked,
        when(col("way") == "bucket", col("total")).otherwise(-col("total")),
    )
    best_strategy = when(
        F.sum(cost_delta).over(Window.partitionBy("set_id")) > 0, "rarity"
    ).otherwise("bucket")
    return _assign_tiles(
        entries.withColumn("probe", is_outranked & (col("way") == best_strategy)),
        settings,
    )


def _find_multi_cluster_groups(entries: DataFrame, strategy: str) -> DataFrame:
    """Return the sets of each `key` that spans multiple clusters, with the key's `highest` rank and `total` cost.

    Keys with identical sets are merged into one `group`.
    """
    key_stats = entries.groupBy("key").agg(
        xxhash64(lit(strategy), bit_xor(xxhash64("set_id"))).alias("group"),
        F.min("rank").alias("lowest"),
        F.max("rank").alias("highest"),
        F.sum("cost").alias("total"),
    )
    candidates = lookup_join(
        entries,
        key_stats.filter(col("lowest") < col("highest")).drop("lowest"),
        ["key"],
    )
    grouped = candidates.groupBy(
        "group", "highest", "total", "set_id", "cost", "rank"
    ).agg(F.min("band").alias("band"))
    return stored(grouped.withColumn("way", lit(strategy)), f"{strategy}-groups")


def _build_rare_prefix_entries(sets: DataFrame, signatures: DataFrame) -> DataFrame:
    """Index `sets` by their prefix shingles (see `build_filter_prefixes`).

    An entry is dropped if the set's total weight rules out a match with every other set indexed under that shingle.
    """
    prefixes = lookup_join(
        signatures.select("set_id", "mass", "prefix"), sets, ["set_id"]
    ).dropDuplicates(["set_id"])
    entries = prefixes.select(
        *sets.columns, "mass", inline("prefix").alias("key", "reach")
    )
    weight_bounds = entries.groupBy("key").agg(
        F.min("mass").alias("lightest"),
        F.max("reach").alias("furthest"),
        count("mass").alias("sets"),
    )
    within_bounds = (col("reach") >= col("lightest")) & (col("mass") <= col("furthest"))
    candidates = lookup_join(
        entries, weight_bounds.filter(col("sets") > 1), ["key"]
    ).filter(within_bounds)
    return candidates.select("key", lit(0).alias("band"), *sets.columns)


def _assign_tiles(entries: DataFrame, settings: Settings) -> DataFrame:
    """Partition each group into a grid of tiles, replicating probes across a row and targets across a column."""
    grouped_probes = entries.filter("probe").groupBy("group")
    grids = grouped_probes.agg(
        F.min("rank").alias("lowest"),
        _num_splits(F.sum("cost"), settings).alias("rows"),
    )
    members = lookup_join(entries, grids, ["group"]).withColumn(
        "columns", _num_splits(col("total"), settings)
    )

    def replicate(partition_axis: str, replica_axis: str, probe: bool) -> Column:
        def assign_tile(index: Column) -> Column:
            position = (
                (pmod("set_id", partition_axis), index)
                if probe
                else (index, pmod("set_id", partition_axis))
            )
            return struct(
                xxhash64("group", *position).alias("tile"), lit(probe).alias("probe")
            )

        return transform(sequence(lit(0), col(replica_axis) - 1), assign_tile)

    probe_tiles = when(col("probe"), replicate("rows", "columns", probe=True))
    target_tiles = when(
        col("rank") > col("lowest"), replicate("columns", "rows", probe=False)
    )
    tiles = flatten(array_compact(array(probe_tiles, target_tiles)))
    assignments = members.select("band", "set_id", "rank.*", inline(tiles))
    roles = [bool_or("probe").alias("probe"), bool_or(~col("probe")).alias("target")]
    return assignments.groupBy("tile", "band", "set_id", "size", "class").agg(*roles)


def _verify_candidates(
    assignments: DataFrame, signatures: DataFrame, settings: Settings
) -> DataFrame:
    """Verify each tile's candidate pairs by exact similarity and return the edges `(a, b)` between clusters."""

    def find_edges(tile: pa.Table) -> pa.Table:
        data, offsets = string_bytes(tile["members"])
        jaccard = WeightedJaccard(
            data.view(MEMBER_DTYPE), np.diff(offsets) // MEMBER_DTYPE.itemsize
        )
        bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
        band = tile["band"][0].as_py()
        sizes, clusters, probes, targets = (
            tile[name].to_numpy() for name in ("size", "class", "probe", "target")
        )
        ranks = np.argsort(np.lexsort((clusters, sizes)))

        def get_candidate_mask(probe: int) -> np.ndarray:
            """Select higher-ranked targets that share a bucket with `probe`, skipping pairs an earlier band covers."""
            matches = bands == bands[probe]
            return (
                targets
                & (ranks > ranks[probe])
                & matches.any(axis=1)
                & ~matches[:, :band].any(axis=1)
            )

        edges = np.array(
            list(
                jaccard.links(clusters, probes, get_candidate_mask, settings.threshold)
            ),
            np.int64,
        )
        return pa.table(
            {"a": edges.reshape(-1, 2)[:, 0], "b": edges.reshape(-1, 2)[:, 1]}
        )

    candidates = lookup_join(
        signatures, assignments.select("set_id").distinct(), ["set_id"], "left_semi"
    )
    sets = candidates.select("set_id", "bands", "members").dropDuplicates(["set_id"])
    return (
        salted_join(assignments, sets, ["set_id"])
        .groupBy("tile")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )


def _num_splits(cost: Column, settings: Settings) -> Column:
    return ceil(cost / settings.tile_shingles)


def _with_cluster(
    df: DataFrame, components: DataFrame, of: str = "set_id"
) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", of), [of], "left")
    return joined.withColumn("class", coalesce("component", of)).drop("component")
