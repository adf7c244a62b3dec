"""A hierarchical Pitman-Yor bigram language model, fitted by distributed Gibbs sampling.

In the Chinese restaurant representation, each context word u has a restaurant, and every occurrence of a word w
after u is a customer served dish w. Each table contributes one customer to a parent restaurant shared by all
contexts, whose base distribution is uniform over the V known words and one unknown. With c for customer counts
and t for table counts,

    P(w | u) = (c_uw - d * t_uw + (strength + d * t_u) * P(w)) / (strength + c_u)

and likewise for P(w) in the parent. A restaurant's dishes are coupled only through t_u. One auxiliary gamma
variable per restaurant, sampled given t_u, makes them conditionally independent, so a sweep resamples them in
parallel. Each sweep uses the parent probabilities from the previous sweep, then resamples the parent.

Word pairs are partitioned into cells, and per-word totals are stored in word partitions. During a sweep, a cell
exchanges messages only for the words in its pairs. Pairs that occur once always have one table and are skipped.
Every draw is seeded by its word or pair, so the result is independent of the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closingbell.llm.exchange import (
    MESSAGE_SCHEMA,
    RoutedMessages,
    Inbox,
    group_by_node,
    build_message_rows,
    read_replies,
)
from closingbell.llm.packing import Columns, pack, unpack
from closingbell.llm.randomness import Streams
from closingbell.llm.seating import LogStirling, sample_table_counts
from closingbell.llm.tables import stored
from closingbell.llm.vocabulary import WordPartitioner, WordList

# A cell emits three kinds of row: a `report` per word partition, its `tables`, and initially its repeated `pairs`.
_CELL_SCHEMA = f"{MESSAGE_SCHEMA}, kind string"
_WORD_PARTITION_SCHEMA = "to bigint, words binary, known bigint, customers bigint, tables bigint, parent_tables bigint"
_TABLE_COUNT_FIELDS = ("tables", "served", "parent_tables")
# Random stream IDs, one for each sampling step of a sweep.
_OPENNESS, _TABLES, _PARENT_OPENNESS, _PARENT_TABLES = range(4)


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters: a discount between 0 and 1 and a positive strength."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self,
        discounted_count: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
        base_prob: np.ndarray,
    ) -> np.ndarray:
        """Return a dish's predictive probability from its discounted count, restaurant totals and base probability."""
        return (
            discounted_count + (self.strength + self.discount * tables) * base_prob
        ) / (self.strength + customers)

    def draw_openness(self, tables: np.ndarray, rng: Streams) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable given its table count.

        Multiplying it by a dish's base probability gives that dish's new-table weight.
        """
        return self.discount * rng.gamma(self.strength / self.discount + tables)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: the priors, the number of burn-in sweeps and the number of samples to average."""

    contexts: Prior = Prior(0.9, 20.0)
    parent: Prior = Prior(0.7, 100.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.samples < 1:
            raise ValueError("At least one sample is needed")

    def streams(self, hashes: np.ndarray, sweep: int, stream_id: int) -> Streams:
        return Streams(hashes).branch(self.seed, sweep, stream_id)


@dataclass(frozen=True)
class SeatingTotals:
    """Global counts of distinct training words, training tokens, context restaurant tables and parent tables."""

    known: int
    customers: int
    tables: int
    parent_tables: int

    def parent_probabilities(
        self, parent_customers: np.ndarray, parent_tables: np.ndarray, prior: Prior
    ) -> np.ndarray:
        discounted_count = parent_customers - prior.discount * parent_tables
        return prior.predict(
            discounted_count, self.tables, self.parent_tables, 1 / (self.known + 1)
        )


@dataclass(frozen=True)
class SeatingState:
    """One state of the sampler, backed by materialized DataFrames.

    `homes` holds the word partitions. For each word they store the `customers` and `tables` of its own restaurant,
    the number of tables where it is `served` (its customer count in the parent), and its `parent_tables`.
    """

    cells: DataFrame
    homes: DataFrame
    totals: SeatingTotals


def sample_seatings(
    pairs: DataFrame,
    vocab_partitions: DataFrame,
    partitioner: WordPartitioner,
    config: SamplerConfig,
) -> list[SeatingState]:
    """Run the Gibbs sampler and return the states after burn-in.

    `pairs` holds messages of word pairs with their `customers` counts. Every word must occur equally often as a
    context and as a dish, which holds when the end token also starts each text.
    """

    def route_reports(cells: DataFrame) -> RoutedMessages:
        return partitioner.network.deliver(_filter_by_kind(cells, "report"))

    cells = stored(
        partitioner.network.deliver(pairs)
        .at_homes()
        .applyInArrow(_make_cell_counter(partitioner), _CELL_SCHEMA),
        "word-pairs",
    )
    repeated_pairs = _filter_by_kind(cells, "pairs")
    seatings = [
        SeatingState(
            cells,
            *_resample_parent(route_reports(cells), vocab_partitions, None, 0, config),
        )
    ]
    for sweep in range(1, config.burn_in + config.samples + 1):
        previous = seatings[-1]
        cogrouped = group_by_node(repeated_pairs).cogroup(
            group_by_node(
                _build_cell_updates(
                    route_reports(previous.cells), previous, sweep, config
                )
            )
        )
        cells = stored(
            cogrouped.applyInArrow(
                _make_cell_resampler(partitioner, sweep, config), _CELL_SCHEMA
            ),
            "seating",
        )
        seatings.append(
            SeatingState(
                cells,
                *_resample_parent(
                    route_reports(cells), previous.homes, previous.totals, sweep, config
                ),
            )
        )
    return seatings[-config.samples :]


def lookup_pair_counts(
    requests: RoutedMessages, seatings: Sequence[SeatingState]
) -> DataFrame:
    """Look up each pair's `customers` count and how many `joined` an existing table, summed over `seatings`.

    Requests must include every training pair with its `customers` count, so the many singletons need not be stored.
    """

    def build_replies(messages: pa.Table, samples: pa.Table) -> pa.Table:
        inbox = Inbox(messages)
        customers = inbox.entries["customers"]
        joined = np.zeros_like(customers)
        is_repeated = customers > 1
        for sample in samples["parcel"]:
            joined[is_repeated] += customers[is_repeated] - unpack([sample])["tables"]
        return inbox.reply(customers=customers, joined=joined)

    table_counts = reduce(
        DataFrame.union,
        (_filter_by_kind(seating.cells, "tables") for seating in seatings),
    )
    return requests.back(
        requests.at_homes()
        .cogroup(group_by_node(table_counts))
        .applyInArrow(build_replies, MESSAGE_SCHEMA)
    )


def lookup_word_counts(
    requests: RoutedMessages, seatings: Sequence[SeatingState]
) -> DataFrame:
    """Look up each word's `customers` count and its table counts in each of the `seatings`."""

    def build_replies(messages: pa.Table, samples: pa.Table) -> pa.Table:
        inbox = Inbox(messages)
        states = [unpack([words]) for words in samples.sort_by("sample")["words"]]
        counts = {
            f"{name}_{sample}": state[name]
            for sample, state in enumerate(states)
            for name in _TABLE_COUNT_FIELDS
        }
        counts["customers"] = states[0]["customers"]
        return inbox.reply(
            **{name: column[inbox.entries["key"]] for name, column in counts.items()}
        )

    word_partitions = reduce(
        DataFrame.union,
        (
            seating.homes.withColumn("sample", lit(n))
            for n, seating in enumerate(seatings)
        ),
    )
    return requests.back(
        requests.at_homes()
        .cogroup(group_by_node(word_partitions))
        .applyInArrow(build_replies, MESSAGE_SCHEMA)
    )


def predict(
    pair_counts: Columns,
    word_counts: Columns,
    context_idx: np.ndarray,
    dish_idx: np.ndarray,
    totals: list[SeatingTotals],
    config: SamplerConfig,
) -> np.ndarray:
    """Return each pair's probability, averaged over the sampled seatings.

    `context_idx` and `dish_idx` are the indices of the pair's two words in `word_counts`.
    """
    prior = config.contexts
    customers = word_counts["customers"]
    # The prediction is linear in the pair count and the base probability, so compute each coefficient once per word.
    discounted_count = pair_counts["customers"] * (1 - prior.discount) + pair_counts[
        "joined"
    ] * (prior.discount / len(totals))
    mean_prob = discounted_count * prior.predict(1, customers, 0, 0)[context_idx]
    for sample, sample_totals in enumerate(totals):
        tables, parent_customers, parent_tables = (
            word_counts[f"{name}_{sample}"] for name in _TABLE_COUNT_FIELDS
        )
        base_prob = sample_totals.parent_probabilities(
            parent_customers, parent_tables, config.parent
        ) / len(totals)
        mean_prob += (
            prior.predict(0, customers, tables, 1)[context_idx] * base_prob[dish_idx]
        )
    return mean_prob


def _make_cell_counter(partitioner: WordPartitioner):
    def count_pairs(messages: pa.Table) -> pa.Table:
        """Aggregate a cell's pair counts and initialize each pair with one table."""
        inbox = Inbox(messages)
        pairs = {
            name: column[inbox.entries["customers"] > 1]
            for name, column in inbox.entries.items()
        }
        words = WordList(
            np.concatenate(partitioner.pairs(inbox.node, pairs["key"])),
            partitioner.network,
        )
        return _build_cell_report(
            inbox.node, words, pairs["customers"] - 1, "pairs", pack(**pairs)
        )

    return count_pairs


def _build_cell_updates(
    reports: RoutedMessages, previous: SeatingState, sweep: int, config: SamplerConfig
) -> DataFrame:
    """Reply to each cell's previous report with the hash, auxiliary variable and base probability of its words."""
    totals = previous.totals

    def build_replies(messages: pa.Table, partition: pa.Table) -> pa.Table:
        if not len(messages):
            return messages
        inbox = Inbox(messages)
        words = {
            name: column[inbox.entries["key"]]
            for name, column in unpack(partition["words"]).items()
        }
        auxiliary = config.contexts.draw_openness(
            words["tables"], config.streams(words["hash"], sweep, _OPENNESS)
        )
        base_prob = totals.parent_probabilities(
            words["served"], words["parent_tables"], config.parent
        )
        return inbox.reply(
            hash=words["hash"],
            openness=auxiliary.astype(np.float32),
            base=base_prob.astype(np.float32),
        )

    return reports.back(
        reports.at_homes()
        .cogroup(group_by_node(previous.homes))
        .applyInArrow(build_replies, MESSAGE_SCHEMA)
    )


def _make_cell_resampler(
    partitioner: WordPartitioner, sweep: int, config: SamplerConfig
):
    stirling = LogStirling(config.contexts.discount)

    def resample_cell(
        key: tuple, repeated_pairs: pa.Table, replies: pa.Table
    ) -> pa.Table:
        cell = key[0].as_py()
        pairs = unpack(repeated_pairs["parcel"])
        words = WordList(
            np.concatenate(partitioner.pairs(cell, pairs["key"])), partitioner.network
        )
        tables = customers = pairs["customers"]
        if len(customers):
            updates, (context_idx, dish_idx) = read_replies(replies), np.split(
                words.place, 2
            )
            new_table_weight = (
                updates["openness"][context_idx].astype(np.float64)
                * updates["base"][dish_idx]
            )
            rng = config.streams(updates["hash"], sweep, _TABLES)[context_idx].branch(
                updates["hash"][dish_idx]
            )
            tables = sample_table_counts(customers, new_table_weight, stirling, rng)
        return _build_cell_report(
            cell, words, customers - tables, "tables", pack(tables=tables)
        )

    return resample_cell


def _build_cell_report(
    cell: int, words: WordList, joined: np.ndarray, kind: str, cell_state: bytes
) -> pa.Table:
    """Build reports of the per-word `joined` counts for the word partitions, plus one row holding `cell_state`.

    `joined` counts the customers that joined an existing table instead of opening a new one.
    """
    sums = (
        np.bincount(indices, joined, len(words)).astype(np.int64)
        for indices in np.split(words.place, 2)
    )
    reports = words.send(
        cell, **dict(zip(("as_context", "as_dish"), sums, strict=True))
    )
    rows = pa.concat_tables([reports, build_message_rows([cell], cell, [cell_state])])
    return rows.append_column("kind", pa.array(["report"] * len(reports) + [kind]))


def _resample_parent(
    reports: RoutedMessages,
    word_partitions: DataFrame,
    previous_totals: SeatingTotals | None,
    sweep: int,
    config: SamplerConfig,
) -> tuple[DataFrame, SeatingTotals]:
    """Resample the parent's table counts from the cell reports. Initially, each word gets one parent table."""
    stirling, new_table_weight = LogStirling(config.parent.discount), None
    if previous_totals:
        shared_rng = config.streams(np.zeros(1, np.uint64), sweep, _PARENT_OPENNESS)
        new_table_weight = config.parent.draw_openness(
            np.array([previous_totals.parent_tables]), shared_rng
        ) / (previous_totals.known + 1)

    def update_partition(
        key: tuple, messages: pa.Table, partition: pa.Table
    ) -> pa.Table:
        words = unpack(partition["words"])
        customers = words["customers"]
        tables = customers.copy()
        parent_customers = customers.copy()
        if len(messages):
            joined_counts = Inbox(messages).entries
            tables[joined_counts["key"]] -= joined_counts["as_context"]
            parent_customers[joined_counts["key"]] -= joined_counts["as_dish"]
        parent_tables = np.minimum(parent_customers, 1)
        if new_table_weight is not None:
            rng = config.streams(words["hash"], sweep, _PARENT_TABLES)
            parent_tables = sample_table_counts(
                parent_customers,
                np.repeat(new_table_weight, len(parent_customers)),
                stirling,
                rng,
            )
        # Words that occur once are never resampled, so their hashes need not be stored on every sweep.
        hashes = np.where(customers > 1, words["hash"], 0)
        state = pack(
            hash=hashes,
            customers=customers,
            tables=tables,
            served=parent_customers,
            parent_tables=parent_tables,
        )
        counts = {
            "known": customers > 0,
            "customers": customers,
            "tables": tables,
            "parent_tables": parent_tables,
        }
        return pa.table(
            {
                "to": [key[0].as_py()],
                "words": [state],
                **{n: [int(v.sum())] for n, v in counts.items()},
            }
        )

    observation = Observation()
    names = list(SeatingTotals.__annotations__)
    updated = (
        reports.at_homes()
        .cogroup(group_by_node(word_partitions))
        .applyInArrow(update_partition, _WORD_PARTITION_SCHEMA)
    )
    word_partitions = stored(
        updated.observe(observation, *(F.sum(n).alias(n) for n in names)).select(
            "to", "words"
        ),
        "restaurants",
    )
    return word_partitions, SeatingTotals(
        *(observation.get[name] or 0 for name in names)
    )


def _filter_by_kind(cells: DataFrame, kind: str) -> DataFrame:
    return cells.filter(col("kind") == kind).drop("kind")
