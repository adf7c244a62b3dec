"""Nearest-centroid classification of stocks into sectors by their returns.

The market component is removed from every stock's returns, and each sector is represented by the sum of its
members' residuals. Scoring is leave-one-out: a stock is subtracted from its own sector's sum before the
comparison, to avoid label leakage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, lit, sort_array, struct

from closingbell.marts.stocks import deduplicate_stock_sectors
from closingbell.models.vectors import ReturnVectors, split_batches, normalise_rows
from closingbell.runtime import checkpoint

_VectorExtractor = Callable[[pa.RecordBatch], np.ndarray]


def infer_sectors(
    fact: DataFrame, raw_sectors: DataFrame, sectors_per_pass: int = 1024
) -> DataFrame:
    """Return each stock's `known_sector` and its `predicted_sector`, the one with the most similar residual returns.

    Sectors are sent to tasks in batches of `sectors_per_pass`, so memory use is bounded for any number of sectors.
    """
    vectors = ReturnVectors.of(fact)
    extract_residuals = _make_residual_extractor(vectors)
    known_sectors = deduplicate_stock_sectors(
        raw_sectors.filter(col("sector_name") != "")
    )
    stocks = checkpoint(vectors.rows.join(known_sectors, "stock_code", "left"))
    sectors = _sum_residuals_by_sector(
        stocks.filter(isnotnull("sector")), extract_residuals
    )

    stocks = stocks.withColumns(
        {"predicted_sector": lit(None).cast("string"), "score": lit(float("-inf"))}
    )
    for sector_batch in batched(
        sectors.orderBy("sector").toLocalIterator(), sectors_per_pass
    ):
        stocks = checkpoint(
            _update_best_sector(stocks, sector_batch, extract_residuals)
        )
    return stocks.select(
        "stock_code", col("sector").alias("known_sector"), "predicted_sector"
    )


def _make_residual_extractor(vectors: ReturnVectors) -> _VectorExtractor:
    """Return a function that removes the market component from a batch's returns and scales them to unit length."""
    read_matrix = vectors.matrix_reader()
    market_vector = normalise_rows(
        vectors.total(
            (len(vectors.dates),), lambda block: normalise_rows(block).sum(axis=0)
        )
    )

    def extract_residuals(batch: pa.RecordBatch) -> np.ndarray:
        returns = read_matrix(batch)
        return normalise_rows(
            returns - np.outer(returns @ market_vector, market_vector)
        )

    return extract_residuals


def _sum_residuals_by_sector(
    labelled_stocks: DataFrame, extract_residuals: _VectorExtractor
) -> DataFrame:
    """Return each `sector` with its stock `count` and the sum of its stocks' residual vectors (`moves`)."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["sector"].dictionary_encode()
            residuals = extract_residuals(batch)
            sums = np.zeros((len(labels.dictionary), residuals.shape[1]))
            np.add.at(sums, labels.indices.to_numpy(), residuals)
            sector_indices, day_indices = np.indices(sums.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "sector": labels.dictionary.take(sector_indices),
                    "day": day_indices,
                    "move": sums.ravel(),
                }
            )

    partial_sums = labelled_stocks.mapInArrow(
        compute_partial_sums, "sector string, day bigint, move double"
    )
    daily_sums = partial_sums.groupBy("sector", "day").agg(F.sum("move").alias("move"))
    sector_sums = daily_sums.groupBy("sector").agg(
        sort_array(collect_list(struct("day", "move")))["move"].alias("moves")
    )
    return sector_sums.join(labelled_stocks.groupBy("sector").count(), "sector")


def _update_best_sector(
    stocks: DataFrame, sectors: Sequence[Row], extract_residuals: _VectorExtractor
) -> DataFrame:
    """Update `predicted_sector` and `score` wherever one of `sectors` scores higher than the current prediction."""
    sector_names = pa.array([row["sector"] for row in sectors])
    sector_sums = np.array([row["moves"] for row in sectors])
    sector_sizes = np.array([row["count"] for row in sectors])

    def update_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            residuals = extract_residuals(batch)
            scores = residuals @ normalise_rows(sector_sums).T

            sector_indices = (
                pc.index_in(batch["sector"], sector_names).fill_null(-1).to_numpy()
            )
            is_member = sector_indices >= 0
            label_indices = sector_indices[sector_indices >= 0]
            leave_one_out_scores = (
                residuals[is_member]
                * normalise_rows(sector_sums[label_indices] - residuals[is_member])
            ).sum(axis=1)
            scores[is_member, label_indices] = np.where(
                sector_sizes[label_indices] > 1, leave_one_out_scores, -np.inf
            )

            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            is_better = scores.max(axis=1) > columns["score"].to_numpy()
            best_match = {
                "predicted_sector": sector_names.take(scores.argmax(axis=1)),
                "score": scores.max(axis=1),
            }
            yield pa.record_batch(
                columns
                | {
                    name: pc.if_else(is_better, best_match[name], columns[name])
                    for name in best_match
                }
            )

    return stocks.mapInArrow(update_predictions, stocks.schema)
