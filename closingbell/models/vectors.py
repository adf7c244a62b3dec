"""Daily return vectors and linear algebra helpers shared by the models.

The return matrix has one row per stock and stays distributed. Only sums over rows and fixed-size samples
are collected, so driver memory scales with the number of trade dates rather than the number of stocks.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, explode, size, struct

from closingbell.marts.prices import plausible_returns, collect_trade_dates
from closingbell.runtime import checkpoint_and_count

MIN_RETURNS = 60

_CHUNK_ROWS = 256

# Tasks call the NumPy helpers below. Pickle them by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ReturnVectors:
    """Sparse `dates` and `returns` arrays, one row per stock. Dense vectors span all `dates`, with 0 for missing returns."""

    rows: DataFrame
    dates: list[dt.date]
    stocks: int

    @classmethod
    def of(cls, fact: DataFrame, keep_flat: bool = False) -> ReturnVectors:
        """Build vectors for stocks with enough plausible returns, dropping all-zero ones unless `keep_flat` is set."""
        histories = (
            plausible_returns(fact)
            .groupBy("stock_code")
            .agg(
                collect_list(
                    struct(
                        "trade_date", col("change_rate").cast("double").alias("rate")
                    )
                ).alias("days"),
                bool_or(col("change_rate") != 0).alias("moved"),
            )
        )
        eligible = histories.filter(
            (size("days") >= MIN_RETURNS) & (col("moved") | keep_flat)
        )
        vectors_df, stock_count = checkpoint_and_count(
            eligible.select(
                "stock_code",
                col("days.trade_date").alias("dates"),
                col("days.rate").alias("returns"),
            )
        )
        return cls(
            vectors_df,
            collect_trade_dates(
                vectors_df.select(explode("dates").alias("trade_date"))
            ),
            stock_count,
        )

    def matrix_reader(self) -> Callable[[pa.RecordBatch | pa.Table], np.ndarray]:
        """Return an executor-side function that converts a batch of `rows` to a dense matrix."""
        calendar = np.array(self.dates, dtype="datetime64[D]")

        def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
            dates, returns = (
                pa.chunked_array(batch[name]).combine_chunks()
                for name in ("dates", "returns")
            )
            stock_idx = np.repeat(
                np.arange(len(dates)), dates.value_lengths().to_numpy()
            )
            matrix = np.zeros((len(dates), len(calendar)))
            matrix[
                stock_idx, np.searchsorted(calendar, dates.flatten().to_numpy(False))
            ] = returns.flatten().to_numpy()
            return matrix

        return to_matrix

    def total(
        self, shape: tuple[int, ...], block_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum `block_fn` over all row blocks of the matrix, first within each partition and then across partitions."""
        to_matrix = self.matrix_reader()

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(
                (block_fn(to_matrix(batch)) for batch in split_batches(batches)),
                np.zeros(shape),
            ).ravel()
            nonzero_idx = np.flatnonzero(partial_sum)
            yield pa.record_batch(
                {"cell": nonzero_idx, "value": partial_sum[nonzero_idx]}
            )

        partial_sums = self.rows.mapInArrow(sum_partition, "cell bigint, value double")
        sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(shape)
        total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        return total


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = _CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `max_rows`. Scoring a whole batch would use hundreds of MB."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm; rows with a near-zero norm are returned as zeros."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-12)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of each row's `k` highest scores, or all indices if there are fewer than `k`."""
    k = min(k, scores.shape[1])
    top_idx = np.empty((len(scores), k), int)
    for start in range(0, len(scores) if k else 0, _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        top_idx[chunk] = np.argpartition(scores[chunk], -k, axis=1)[:, -k:]
    return top_idx


def top_k_pairs(
    codes: pa.Array, peer_codes: pa.Array, similarity: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the `k` most similar `peer_codes` for each of `codes`, excluding self-matches."""
    codes, peer_codes = (
        pa.chunked_array(array).combine_chunks() for array in (codes, peer_codes)
    )
    self_idx = pc.index_in(codes, peer_codes).fill_null(-1).to_numpy()
    similarity[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
    top_idx = top_k_indices(similarity, k)
    stock_idx, candidate_idx = np.nonzero(top_idx != self_idx[:, None])
    peer_idx = top_idx[stock_idx, candidate_idx]
    return pa.record_batch(
        {
            "stock_code": codes.take(stock_idx),
            "peer_code": peer_codes.take(peer_idx),
            "similarity": similarity[stock_idx, peer_idx],
        }
    )
