"""Extraction of common factors from the daily returns of all stocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from closingbell.models.vectors import ReturnVectors
from closingbell.runtime import create_local_dataframe

# Factors with an explained share below this are discarded as floating-point noise.
_EPSILON = 1e-12


def compute_return_factors(fact: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute the leading right singular vectors of the stocks-by-dates return matrix and their explained shares.

    They are the eigenvectors of the dates-by-dates Gram matrix, which Spark aggregates in one pass over the
    stocks. Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    vectors = ReturnVectors.of(fact, keep_flat=True)
    num_dates = len(vectors.dates)
    gram = vectors.total((num_dates, num_dates), lambda block: block.T @ block)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    rows = []
    for factor, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1][:num_factors], eigenvectors.T[::-1], strict=False), 1
    ):
        if eigenvalue > _EPSILON * gram.trace():
            scores = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (factor, *entry, eigenvalue / gram.trace())
                for entry in zip(vectors.dates, scores, strict=True)
            ]
    return create_local_dataframe(
        fact.sparkSession,
        rows,
        "factor int, trade_date date, score double, explained_share double",
    )
