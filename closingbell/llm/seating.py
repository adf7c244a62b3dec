"""Gibbs step for a Pitman-Yor Chinese restaurant process: sample the number of tables serving a dish.

Given the rest of the model, seating a dish's c customers at tables of sizes n_1 .. n_t has weight
`new_table_weight**t * prod((1 - d)(2 - d) .. (n_k - 1 - d))`, where d is the discount. Predictions depend on the
seating only through t, so all c customers are resampled at once by drawing t with probability proportional to
`S(c, t) * new_table_weight**t`. S is the generalized Stirling number, the sum of those products over all seatings.

Rejection sampling makes the draw exact for any customer count and requires only a few evaluations of S.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from closingbell.llm.randomness import Streams

# Most dishes have few customers, and for those a lookup table gives the same values faster than integration.
_MAX_TABULATED_CUSTOMERS = 512

# The contour leaves the saddle point in this direction and ends once the log integrand has dropped by _LOG_DECAY.
_CONTOUR_DIRECTION = np.exp(0.625j * np.pi)
_LOG_DECAY = 30
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)


class LogStirling:
    """Evaluates `log(S(c, t) / (c - 1)!)` for a fixed discount, or its least concave majorant in t.

    The recurrence preserves concavity once a row with at least d / (1 - d) customers is concave. The lookup table
    extends at least that far, so values beyond it equal their majorant.
    """

    def __init__(self, discount: float, tabulated: int = _MAX_TABULATED_CUSTOMERS):
        rows = [np.zeros(1)]
        while len(rows) < max(tabulated, discount / (1 - discount)) or not _is_concave(
            rows[-1]
        ):
            customers = len(rows)
            previous = rows[-1] - math.log(len(rows))
            join_terms = previous + np.log(
                customers - discount * np.arange(1, customers + 1)
            )
            rows.append(
                np.concatenate(
                    [
                        join_terms[:1],
                        np.logaddexp(join_terms[1:], previous[:-1]),
                        previous[-1:],
                    ]
                )
            )
        self.discount = discount
        self.tabulated = len(rows)
        self.table = np.concatenate(rows)
        self.bounds = np.concatenate([_concave_majorant(row) for row in rows])

    def __call__(
        self, customers: np.ndarray, tables: np.ndarray, bound: bool = False
    ) -> np.ndarray:
        customers, tables = np.broadcast_arrays(customers, tables)
        row = np.minimum(customers, self.tabulated)
        log_values = (self.bounds if bound else self.table).take(
            (row * (row - 1) >> 1) + tables - 1, mode="clip"
        )
        if (untabulated := customers > self.tabulated).any():
            log_values[untabulated] = self._integrate(
                customers[untabulated], tables[untabulated]
            )
        return log_values

    def _integrate(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Evaluate by Cauchy's integral formula, in constant time and to about ten digits.

        With w = 1 - (1 - z)**d, the coefficient of z**(c - 1) in `w**(t - 1) * (1 - z)**(d - 1)` is
        `S(c, t) * (t - 1)! * d**(t - 1) / (c - 1)!`. Any contour around 0 yields it. This one is parameterized by
        s = -log(z) and starts near the saddle point to avoid numerical cancellation.
        """
        discount = self.discount

        def log_integrand(s: np.ndarray) -> np.ndarray:
            log_one_minus_z = np.log(-np.expm1(-s))
            log_w = np.log(-np.expm1(discount * log_one_minus_z))
            return (
                (customers - 1) * s
                + (tables - 1) * log_w
                + (discount - 1) * log_one_minus_z
            )

        def is_past_saddle(s: np.ndarray) -> np.ndarray:
            table_size = discount / np.expm1(-discount * np.log1p(-np.exp(-s)))
            # Adding 3 keeps the contour away from the branch point at s = 0.
            return (tables - 1) * table_size + 3 < customers * np.expm1(s)

        start = _bisect(is_past_saddle, 1 / customers, np.log(customers) + 3, steps=32)
        log_peak = log_integrand(start)
        max_distance = np.pi / _CONTOUR_DIRECTION.imag

        def has_decayed(distance: np.ndarray) -> np.ndarray:
            return (
                log_integrand(start + distance * _CONTOUR_DIRECTION).real
                < log_peak - _LOG_DECAY
            )

        contour = (
            _bisect(
                has_decayed, 1 / customers, np.full(len(start), max_distance), steps=9
            )
            * _CONTOUR_DIRECTION
        )
        terms = np.exp(
            log_integrand(start + np.outer(_NODES + 1, contour / 2)) - log_peak
        )
        integral = ((_WEIGHTS[:, None] * terms).sum(axis=0) * contour).imag / (
            2 * np.pi
        )
        log_factorials = np.fromiter(map(math.lgamma, tables), float)
        return (
            log_peak
            + np.log(integral)
            - log_factorials
            - (tables - 1) * math.log(discount)
        )


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    stirling: LogStirling,
    rng: Streams,
) -> np.ndarray:
    """Sample a table count for each dish, given its customer count, new-table weight and random stream.

    Uses adaptive rejection sampling. A line through two adjacent points of the concave majorant bounds all log
    weights from above. The envelope consists of two such lines, anchored on either side of the mode, and a
    rejected proposal becomes the new anchor for its side.
    """
    tables, pending, attempt = (
        np.minimum(customers, 1),
        np.flatnonzero(customers > 1),
        0,
    )
    new_table_weight = np.maximum(new_table_weight, 1e-300)
    log_new_table_weight = np.log(new_table_weight)

    def log_weight(counts: np.ndarray, bound: bool = False) -> np.ndarray:
        return (
            stirling(customers[pending], counts, bound)
            + counts * log_new_table_weight[pending]
        )

    def build_envelope(anchors: np.ndarray) -> _Envelope:
        at_anchor, at_next = log_weight(np.stack([anchors, anchors + 1]), bound=True)
        return _Envelope(
            at_anchor - (at_next - at_anchor) * anchors, at_next - at_anchor, anchors
        )

    mean, std = _estimate_mean_and_std(
        customers[pending], new_table_weight[pending], stirling.discount
    )
    anchors = np.clip(
        [mean - std - 0.5, mean + std + 1], 1, customers[pending] - 1
    ).astype(np.int64)
    envelope = build_envelope(anchors)
    while len(pending):
        attempt += 1
        attempt_rng = rng[pending].branch(attempt)
        tables[pending], log_bound = _sample_from_envelope(
            envelope, customers[pending], attempt_rng.branch(0)
        )
        rejected = np.flatnonzero(
            np.log(attempt_rng.branch(1).uniform())
            > log_weight(tables[pending]) - log_bound
        )
        pending, pending_envelope = pending[rejected], _Envelope(
            *(field[:, rejected] for field in envelope)
        )
        envelope = _tighten_envelope(
            pending_envelope,
            build_envelope(np.minimum(tables[pending], customers[pending] - 1)),
        )
    return tables


class _Envelope(NamedTuple):
    """Secant lines through the concave majorant at `anchors` and `anchors + 1`.

    With two lines per dish, row 0 is the left line and row 1 is the right.
    """

    offsets: np.ndarray
    slopes: np.ndarray
    anchors: np.ndarray


def _tighten_envelope(envelope: _Envelope, new_lines: _Envelope) -> _Envelope:
    """Replace the left line where the new line has a positive slope, and the right line otherwise."""
    replace_mask = np.stack([new_lines.slopes > 0, new_lines.slopes <= 0])
    envelope = _Envelope(
        *(
            np.where(replace_mask, new, old)
            for new, old in zip(new_lines, envelope, strict=True)
        )
    )
    return _Envelope(
        *(
            np.where(envelope.anchors[0] > envelope.anchors[1], field[::-1], field)
            for field in envelope
        )
    )


def _sample_from_envelope(
    envelope: _Envelope, max_tables: np.ndarray, rng: Streams
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a proposal in 1 .. `max_tables` from the piecewise log-linear envelope; return it and its log weight."""
    offsets, slopes, anchors = envelope
    intersection = (offsets[1] - offsets[0]) / np.maximum(slopes[0] - slopes[1], 1e-100)
    # Lines often intersect exactly at an integer; the epsilon keeps rounding error from deciding its side.
    split = np.clip(intersection + 0.001, *anchors).astype(np.int64)
    lows = np.stack([np.ones_like(split), split + 1])
    highs = np.stack([split, max_tables])
    peaks = np.where(slopes > 0, highs, lows)
    sizes = highs - lows + 1
    rates = -np.maximum(abs(slopes), 1e-100)
    truncation_factors = np.expm1(rates * sizes)
    log_masses = offsets + slopes * peaks + np.log(truncation_factors / np.expm1(rates))

    on_right = np.log(rng.branch(0).uniform()) > -_softplus(
        log_masses[1] - log_masses[0]
    )
    line_idx = on_right * len(max_tables) + np.arange(len(max_tables))
    offset, slope, peak, size, rate = (
        values.take(line_idx) for values in (offsets, slopes, peaks, sizes, rates)
    )
    steps = np.minimum(
        np.log1p(rng.branch(1).uniform() * truncation_factors.take(line_idx)) / rate,
        size - 1,
    )
    proposal = peak + np.where(slope > 0, -1, 1) * steps.astype(np.int64)
    return proposal, offset + slope * proposal


def _estimate_mean_and_std(
    customers: np.ndarray, new_table_weight: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and standard deviation of the table count.

    The numbers of tables of each size behave like independent Poisson counts whose means have the generating
    function `new_table_weight * (1 - (1 - z)**d) / d`. Newton's method finds the log odds of the z at which the
    expected customer count matches the observed one.
    """
    target = np.log(customers) - np.log(new_table_weight)
    log_odds = np.maximum(target, target / (1 - discount))
    precision = np.minimum(np.minimum(new_table_weight, customers), 1e9)
    active = np.arange(len(log_odds))
    while len(active):
        log_z = -_softplus(-log_odds[active])
        step = (
            discount * log_z + (1 - discount) * log_odds[active] - target[active]
        ) / (1 - discount * np.exp(log_z))
        log_odds[active] -= step
        active = active[abs(step) * precision[active] > 0.2]
    mean = new_table_weight * -np.expm1(-discount * _softplus(log_odds)) / discount
    explained_variance = customers * np.exp(-_softplus(log_odds + math.log(discount)))
    return 1 + mean * (1 - 1 / customers), np.sqrt(
        np.maximum(mean - explained_variance, 0)
    )


def _softplus(values: np.ndarray) -> np.ndarray:
    """Compute `log(1 + exp(x))` without overflow, using functions that NumPy vectorizes (unlike `logaddexp`)."""
    return np.maximum(values, 0) + np.log1p(np.exp(-abs(values)))


def _is_concave(values: np.ndarray) -> bool:
    return not (np.diff(values, 2) > 0).any()


def _concave_majorant(values: np.ndarray) -> np.ndarray:
    """Return the least concave majorant of `values` by interpolating linearly across non-concave regions."""
    vertices = indices = np.arange(len(values))
    while (
        is_convex := np.diff(np.diff(values[vertices]) / np.diff(vertices)) > 0
    ).any():
        vertices = np.delete(vertices, np.flatnonzero(is_convex) + 1)
    return np.interp(indices, vertices, values[vertices])


def _bisect(
    predicate: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Bisect on a log scale and return a positive value just above the point where `predicate` becomes true."""
    for _ in range(steps):
        middle = np.sqrt(low * high)
        satisfied = predicate(middle)
        low = np.where(satisfied, low, middle)
        high = np.where(satisfied, middle, high)
    return high
