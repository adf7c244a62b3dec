"""Linear-chain conditional random fields: batched forward-backward inference and training."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from closingbell.llm.ragged import lengths_to_offsets

_MIN_LANE_LENGTH = 32


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    `scores[i, y]` is the log-potential of label `y` at position `i` of the concatenated sequences, which have
    the given `lengths`. `transitions[x, y]` is the log-potential of `y` following `x`.
    """
    potentials = np.ascontiguousarray(scores.T)
    potentials = np.exp(potentials - potentials.max(axis=0))
    transition_potentials = np.exp(transitions - transitions.max()).astype(scores.dtype)
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[lengths_to_offsets(lengths)] = True

    forward = potentials * _compute_forward_messages(
        potentials, transition_potentials.T, is_boundary[:-1]
    )
    backward = _compute_forward_messages(
        potentials[:, ::-1], transition_potentials, is_boundary[:0:-1]
    )[:, ::-1]
    marginals = forward * backward
    marginals /= marginals.sum(axis=0)

    prev_beliefs = forward[:, :-1]
    next_beliefs = (potentials * backward)[:, 1:]
    edge_weights = ~is_boundary[1:-1] / (
        prev_beliefs * (transition_potentials @ next_beliefs)
    ).sum(axis=0)
    return marginals.T, transition_potentials * (
        (prev_beliefs * edge_weights) @ next_beliefs.T
    )


def fit_crf(
    emission_fn: Callable[[np.ndarray], np.ndarray],
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
    labels: np.ndarray,
    lengths: np.ndarray,
    steps: int,
    rate: float = 0.1,
    l2_penalty: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the L2-regularized conditional log-likelihood of `labels` with Adam; return weights and transitions.

    Given the positions-by-features matrix X, `emission_fn(weights)` is X @ weights and `gradient_fn(residuals)` is
    X.T @ residuals. `shape` is (num_features, num_labels). With no training examples, all parameters remain 0.
    """
    num_features, num_labels = shape
    one_hot = np.eye(num_labels)[labels]
    has_previous = np.ones(len(labels) + 1, bool)
    has_previous[lengths_to_offsets(lengths)] = False
    observed_counts = (
        one_hot[:-1][has_previous[1:-1]].T @ one_hot[1:][has_previous[1:-1]]
    )

    params, first_moment, second_moment = np.zeros(
        (3, num_features + num_labels, num_labels)
    )
    for step in range(1, steps + 1):
        marginals, expected_counts = forward_backward(
            emission_fn(params[:num_features]), params[num_features:], lengths
        )
        gradient = (
            np.vstack(
                [gradient_fn(one_hot - marginals), observed_counts - expected_counts]
            )
            - l2_penalty * params
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        bias_correction = 1 - 0.9**step
        params += (
            rate
            * (1 - (step - 1) / steps)
            * first_moment
            / (np.sqrt(second_moment * bias_correction) + 1e-8)
        )
    return params[:num_features].astype(np.float32), params[num_features:].astype(
        np.float32
    )


def _compute_forward_messages(
    potentials: np.ndarray, transition_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the forward message into each position, shaped (labels, positions). `is_start` marks sequence starts.

    Positions are split into equal-length lanes processed in lockstep, so one long sequence needs no more NumPy calls
    than many short ones. Each lane starts from an initial guess and is recomputed until its input message matches
    the previous lane's output. The effect of the guess decays quickly, so this usually converges in two passes.
    """
    num_labels, num_positions = potentials.shape
    lane_length = max(math.isqrt(num_positions) // 4, _MIN_LANE_LENGTH)
    num_lanes = -(-num_positions // lane_length)
    padding = (0, num_lanes * lane_length - num_positions)
    potentials = np.pad(potentials, ((0, 0), padding), constant_values=1).reshape(
        num_labels, num_lanes, lane_length
    )
    is_start = np.pad(is_start, padding, constant_values=True).reshape(
        num_lanes, lane_length
    )

    messages = np.empty_like(potentials)
    lane_inputs = np.ones((num_labels, num_lanes + 1), potentials.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        step_buffers = np.ascontiguousarray(
            potentials[:, stale_lanes].transpose(2, 0, 1)
        )
        message = lane_inputs[:, stale_lanes]
        for step_buffer, reset_mask in zip(
            step_buffers, is_start[stale_lanes].T, strict=True
        ):
            message = np.where(reset_mask, 1, message)
            belief = message * step_buffer
            step_buffer[:] = message
            message = transition_potentials @ (belief / belief.sum(axis=0))
        messages[:, stale_lanes] = step_buffers.transpose(1, 2, 0)
        changed = (
            abs(message - lane_inputs[:, stale_lanes + 1])
            > 64 * np.finfo(message.dtype).eps * message
        ).any(axis=0)
        lane_inputs[:, stale_lanes + 1] = message
        stale_lanes = stale_lanes[changed & (stale_lanes + 1 < num_lanes)] + 1
    return messages.reshape(num_labels, -1)[:, :num_positions]
