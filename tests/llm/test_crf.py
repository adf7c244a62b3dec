from itertools import pairwise, product

import numpy as np

from closingbell.llm.crf import fit_crf, forward_backward


def brute_force_expectations(scores, transitions):
    """Compute one chain's marginals and expected transition counts by enumerating all label sequences."""
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    total_weight = 0.0
    for labels in product(range(len(transitions)), repeat=len(scores)):
        weight = np.exp(
            scores[range(len(scores)), labels].sum()
            + sum(transitions[pair] for pair in pairwise(labels))
        )
        total_weight += weight
        marginals[range(len(scores)), labels] += weight
        for pair in pairwise(labels):
            transition_counts[pair] += weight
    return marginals / total_weight, transition_counts / total_weight


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.append(rng.integers(0, 6, 40), 0)
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected = [
        brute_force_expectations(chain, transitions)
        for chain in np.split(scores, lengths.cumsum())
        if len(chain)
    ]
    marginals, transition_counts = forward_backward(scores, transitions, lengths)
    assert np.allclose(
        marginals, np.vstack([chain_marginals for chain_marginals, _ in expected])
    )
    assert np.allclose(
        transition_counts, sum(chain_counts for _, chain_counts in expected)
    )


def test_evidence_propagates_along_long_chain_with_strong_self_transitions():
    scores = np.zeros((5000, 2))
    self_transition_score = 9.0
    scores[0, 1] = 50
    marginals, _ = forward_backward(
        scores, self_transition_score * np.eye(2), np.array([5000])
    )
    assert np.allclose(
        marginals[:, 1],
        0.5 + 0.5 * np.tanh(self_transition_score / 2) ** np.arange(5000),
    )


def test_fit_recovers_transition_and_emission_log_odds():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(20_000) < 0.1) % 2
    features = np.eye(2)[labels ^ (rng.random(len(labels)) < 0.2)]
    weights, transitions = fit_crf(
        features.dot, features.T.dot, (2, 2), labels, np.full(200, 100), steps=200
    )
    # Only contrasts are identifiable, since a constant can shift between a label's weights and its transitions.
    contrast = np.eye(2) - 0.5
    assert abs((contrast * transitions).sum() - np.log(9)) < 0.1
    assert abs((contrast * weights).sum() - np.log(4)) < 0.1
