import math

import numpy as np
import pytest

from closingbell.llm.randomness import Streams
from closingbell.llm.seating import LogStirling, sample_table_counts

NUM_SAMPLES = 5000


@pytest.fixture(scope="module", params=[0.1, 0.5, 0.9, 0.97])
def by_recurrence(request) -> LogStirling:
    return LogStirling(request.param, tabulated=1500)


def test_stirling_numbers_sum_over_all_seatings():
    # Four customers split across two tables in four ways as 3 + 1 and three ways as 2 + 2.
    assert 6 * np.exp(LogStirling(0.3)(np.array([4]), 2)) == pytest.approx(
        4 * 0.7 * 1.7 + 3 * 0.7 * 0.7
    )


@pytest.mark.parametrize("customers", [60, 257, 1500])
def test_integral_matches_recurrence(by_recurrence, customers):
    tables = np.arange(1, customers + 1)
    integrated = LogStirling(by_recurrence.discount, tabulated=1)(
        np.array(customers), tables
    )
    assert integrated == pytest.approx(
        by_recurrence(np.array(customers), tables), abs=1e-8
    )


@pytest.mark.parametrize("customers", [10**5, 10**12])
def test_integral_satisfies_recurrence_for_large_customer_counts(customers):
    stirling = LogStirling(0.9)
    tables = np.geomspace(2, 90_000, 30).astype(np.int64)
    existing_table_term = stirling(customers, tables) + np.log(customers - 0.9 * tables)
    expected = np.logaddexp(
        stirling(customers, tables - 1), existing_table_term
    ) - math.log(customers)
    assert stirling(customers + 1, tables) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("customers", [2, 3, 30, 256, 257, 513, 1500])
def test_table_counts_follow_conditional_distribution(by_recurrence, customers):
    counts = np.arange(1, customers + 1)
    stirling = LogStirling(by_recurrence.discount)
    for table_weight in (1e-6, 0.05, 2.0, 40.0, 1000.0, 1e5):
        log_weights = by_recurrence(np.array(customers), counts) + counts * np.log(
            table_weight
        )
        probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
        mean = probs @ counts
        std = math.sqrt(probs @ (counts - mean) ** 2)
        samples = sample_table_counts(
            np.full(NUM_SAMPLES, customers),
            np.full(NUM_SAMPLES, table_weight),
            stirling,
            Streams(np.arange(NUM_SAMPLES)),
        )
        assert 1 <= samples.min() and samples.max() <= customers
        assert samples.mean() == pytest.approx(mean, abs=0.05 * std + 0.01)
        assert samples.std() == pytest.approx(std, rel=0.15, abs=0.05)
        observed = np.bincount(samples, minlength=customers + 1)[1:] / NUM_SAMPLES
        assert abs(np.cumsum(observed - probs)).max() < 2 / math.sqrt(NUM_SAMPLES)


def test_samples_are_independent_of_batching_and_tabulation_limit(by_recurrence):
    rng = np.random.default_rng(0)
    customers = rng.integers(0, 1500, 400)
    table_weights = rng.lognormal(4, 3, 400)
    streams = Streams(np.arange(400))
    all_samples = sample_table_counts(customers, table_weights, by_recurrence, streams)
    subset = rng.permutation(400)[:150]
    subset_samples = sample_table_counts(
        customers[subset],
        table_weights[subset],
        LogStirling(by_recurrence.discount, tabulated=1),
        streams[subset],
    )
    assert (subset_samples == all_samples[subset]).all()


@pytest.mark.parametrize("shape", [0.3, 4.0, 1e6])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = Streams(np.arange(200_000)).gamma(np.full(200_000, shape))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.03)
