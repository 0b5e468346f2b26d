"""Tests for the window network against a per-word float64 reference, and for word hashing."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import window_network as wn
from sunledger.llm.word_hashes import hash_vocabulary

BASE = wn.MIN_BRANCHES


def get_tree_path(word_id: int) -> list[tuple[int, int, int]]:
    """Return (node, digit prefix, next digit) for each level of the hierarchical softmax tree."""
    top = word_id // BASE**2
    middle = word_id // BASE % BASE
    last = word_id % BASE
    return [
        (0, 0, top),
        (1 + top, top, middle),
        (1 + BASE + word_id // BASE, word_id // BASE, last),
    ]


def compute_expected_log_probabilities(weights, counts, stream) -> list[float]:
    words, positions, nodes, outputs = wn._unpack_weights(weights, BASE)
    branch_counts = [
        (counts + 0.5).reshape(BASE**level, BASE, -1).sum(axis=2) for level in range(3)
    ]
    result = []
    for index in np.flatnonzero(stream):
        context = sum(
            words[stream[index + k]] @ m for k, m in zip([-2, -1, 1, 2], positions)
        )
        probability = 1.0
        for level, (node, prefix, digit) in enumerate(get_tree_path(stream[index])):
            logits = np.tanh(context + nodes[node]) @ outputs[level]
            scores = branch_counts[level][prefix] * np.exp(logits.clip(-30, 30))
            probability *= scores[digit] / scores.sum()
        result.append(math.log(probability))
    return result


def make_random_case(n_targets: int, weight_std: float = 0.3):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, weight_std, len(wn.init_weights(0))).astype(np.float32)
    ids = rng.choice(rng.integers(1, BASE**3, 300), n_targets - wn.CONTEXT_RADIUS)
    stream, _ = wn.pad_with_boundary_ids(ids, (np.arange(len(ids)) > 5).astype(int))
    return weights, rng.integers(100, size=BASE**3), stream


@pytest.mark.parametrize("spread, tolerance", [(0.3, 1e-4), (3.0, 1e-2)])
def test_log_probabilities_match_reference_forward_pass(spread, tolerance):
    weights, counts, stream = make_random_case(wn.BATCH_SIZE + 77, spread)
    actual = wn.WindowNetwork(weights, counts).log_probabilities(stream)[
        stream != wn.BOUNDARY_ID
    ]
    expected = compute_expected_log_probabilities(
        weights.astype(np.float64), counts, stream
    )
    assert actual == pytest.approx(expected, abs=tolerance)


@pytest.mark.parametrize("n_targets", [40, wn.BATCH_SIZE])
def test_training_step_matches_numerical_gradient_in_every_layer(n_targets):
    weights, counts, stream = make_random_case(n_targets)
    initial_weights = weights.astype(np.float64)
    wn.WindowNetwork(weights, counts).learn(stream)

    rates = np.full(len(weights), wn.MATRIX_RATE / wn.BATCH_SIZE)
    word_rates, _, node_rates, _ = wn._unpack_weights(rates, BASE)
    visited_nodes = [
        node
        for word in stream[wn.CONTEXT_RADIUS : -wn.CONTEXT_RADIUS]
        for node, *_ in get_tree_path(word)
    ]
    for table, used_rows in [(word_rates, stream), (node_rates, visited_nodes)]:
        for row, count in Counter(used_rows).items():
            table[row] = wn.ROW_RATE / (1 + count / 8)
    gradient = (weights - initial_weights) / rates

    words, positions, nodes, outputs = wn._unpack_weights(np.arange(len(weights)), BASE)
    for indices in (words, positions, *np.split(nodes, [1, 1 + BASE]), outputs):
        perturbation = np.zeros(len(weights))
        perturbation[indices] = np.random.default_rng(1).normal(0, 1e-5, indices.shape)
        log_prob_plus, log_prob_minus = (
            sum(
                compute_expected_log_probabilities(
                    initial_weights + sign * perturbation, counts, stream
                )
            )
            for sign in (1, -1)
        )
        assert gradient @ perturbation == pytest.approx(
            (log_prob_plus - log_prob_minus) / 2, rel=2e-3
        )


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é", max_size=20), unique=True))
def test_word_hashes_are_distinct_and_independent_of_batch(words):
    batch_hashes = hash_vocabulary(
        pa.array(["skipped", *words], pa.string())[1:]
    ).tolist()
    assert batch_hashes == [
        hash_vocabulary(pa.array([word, "other"]))[0] for word in words
    ]
    assert len(set(batch_hashes)) == len(words)


def test_similar_words_hash_uniformly_across_buckets():
    hashes = hash_vocabulary(
        pa.array([f"{'x' * (n % 14)}{n}" for n in range(1024 * 200)])
    )
    bucket_counts = np.bincount((hashes % 1024).astype(int))
    assert (
        len(set(hashes.tolist())) == len(hashes)
        and 130 < bucket_counts.min() < bucket_counts.max() < 270
    )
