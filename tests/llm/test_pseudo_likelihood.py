"""Test that the window network is a valid masked language model and learns corpus patterns."""

import math
import os
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from sunledger.llm import queries
from sunledger.llm.documents import WORD_PATTERN, read_table
from sunledger.llm.pseudo_likelihood import NUM_OOV_BUCKETS, score, train
from sunledger.llm.window_network import (
    DIGITS,
    MIN_BRANCHES,
    WindowNetwork,
    init_weights,
    pad_with_boundary_ids,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    collect_multiset,
    documents,
)

N_IDS = MIN_BRANCHES**DIGITS
OWN_IDS = N_IDS - NUM_OOV_BUCKETS - 1
N_WEIGHTS = len(init_weights(0))


def predict_middle_probabilities(
    network: WindowNetwork, left: int, right: int
) -> np.ndarray:
    trigrams = np.stack(
        [np.full(N_IDS, left), np.arange(N_IDS), np.full(N_IDS, right)], axis=1
    )
    padded_ids, positions = pad_with_boundary_ids(
        trigrams.ravel(), np.repeat(np.arange(N_IDS), 3)
    )
    return np.exp(network.log_probabilities(padded_ids)[positions[1::3]])


def test_masked_word_distribution_is_normalized_and_uses_bidirectional_context():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, N_WEIGHTS).astype(np.float32)
    network = WindowNetwork(weights, rng.integers(100, size=N_IDS))
    baseline, *variants = (
        predict_middle_probabilities(network, *pair)
        for pair in [(1, 2), (3, 2), (1, 3)]
    )
    for variant in variants:
        assert variant.sum() == pytest.approx(1, abs=1e-4)
        assert np.abs(variant - baseline).sum() > 0.1


def generate_markov_chain(rng: random.Random, n: int) -> list[str]:
    """Generate n words from a 40-state Markov chain with two transitions per state."""
    state = rng.randrange(40)
    return [f"w{(state := (3 * state + rng.choice([1, 8])) % 40)}" for _ in range(n)]


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark):
    rng = random.Random(0)
    model = train(
        documents(
            spark, [(n, " ".join(generate_markov_chain(rng, 400))) for n in range(1500)]
        )
    )
    held_out = [generate_markov_chain(rng, 100) for _ in range(10)]
    texts = [*held_out, *(rng.sample(words, len(words)) for words in held_out)]
    scored = score(documents(spark, list(enumerate(map(" ".join, texts)))), model)
    perplexity = [row.perplexity for row in scored.sort("doc_id").collect()]
    assert model.counts.sum() == 1500 * 400
    assert max(perplexity[:10]) < 5 and min(perplexity[10:]) > 40


def test_edge_case_rows_are_scored_in_full_and_independently(spark):
    docs = make_edge_case_documents(spark)
    model = train(docs)
    scored = score(docs, model)
    expected = Counter(
        (row[0], len(re.findall(WORD_PATTERN, row[1] or "")))
        for row in make_edge_case_rows()
    )
    assert collect_multiset(scored, "doc_id", "n_words") == expected
    assert collect_multiset(
        scored.filter("n_words = 0"), "log_likelihood", "perplexity"
    ) == {(0, None): 4}
    isolated = score(docs.filter("doc_id = 2"), model).first()
    assert tuple(isolated) == pytest.approx(
        tuple(scored.filter("doc_id = 2").first()), rel=1e-5
    )


def test_empty_corpus_yields_uniform_model(spark):
    model = train(documents(spark, []))
    assert score(documents(spark, []), model).isEmpty()
    scored = score(documents(spark, [(1, "two words")]), model).first()
    assert scored.log_likelihood == pytest.approx(-2 * math.log(N_IDS))


def test_sample_perplexity_beats_uniform_baseline(spark, sample_dir):
    scored = queries.language_model_scores(spark, sample_dir)
    assert 1 < scored.selectExpr("median(perplexity)").first()[0] < N_IDS / 4


def test_model_is_independent_of_partitioning_and_beats_unigram_baseline(
    spark, sample_dir
):
    docs = read_table(
        spark, os.path.join(os.path.dirname(sample_dir), "sf0.01"), "documents"
    )
    model = train(docs.repartition(16))
    assert np.array_equal(model.weights, train(docs.coalesce(1)).weights)
    context_score, unigram_score = (
        score(docs, variant).selectExpr("sum(log_likelihood) / sum(n_words)").first()[0]
        for variant in (model, replace(model, weights=init_weights(0)))
    )
    assert context_score - unigram_score > 0.15


def test_network_grows_with_vocabulary_size(spark):
    docs = documents(
        spark, [(n, " ".join(f"w{n}x{k}" for k in range(400))) for n in range(100)]
    )
    model = train(docs, min_count=1)
    assert len(model.words) == 40_000 and len(model.counts) == 35**3
    unigram_model = replace(model, weights=init_weights(0, 35))
    assert score(docs, unigram_model).first().perplexity == pytest.approx(
        (40_000 + 35**3 / 2) / 1.5, rel=1e-4
    )


@pytest.fixture(scope="module")
def large_vocabulary(spark):
    """Return word counts and a model for a synthetic corpus with more words than dedicated IDs."""
    counts = {f"common{n}": 4 for n in range(OWN_IDS)}
    counts |= {f"rare{n}": 1 + n % 3 for n in range(20_000)}
    words = list(Counter(counts).elements())
    random.Random(0).shuffle(words)
    texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ]
    return counts, train(documents(spark, list(enumerate(texts))))


def test_perplexity_increases_from_common_to_rare_to_unseen_words(
    spark, large_vocabulary
):
    _, model = large_vocabulary
    # The "xqzj" words are synthetic gibberish that does not occur in the training corpus.
    texts = [
        " ".join(f"{stem}{n}" for n in range(300))
        for stem in ("common", "rare", "xqzj")
    ]
    scored = score(documents(spark, list(enumerate(texts))), model)
    common, rare, unseen = (row.perplexity for row in scored.sort("doc_id").collect())
    assert common < rare < unseen


def test_scores_without_context_match_smoothed_unigram_model(spark, large_vocabulary):
    counts, model = large_vocabulary
    repeated_text = "rare2 common7 RARE2 unseen rare0 unseen"
    rows = [
        (1, repeated_text),
        (1, repeated_text),
        (1, "rare1"),
        (None, " ".join(counts)),
        (None, ""),
    ]
    # Each ID gets a pseudocount of 0.5, assigned to its vocabulary word or else to an unseen word.
    total = sum(counts.values()) + N_IDS / 2
    smoothed = {word: n + 0.5 * word.startswith("common") for word, n in counts.items()}
    expected = [
        sum(math.log(smoothed.get(word, 0.5) / total) for word in text.lower().split())
        for _, text in rows
    ]
    scored = score(
        documents(spark, rows), replace(model, weights=init_weights(0))
    ).collect()
    assert sorted(row.log_likelihood for row in scored) == pytest.approx(
        sorted(expected), rel=1e-5
    )
