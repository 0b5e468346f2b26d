"""Test the isolation forest, site priors and exact deduplication against pure-Python references."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from sunledger.llm.exact_dedup import find_exact_duplicates
from sunledger.llm.quality_rules import IsolationForest, QualityRulesConfig
from sunledger.llm.site_quality import MAX_STRENGTH, MIN_PRIOR, MIN_STRENGTH, classify
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    collect_multiset,
    documents,
    junk,
    make_labels_df,
    prose,
)


def average_path_length(n_rows: int) -> float:
    return 2 * sum(1 / k for k in range(1, n_rows)) - 2 * (n_rows - 1) / n_rows


def expected_path_length(point: tuple, rows: list[tuple], depth: int) -> float:
    """Compute the expected path length over all possible trees by enumerating every split."""
    split_axes = [
        axis for axis in range(len(point)) if len({row[axis] for row in rows}) > 1
    ]
    if not depth or not split_axes:
        return average_path_length(len(rows))
    total = 0.0
    for axis in split_axes:
        values = sorted({row[axis] for row in rows})
        for low, high in zip(values, values[1:]):
            child_rows = [
                row for row in rows if (row[axis] <= low) == (point[axis] <= low)
            ]
            probability = (high - low) / (values[-1] - values[0]) / len(split_axes)
            total += probability * (
                1 + expected_path_length(point, child_rows, depth - 1)
            )
    return total


def test_large_forest_converges_to_expected_scores():
    rows = [(0, 0), (0, 0), (1, 2), (2, 1), (3, 3), (4, 2), (30, 1), (2, -9)]
    sample = np.array(rows, float)
    forest = IsolationForest(
        sample, np.ones(len(rows)), QualityRulesConfig(n_trees=3000)
    )
    expected = [
        2 ** (-expected_path_length(row, rows, 3) / average_path_length(len(rows)))
        for row in rows
    ]
    assert forest.score(sample) == pytest.approx(expected, abs=0.01)


def compute_expected_strength(groups: dict, parent_rates: dict) -> float:
    n_rows = sum(map(len, groups.values()))
    ss_within = sum((x - fmean(group)) ** 2 for group in groups.values() for x in group)
    within_variance = ss_within / (n_rows - len(groups))
    ss_between = sum(
        len(group) * (fmean(group) - parent_rates[key]) ** 2
        for key, group in groups.items()
    )
    strength = within_variance * n_rows / (ss_between - within_variance * len(groups))
    assert MIN_STRENGTH < strength < MAX_STRENGTH
    return strength


def test_priors_shrink_paths_to_hosts_and_hosts_to_corpus_including_nulls(spark):
    # (good, bad) document counts per (host, path).
    label_counts = {
        ("a", "en"): (18, 2),
        ("a", None): (7, 3),
        ("b", "en"): (2, 12),
        ("b", "de"): (3, 6),
        (None, "en"): (4, 5),
        (None, None): (7, 2),
        ("alone", "en"): (0, 1),
    }
    path_labels = {
        site: [1] * good + [0] * bad for site, (good, bad) in label_counts.items()
    }
    examples = [(site, label) for site in path_labels for label in path_labels[site]]
    host_labels = {
        host: [label for site, label in examples if site[0] == host]
        for host, _ in path_labels
    }
    corpus_rate = fmean(label for _, label in examples)
    host_strength = compute_expected_strength(
        host_labels, dict.fromkeys(host_labels, corpus_rate)
    )
    host_rates_excluding_path = {
        site: (sum(host_labels[site[0]]) - sum(labels) + host_strength * corpus_rate)
        / (len(host_labels[site[0]]) - len(labels) + host_strength)
        for site, labels in path_labels.items()
    }
    path_strength = compute_expected_strength(path_labels, host_rates_excluding_path)

    rng = random.Random(0)
    rows = [
        (n, (prose if good else junk)(rng, 60), path, host)
        for n, ((host, path), good) in enumerate(examples)
    ]
    labels_df = make_labels_df(
        spark, [(n, label) for n, (_, label) in enumerate(examples)]
    )
    actual = classify(documents(spark, rows), labels_df).sort("doc_id").collect()
    for row, (site, label) in zip(actual, examples, strict=True):
        others_good = sum(path_labels[site]) - label
        n_others = len(path_labels[site]) - 1
        prior = (others_good + path_strength * host_rates_excluding_path[site]) / (
            n_others + path_strength
        )
        odds = prior / (1 - prior) * math.exp(row.evidence)
        assert MIN_PRIOR < prior < 1 - MIN_PRIOR
        assert (row.prior, row.quality) == pytest.approx((prior, odds / (1 + odds)))


def test_exact_duplicate_groups_match_reference(spark):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        content = re.sub("[ \t-\r]", "", text or "")
        groups[content].append((-len(text or ""), doc_id is None, doc_id))
    for content, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), not n, digest)
            for n, member_id in enumerate(ids)
        )
    assert (
        collect_multiset(
            find_exact_duplicates(make_edge_case_documents(spark)).drop("key")
        )
        == expected
    )
