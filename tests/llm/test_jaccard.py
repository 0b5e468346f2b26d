"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from functools import partial
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from sunledger.concurrency import run_concurrently
from sunledger.llm import jaccard, queries
from sunledger.llm.components import connected_components
from sunledger.llm.documents import WORD_PATTERN, read_table
from sunledger.llm.jaccard import JaccardJoin
from sunledger.llm.shingles import SimilarityConfig
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.corpora import (
    make_edge_case_documents,
    collect_multiset,
    run_reference_sql,
    documents,
    words,
)


def make_near_duplicates() -> list[tuple[int, str]]:
    """Build edited, truncated and shifted copies around the threshold, plus texts sharing a passage."""
    rng, texts = random.Random(2), []
    passage = words(rng, 40)
    for n_words, n_copies in [(8, 12), (30, 25), (60, 70), (200, 30)]:
        original = shifted = words(rng, n_words)
        for _ in range(n_copies):
            edited = original[: n_words - rng.choice([0, 0, 1, n_words // 6])]
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = words(rng, 1)[0]
            shifted = shifted[n_words // 15 :] + words(rng, n_words // 15)
            texts += [edited, shifted, passage + words(rng, rng.randrange(2, 20))]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def compute_expected_pairs(
    rows, config: SimilarityConfig
) -> dict[tuple[int, int], float]:
    def extract_shingles(text: str) -> set:
        tokens = re.findall(WORD_PATTERN, text)
        width = config.width
        return {
            tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
        }

    pairs = combinations([(doc_id, extract_shingles(text)) for doc_id, text in rows], 2)
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= config.percent * len(x | y)
    }


def compute_expected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_components_match_brute_force_without_broadcast(cramped_spark):
    rows = make_near_duplicates()
    expected = compute_expected_components(
        dict(rows), compute_expected_pairs(rows, SimilarityConfig())
    )
    with patch.object(jaccard, "MAX_BROADCAST_KEYS", 0):
        actual = JaccardJoin(documents(cramped_spark, rows)).components()
    assert dict(actual.select("doc_id", "component_id").collect()) == expected
    assert 20 < len(set(expected.values())) < len(rows) - 100


def test_links_and_degrees_match_brute_force(spark):
    rows = make_near_duplicates()
    config = SimilarityConfig(width=3, percent=70)
    pairs = compute_expected_pairs(rows, config)
    join = JaccardJoin(documents(spark, rows), config)
    degree = Counter(node for pair in pairs for node in pair)
    component = compute_expected_components(dict(rows), pairs)
    actual = collect_multiset(
        join.components(count_links=True), "doc_id", "component_id", "n_links"
    )
    assert actual == Counter(
        (doc_id, component[doc_id], degree[doc_id]) for doc_id, _ in rows
    )

    duplicates = {b for (_, b), score in pairs.items() if score == 1}
    expected_links = {
        pair: score for pair, score in pairs.items() if duplicates.isdisjoint(pair)
    }
    assert {
        (min(a, b), max(a, b)): score for a, b, score in join.links().collect()
    } == expected_links


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(3)
    original = words(rng, 150)
    edits = [(rng.randrange(150), rng.randrange(2), [f"edit{n}"]) for n in range(1500)]
    texts = [
        " ".join(original[:i] + new + original[i + n_deleted :])
        for i, n_deleted, new in edits
    ]
    with patch.object(jaccard, "overlaps", wraps=jaccard.overlaps) as spy:
        actual = JaccardJoin(documents(spark, list(enumerate(texts)))).components()
    assert collect_multiset(actual, "component_id") == {(0,): len(texts)}
    assert sum(call.args[0].count() for call in spy.call_args_list) < 4 * len(texts)


def test_templated_pages_yield_few_candidate_pairs_with_full_recall(spark):
    rng = random.Random(6)
    template = words(rng, 200)
    slot_values = [[rng.randrange(3) for _ in range(20)] for _ in range(1550)]
    slot_values += [
        [3] * n + values[n:] for n, values in zip([1, 3, 4, 4, 5] * 10, slot_values)
    ]
    texts = [
        " ".join(
            word + str(values[n // 10]) * (n % 10 == 5)
            for n, word in enumerate(template)
        )
        for values in slot_values
    ]
    # Each slot appears in 5 of the 196 shingles, so texts are similar if at most four slots differ.
    hamming_distances = (np.array(slot_values)[:, None] != np.array(slot_values)).sum(
        axis=2
    )
    expected = set(map(tuple, np.argwhere(np.triu(hamming_distances <= 4, 1)).tolist()))
    join = JaccardJoin(documents(spark, list(enumerate(texts))))
    with patch.object(join, "_verified", wraps=join._verified) as spy:
        assert {
            tuple(sorted(pair))
            for pair in collect_multiset(join.links(), "id_a", "id_b")
        } == expected
    assert (
        len(expected) >= 40 and spy.call_args.args[0].count() < 0.01 * 1600 * 1599 / 2
    )


def test_edge_cases_match_reference_sql(spark):
    docs = make_edge_case_documents(spark)
    actual = JaccardJoin(docs, SimilarityConfig(width=4, percent=85)).components()
    assert_same_rows(actual, run_reference_sql("near_duplicates", docs))


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "near_duplicates", read_table(spark, sample_dir, "documents")
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_finds_components_spanning_many_small_batches(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 90)
    edges = [*zip(nodes[:39], nodes[1:40]), *((nodes[40], leaf) for leaf in nodes[41:])]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    actual = connected_components(
        make_df(session, "a bigint, b bigint", edges), edges_at_once=4
    )
    expected = compute_expected_components(nodes, edges)
    assert collect_multiset(actual) == Counter(
        item for item in expected.items() if item[0] != item[1]
    )


def test_random_graph_components_match_union_find_across_batch_sizes(spark):
    def check_components(batch_size: int) -> None:
        rng = random.Random(batch_size)
        nodes = rng.sample(range(-500, 500), 40)
        edges = [tuple(rng.choices(nodes, k=2)) for _ in range(36)]
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        actual = connected_components(
            make_df(session, "a bigint, b bigint", edges), batch_size
        )
        expected = compute_expected_components(nodes, edges)
        assert collect_multiset(actual) == Counter(
            item for item in expected.items() if item[0] != item[1]
        )

    run_concurrently(
        spark, *[partial(check_components, batch_size) for batch_size in range(1, 9)]
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(percent=0)
