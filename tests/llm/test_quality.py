"""Test rule statistics against brute force and evaluate both quality models on held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.llm import queries
from sunledger.llm.documents import WORD_PATTERN, read_table
from sunledger.llm.quality_rules import (
    IsolationForest,
    QualityRulesConfig,
    apply_rules,
    calibrate_threshold,
)
from sunledger.llm.site_quality import classify, estimate_prior_strength, parse_site
from tests.frames import make_df
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    collect_multiset,
    documents,
    junk,
    make_labels_df,
    prose,
)

EDGE_CASE_LABELS = [
    (1, 1),
    (1, 1),
    (2, 0),
    (2, 1),
    (3, 0),
    (None, 0),
    (4, None),
    (99, 1),
]


def compute_expected_statistics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_statistics_match_brute_force(cramped_spark):
    rng = random.Random(0)
    fragments = [*"ab#é🌞", " a", " b", "\n", "\n", "\r\n", "\x0b", " ", " <x> "]
    rows = [(n, "".join(rng.choices(fragments, k=n % 150))) for n in range(100, 700)]
    docs = make_edge_case_documents(cramped_spark).unionByName(
        documents(cramped_spark, rows), True
    )
    actual = apply_rules(docs, make_labels_df(cramped_spark, EDGE_CASE_LABELS))
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        (row[0], *compute_expected_statistics(row[1]))
        for row in make_edge_case_rows() + rows
    ]
    assert collect_multiset(actual, "doc_id", *columns) == Counter(expected)
    assert actual.filter("kept IS NULL OR kept AND base_failed").isEmpty()


@pytest.fixture(scope="module")
def half_labelled(spark):
    """Return documents and labels; every seventh document is junk and only even IDs are labelled."""
    rng = random.Random(1)
    rows = [
        (n, (prose if n % 7 else junk)(rng, rng.randrange(60, 200)))
        for n in range(1400)
    ]
    return documents(spark, rows), make_labels_df(
        spark, [(n, min(n % 7, 1)) for n in range(0, 1400, 2)]
    )


@pytest.mark.parametrize("judge", [apply_rules, classify])
def test_rejects_held_out_junk_and_keeps_prose(half_labelled, judge):
    held_out = judge(*half_labelled).filter("doc_id % 2 = 1")
    confusion = collect_multiset(held_out.select(F.col("doc_id") % 7 > 0, "kept"))
    assert confusion[True, True] >= 594 and confusion[False, False] >= 97


@pytest.mark.parametrize("query", [queries.rule_verdicts, queries.quality_scores])
def test_filters_low_quality_sample_documents(spark, sample_dir, query):
    labels_df = read_table(spark, sample_dir, "labels").select(
        "doc_id", F.col("quality").alias("good")
    )
    confusion = collect_multiset(
        query(spark, sample_dir).join(labels_df, "doc_id"), "good", "kept"
    )
    assert (
        confusion[0, False] > 4 * confusion[0, True]
        and confusion[1, True] > 6 * confusion[1, False]
    )


def test_only_fixed_rules_apply_without_labels(spark):
    docs = make_edge_case_documents(spark)
    empty_labels = make_labels_df(spark, [])
    assert apply_rules(docs, empty_labels).filter("kept = base_failed").isEmpty()
    assert collect_multiset(
        classify(docs, empty_labels).filter("NOT kept"), "doc_id"
    ).keys() == {(doc_id,) for doc_id in (None, 4, 5, 6)}


def test_empty_corpus_returns_empty_result(spark):
    assert apply_rules(
        documents(spark, []), make_labels_df(spark, EDGE_CASE_LABELS)
    ).isEmpty()


def test_outliers_have_highest_anomaly_scores():
    inliers = np.random.default_rng(0).normal(size=(500, 2))
    forest = IsolationForest(
        inliers, np.ones(len(inliers)), QualityRulesConfig(n_trees=50)
    )
    centre, edge, outlier = forest.score(np.array([[0, 0], [1.5, 0], [6, -6]]))
    assert centre < edge < outlier and centre < 0.5 < 0.65 < outlier


def test_calibrated_threshold_is_midway_between_classes(spark):
    scored = make_df(
        spark, "label bigint, anomaly double", [(1, 0.3), (1, 0.4), (0, 0.6), (0, 0.9)]
    )
    assert calibrate_threshold(scored) == pytest.approx(0.5, abs=0.002)


def test_site_prior_resolves_ambiguous_documents_and_shrinks_for_sparse_sites(
    cramped_spark,
):
    # All texts are identical, so the labels of a document's site are the only signal.
    site_labels = {
        ("good", "news"): [1] * 60,
        ("spam", "news"): [0] * 40,
        ("mixed", "news"): [1] * 30,
        ("mixed", "ads"): [0] * 30,
        ("tiny", "news"): [0],
        ("spam", "new path"): [],
        ("new host", "news"): [],
    }
    text = prose(random.Random(2), 80)
    rows = []
    label_rows = []
    for (host, path), labels in site_labels.items():
        for label in [*labels, None]:
            rows.append((len(rows), text, path, host))
            label_rows.append((len(label_rows), label))
    unlabelled_ids = [doc_id for doc_id, label in label_rows if label is None]
    classified = classify(
        documents(cramped_spark, rows), make_labels_df(cramped_spark, label_rows)
    )
    predictions = classified.filter(F.col("doc_id").isin(unlabelled_ids)).collect()
    quality = {(row.host, row.path): row.quality for row in predictions}
    assert min(quality["good", "news"], quality["mixed", "news"]) > 0.9
    assert (
        max(
            quality["spam", "news"],
            quality["mixed", "ads"],
            quality["spam", "new path"],
        )
        < 0.1
    )
    assert 0.25 < quality["tiny", "news"] < quality["new host", "news"]
    assert quality["new host", "news"] == pytest.approx(90 / 161, abs=0.02)


def test_recovers_prior_strength_from_beta_binomial_groups(spark):
    rng = np.random.default_rng(0)
    good = rng.binomial(40, rng.beta(16, 4, size=3000)).astype(float)
    groups = make_df(
        spark, "n bigint, good double, square double", [(40, n, n) for n in good]
    )
    assert estimate_prior_strength(groups, F.lit(0.8)) == pytest.approx(
        16 + 4, rel=0.15
    )


def test_parses_host_and_path_from_url(spark):
    urls = [
        ("https://WWW.Example.org/blog/1?x=/y/",),
        ("http://example.org/a",),
        ("::",),
        (None,),
    ]
    sites = make_df(spark, "url string", urls).withColumns(parse_site(F.col("url")))
    assert collect_multiset(sites, "host", "path") == {
        ("example.org", "blog"): 1,
        ("example.org", ""): 1,
        (None, None): 2,
    }
