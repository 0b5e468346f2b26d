"""Test data mixing by weighted fair queueing: source targets, budget and stream fairness."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sunledger.llm import queries
from sunledger.llm.documents import WORD_PATTERN
from sunledger.llm.mixing import DataMixture, MixtureConfig
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    collect_multiset,
    documents,
)

# Sorted by code point with nulls last, these sources get weights 5, 2, 1 and 5.
WORDS_BY_SOURCE = {"Z": 1000, "a": 3000, "ä": 4000, None: 2000}
MAX_DOC_WORDS = 20


def make_corpus_rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for source, remaining in WORDS_BY_SOURCE.items():
        while remaining:
            size = min(remaining, rng.randrange(MAX_DOC_WORDS + 1))
            rows.append((len(rows), "word " * size, "en", source))
            remaining -= size
    return rows


@pytest.fixture(scope="module")
def mix(spark):
    return DataMixture(documents(spark, make_corpus_rows()))


@pytest.fixture(scope="module")
def report(mix):
    return mix.report().collect()


def test_redistributes_budget_from_capped_sources(report):
    # Of 15,000 words, Z and null are capped at 2,000 and 4,000, so a gets 6,000 and ä 3,000.
    targets = {"Z": 2000, "a": 6000, "ä": 3000, None: 4000}
    assert {row.source: row.source_size for row in report} == WORDS_BY_SOURCE
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    for source, target in targets.items():
        taken = sum(row.taken for row in report if row.source == source)
        assert taken == target
    assert all(row.taken <= 2 * row.size for row in report)
    assert sum(row.taken not in (0, row.size, 2 * row.size) for row in report) <= 1


def test_stream_matches_sequential_weighted_fair_queueing(spark):
    docs = documents(spark, [row for row in make_corpus_rows() if row[1]])
    queues = defaultdict(list)
    for row in (
        DataMixture(docs, MixtureConfig(budget_share=2))
        .stream()
        .sort("start")
        .collect()
    ):
        queues[row.source].append(row)

    weights = dict(zip(WORDS_BY_SOURCE, [5, 2, 1, 5]))
    served = Counter()
    expected = []
    while True:
        finish_times = {
            s: (served[s] + queues[s][0].size) / w
            for s, w in weights.items()
            if queues[s]
        }
        head = queues[min(finish_times, key=finish_times.get)].pop(0)
        if served.total() + head.size > 15_000:
            break
        expected.append((head.doc_id, served.total()))
        served[head.source] += head.size
    stream = DataMixture(docs, MixtureConfig(whole_documents=True)).stream()
    assert collect_multiset(stream, "doc_id", "start") == Counter(expected)


def test_truncated_document_keeps_leading_words(spark):
    docs = documents(spark, [(1, " ä\tb\n\n" * 20_000)])
    texts = collect_multiset(DataMixture(docs).documents(), "text")
    assert texts == {(" ä\tb\n\n" * 20_000,): 1, ((" ä\tb\n\n" * 10_000).rstrip(),): 1}


def test_stream_prefixes_are_fair_and_epochs_are_ordered(mix):
    served, epochs = Counter(), Counter()
    for row in mix.stream().filter("size > 0").sort("start").collect():
        assert row.start == served.total() and row.epoch >= epochs[row.source]
        served[row.source] += row.taken
        epochs[row.source] = row.epoch
        assert abs(served["a"] / 2 - served["ä"]) <= MAX_DOC_WORDS


def test_mixture_is_independent_of_row_order_and_partitioning(cramped_spark, report):
    session = cramped_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    reordered_mix = DataMixture(
        documents(session, make_corpus_rows()[::-1], partitions=5)
    )
    assert collect_multiset(reordered_mix.report()) == Counter(map(tuple, report))


def test_named_weights_exclude_unlisted_sources(spark):
    config = MixtureConfig({"a": 3, None: 1}, budget_share=0.2, max_epochs=1)
    totals = (
        DataMixture(documents(spark, make_corpus_rows()), config)
        .report()
        .groupBy("source")
        .sum("taken")
    )
    assert dict(totals.collect()) == pytest.approx(
        {"a": 1500, None: 500, "Z": 0, "ä": 0}, abs=40
    )


def test_edge_case_rows_are_emitted_once_per_epoch(spark):
    docs = make_edge_case_documents(spark)
    upsampled = DataMixture(docs, MixtureConfig(budget_share=3)).documents()
    assert upsampled.columns == docs.columns
    assert collect_multiset(upsampled) == collect_multiset(docs) + collect_multiset(
        docs
    )


def test_sample_meets_budget_and_source_targets(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    shortfall = 1.5 * sum(row.size for row in rows) - sum(row.taken for row in rows)
    assert 0 <= shortfall < len({row.source for row in rows})
    for source, target in {(row.source, row.target) for row in rows}:
        taken = sum(row.taken for row in rows if row.source == source)
        assert taken == pytest.approx(target, rel=0.01)


def test_report_has_one_row_per_document_for_edge_cases_and_empty_input(spark):
    report = DataMixture(make_edge_case_documents(spark)).report()
    sizes = [
        (row[0], len(re.findall(WORD_PATTERN, row[1] or "")))
        for row in make_edge_case_rows()
    ]
    assert collect_multiset(
        report.filter("taken BETWEEN 0 AND 2 * size"), "doc_id", "size"
    ) == Counter(sizes)
    assert DataMixture(documents(spark, [])).report().collect() == []


def test_config_rejects_empty_weights():
    with pytest.raises(ValueError, match="needs weights"):
        MixtureConfig(weights=())
