"""Compare the sparse divergence report with dense reference SQL over all group-term pairs."""

import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger.llm import divergence, queries
from sunledger.llm.divergence import SCALE, SourceDivergence, term_frequencies
from sunledger.llm.documents import read_table
from tests.comparison import assert_same_rows
from tests.frames import make_df, collect_sorted
from tests.llm.corpora import (
    make_edge_case_documents,
    run_reference_sql,
    documents,
    prose,
)


@given(st.text(st.characters(codec="utf-8") | st.characters(max_codepoint=0xA0)))
def test_term_frequencies_match_regex_tokenization(text):
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
    assert term_frequencies(text.encode()) == Counter(
        term.encode().lower() for term in terms
    )


def test_report_matches_hand_computed_values(spark):
    # The vocabulary is x and y. Smoothed probabilities are 4/5 and 1/5 per source, 1/2 overall.
    rows = [(1, "X x1x", "en", "a"), (2, "y-y_y", "en", "b")]
    rows += [(3, "", "de", "a"), (4, "1", "de", "b")]
    high = 800_000_001
    low = 200_000_001
    pooled = 500_000_001
    pair_divergence = (high - low) ** 2 // low + (high - low) ** 2 // high
    assert collect_sorted(
        SourceDivergence(documents(spark, rows), min_documents=1).report()
    ) == [
        ("de", "a", "pair", "b", 0, 1),
        ("de", "b", "pair", "a", 0, 1),
        ("en", "a", "pair", "b", pair_divergence, 1),
        ("en", "a", "term", "x", (high - pooled) ** 2 // pooled, 1),
        ("en", "b", "pair", "a", pair_divergence, 1),
        ("en", "b", "term", "y", (high - pooled) ** 2 // pooled, 1),
    ]


def test_edge_cases_match_reference_sql_with_small_blocks(cramped_spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 500)
    monkeypatch.setattr(divergence, "MAX_HELD_COUNTS", 1)
    rng = random.Random(1)
    sources = ["a", "a", "b", "🌞", "ﬁ", None]
    rows = [
        (n, prose(rng, 300), ["en", "", "de"][n % 3], rng.choice(sources))
        for n in range(60)
    ]
    rows += [(n, "🌞 ﬁ É é", "en", "tied") for n in range(3)] + [
        (99, "42", "en", "mute")
    ]
    docs = make_edge_case_documents(cramped_spark).unionByName(
        documents(cramped_spark, rows), True
    )
    docs = docs.withColumns(
        dict.fromkeys(["term", "n", "item", "value"], F.lit("extra"))
    )
    assert_same_rows(
        SourceDivergence(docs).report(), run_reference_sql("source_divergence", docs)
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "source_divergence", read_table(spark, sample_dir, "documents")
    )
    assert_same_rows(queries.source_divergence(spark, sample_dir), expected)


def test_scaled_probability_is_exact_for_large_counts(spark):
    cases = [
        (n, 3 * n + 7)
        for n in (0, 2**62 // SCALE - 1, 2**62 // SCALE, 10**13 + 1, 10**18)
    ]
    counts = make_df(spark, "n bigint, mass bigint", cases)
    actual = counts.withColumn(
        "p", divergence._scaled_probability(F.col("n"), F.col("mass"))
    )
    assert collect_sorted(actual) == [
        (n, mass, 1 + SCALE * (n + 1) // mass) for n, mass in cases
    ]


def test_empty_corpus_returns_empty_report(spark):
    assert SourceDivergence(documents(spark, [])).report().collect() == []
