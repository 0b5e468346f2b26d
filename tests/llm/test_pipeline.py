"""Test the five pipeline stages end to end, each reading the previous stage's stored output."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_documents,
    collect_multiset,
    documents,
    junk,
    make_labels_df,
    prose,
    tokenize_with_end_id,
)

CLEAN, JUNK = range(100, 220), range(300, 340)
COPIES = range(400, 410)
NEAR_COPIES = range(500, 520)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Run the pipeline on synthetic and edge-case rows; return the input and each stage's output."""
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("corpus")
    texts = {n: prose(rng, 150) for n in CLEAN} | {n: junk(rng, 150) for n in JUNK}
    texts |= {n: texts[CLEAN[n % 3]].replace("\n", " ") for n in COPIES}
    texts |= {n: f"{texts[CLEAN[n % 4]]} {prose(rng, 4)}" for n in NEAR_COPIES}
    synthetic_docs = documents(
        spark, [(n, text, "en", "abc"[n % 3]) for n, text in texts.items()]
    )
    label_rows = [(n, 1) for n in CLEAN[::2]] + [(n, 0) for n in JUNK[::2]]
    make_labels_df(spark, label_rows).write.parquet(str(folder / "labels.parquet"))

    docs = make_edge_case_documents(spark).unionByName(
        synthetic_docs, allowMissingColumns=True
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        results[name] = docs = spark.read.parquet(str(folder / name))
    return results


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        ("quality_classifier", [*CLEAN, *COPIES, *NEAR_COPIES]),
        ("exact_dedup", [*CLEAN, *NEAR_COPIES]),
        ("jaccard_join", [*CLEAN]),
    ],
)
def test_each_filter_removes_only_its_target_rows(stored, stage, survivors):
    synthetic_docs = stored[stage].filter("doc_id BETWEEN 100 AND 999")
    assert sorted(row.doc_id for row in synthetic_docs.collect()) == survivors


def test_stages_before_packing_preserve_schema_and_row_values(stored):
    *tables, _ = stored.values()
    for before, after in zip(tables, tables[1:]):
        assert after.dtypes == before.dtypes
        assert collect_multiset(after).keys() <= collect_multiset(before).keys()


def test_deduplicates_repeated_rows_and_long_near_duplicates(stored):
    id_counts = collect_multiset(stored["jaccard_join"], "doc_id")
    assert (id_counts[1,], id_counts[-5,], id_counts[2**62,]) == (1, 1, 0)


def test_packed_sequences_contain_all_mixture_tokens(stored):
    assert max(collect_multiset(stored["source_mix"]).values()) == 2
    expected = Counter()
    for row in stored["source_mix"].collect():
        ids = tokenize_with_end_id(row.text, 2)
        for end in range(len(ids), 0, -1024):
            expected[row.doc_id, tuple(ids[max(end - 1024, 0) : end])] += 1
    actual = Counter()
    for sequence in stored["packing"].collect():
        ids = np.frombuffer(sequence.ids, "<u2")
        assert len(ids) <= 1024
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(ids, sequence.offsets[1:])))
        )
    assert actual == expected


def test_long_prefixes_of_packed_output_preserve_token_proportions(spark):
    # Without shuffling, full-length chunks of the long texts would not mix with the short texts.
    rows = [(0, "long " * 2047)] * 600 + [(1, "short " * 254)] * 2400
    sequences = corpus_pipeline.pack_sequences(
        spark, documents(spark, rows), ""
    ).collect()
    assert [row.sequence_id for row in sequences] == sorted(
        {row.sequence_id for row in sequences}
    )
    for n in (300, 900, len(sequences)):
        short_doc_tokens = sum(row.doc_ids.count(1) for row in sequences[:n]) * 256
        n_tokens = sum(len(row.ids) // 2 for row in sequences[:n])
        assert short_doc_tokens / n_tokens == pytest.approx(1 / 3, abs=0.1)


def test_empty_tables_run_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels_df(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed.columns and packed.isEmpty()
