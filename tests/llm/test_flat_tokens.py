"""Test that token counts from the separator scan are independent of block boundaries."""

import random
from collections import Counter

import numpy as np
import pytest

from sunledger.llm import queries
from sunledger.llm.documents import read_table
from sunledger.llm.flat_tokens import count_tokens, list_files, write_flat_tokens
from sunledger.llm.tokenizer import Vocabulary
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    collect_multiset,
    documents,
    tokenize_with_end_id,
)

SEPARATOR, END_OF_TEXT = 7, 50256
FILES = {
    "empty.bin": [],
    "only separators.bin": [7, 7, 7],
    "unterminated.bin": [1] * 23,
    # The bytes of 1792 and 0 contain the separator's byte pattern, but across a token boundary.
    "look-alike 100%.bin": [1792, 0, 7, 5],
    "long.bin": [1] * 40 + random.Random(0).choices([1, 2, 7], k=200) + [7],
}


def compute_expected_documents(name: str, ids: list[int]) -> list[tuple]:
    ends = [pos for pos, token in enumerate(ids) if token == SEPARATOR]
    ends += [len(ids)] if ids and ids[-1] != SEPARATOR else []
    starts = [0, *(end + 1 for end in ends)]
    return [
        (name, n, starts[n], end - starts[n], end < len(ids))
        for n, end in enumerate(ends)
    ]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 3), ("<u4", 10), ("<u2", 1000)]
)
def test_merges_documents_across_block_boundaries(
    cramped_spark, tmp_path, dtype, block_tokens
):
    for name, ids in FILES.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    files = list_files(cramped_spark, str(tmp_path))
    with_duplicates_and_nulls = files.union(files).unionByName(files.drop("file"), True)
    counts = count_tokens(with_duplicates_and_nulls, SEPARATOR, dtype, block_tokens)
    actual = counts.selectExpr(
        "url_decode(substring_index(file, '/', -1))", *counts.columns[1:]
    )
    assert collect_multiset(actual) == Counter(
        row for file in FILES.items() for row in compute_expected_documents(*file)
    )


def test_truncated_token_id_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x07")
    with pytest.raises(Exception, match="middle of an id"):
        count_tokens(list_files(spark, str(tmp_path)), SEPARATOR)


def test_edge_case_token_counts_round_trip(spark, tmp_path):
    docs = make_edge_case_documents(spark).filter("doc_id IS DISTINCT FROM 9")
    written = write_flat_tokens(docs, str(tmp_path), Vocabulary.load(END_OF_TEXT))
    counts = count_tokens(
        list_files(spark, str(tmp_path)), END_OF_TEXT, block_tokens=9999
    )
    rows = [row for row in make_edge_case_rows() if row[0] != 9]
    expected = Counter(
        (doc_id, len(tokenize_with_end_id(text, 0)) - 1) for doc_id, text, *_ in rows
    )
    assert (
        collect_multiset(
            written.join(counts, ["file", "ordinal"]), "doc_id", "n_tokens"
        )
        == expected
    )


def test_separator_in_text_is_rejected_or_encoded_as_plain_text(spark, tmp_path):
    docs = documents(spark, [(1, "one<|endoftext|>two")])
    with pytest.raises(Exception, match="holds the separator"):
        write_flat_tokens(docs, str(tmp_path / "special"), Vocabulary.load(END_OF_TEXT))
    folder = str(tmp_path / "plain")
    write_flat_tokens(docs, folder, Vocabulary.load(END_OF_TEXT, plain_specials=True))
    assert count_tokens(list_files(spark, folder), END_OF_TEXT).count() == 1


def test_empty_corpus_returns_no_counts(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    assert write_flat_tokens(
        documents(spark, []), folder, Vocabulary.load(END_OF_TEXT)
    ).isEmpty()
    assert count_tokens(list_files(spark, folder), END_OF_TEXT).isEmpty()


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = Counter(
        (row.doc_id, len(tokenize_with_end_id(row.text, END_OF_TEXT)) - 1)
        for row in docs
    )
    assert (
        collect_multiset(queries.token_counts(spark, sample_dir), "doc_id", "n_tokens")
        == expected
    )
