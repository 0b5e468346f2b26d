"""Test invariants shared by all corpus query entry points."""

import inspect

import pytest

from sunledger.concurrency import run_concurrently
from sunledger.llm import queries
from tests.frames import make_df
from tests.llm.corpora import documents, make_labels_df

ENTRY_POINTS = [
    member
    for member in vars(queries).values()
    if inspect.isfunction(member) and member.__module__ == queries.__name__
]


@pytest.mark.filterwarnings("ignore:Without samples")
def test_empty_tables_return_empty_results(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels_df(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    pages = make_df(spark, "page_id bigint, url string, html string", [])
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    jobs = [
        lambda query=query: query(spark, str(tmp_path)).collect()
        for query in ENTRY_POINTS
    ]
    assert run_concurrently(spark, *jobs) == [[]] * len(ENTRY_POINTS)
