"""Test the stored Merkle tree and recursive proof verification against a level-by-level reference."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.merkle import FIELDS, Manifest
from tests.llm.corpora import make_edge_case_documents, collect_multiset, documents
from tests.llm.merkle_by_hand import leaf_of, build_reference_proofs

# Covers a single leaf, perfect trees, and trees whose last node is unpaired for several levels.
GROUP_SIZES = {None: 3, "": 1, "Z": 2, "de": 64, "en": 131, "é": 17, "🌞": 5, "ﬁ": 4}


def with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def make_corpus(spark, sizes: dict = GROUP_SIZES) -> DataFrame:
    langs = list(Counter(sizes).elements())
    rows = [
        (37 * n % 229 - 50, f"text ä {n}", lang, "ab"[n % 2])
        for n, lang in enumerate(langs)
    ]
    return with_char_count(documents(spark, rows))


def collect_records(docs: DataFrame) -> list[dict]:
    return docs.select(*FIELDS).toArrow().to_pylist()


def assert_all_verified(manifest: Manifest, docs: DataFrame) -> None:
    proofs = build_reference_proofs(collect_records(docs))
    expected = Counter(
        (
            *(p.row["doc_id"], p.leaf, p.subroot, p.root, ",".join(p.siblings)),
            *("".join("L" if left else "R" for left, _ in p.path), p.root, True),
        )
        for p in proofs
    )
    assert manifest.root == proofs[0].root
    verified = manifest.verify(docs).withColumn(
        "siblings", F.array_join("siblings", ",")
    )
    assert collect_multiset(verified) == expected


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    return Manifest.build(make_corpus(spark), str(tmp_path_factory.mktemp("manifest")))


def test_proofs_match_reference(spark, manifest):
    assert_all_verified(Manifest(spark, manifest.folder), make_corpus(spark))


@pytest.mark.parametrize("stride", [1, 3])
def test_digests_are_independent_of_stride_and_query_plan(
    cramped_spark, tmp_path, stride
):
    docs = make_corpus(cramped_spark, {None: 1, "de": 8, "en": 9})
    assert_all_verified(Manifest.build(docs, str(tmp_path), stride=stride), docs)


@pytest.mark.parametrize("n_rows", [1, 3])
def test_single_subroot_is_root(spark, tmp_path, n_rows):
    docs = make_corpus(spark, {"en": n_rows})
    assert_all_verified(Manifest.build(docs, str(tmp_path)), docs)


def test_verifies_edge_case_rows(spark, tmp_path):
    docs = with_char_count(make_edge_case_documents(spark))
    docs = docs.withColumns(
        dict.fromkeys(["node", "group", "id", "parent"], F.lit("extra"))
    )
    assert_all_verified(Manifest.build(docs, str(tmp_path)), docs)


def test_distinguishes_changed_missing_and_added_rows(spark, manifest):
    proofs = {
        proof.row["doc_id"]: proof
        for proof in build_reference_proofs(collect_records(make_corpus(spark)))
    }
    edited_id, moved_id, missing_id = 24, 61, 98
    updated_docs = (
        make_corpus(spark)
        .filter(F.col("doc_id") != missing_id)
        .withColumn("text", F.expr(f"if(doc_id = {edited_id}, NULL, text)"))
        .withColumn("lang", F.expr(f"if(doc_id = {moved_id}, 'xx', lang)"))
        .union(with_char_count(documents(spark, [(1000, "new")])))
    )
    rows_by_id = {row["doc_id"]: row for row in collect_records(updated_docs)}
    failed = (
        manifest.verify(updated_docs)
        .filter("NOT verified")
        .select("doc_id", "folded_root")
    )
    recomputed_roots = {n: proofs[n].fold(rows_by_id[n]) for n in (edited_id, moved_id)}
    assert dict(failed.collect()) == recomputed_roots | {missing_id: None}
    unlisted = {n: leaf_of(rows_by_id[n]) for n in (edited_id, moved_id, 1000)}
    assert dict(manifest.unlisted(updated_docs).collect()) == unlisted


def test_verify_uses_recursive_cte_and_ignores_row_limit(spark, manifest, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "10")
    verified = Manifest(session, manifest.folder).verify(make_corpus(session))
    verified.explain()
    assert "UnionLoop" in capsys.readouterr().out
    assert collect_multiset(verified, "verified") == {
        (True,): sum(GROUP_SIZES.values())
    }


def test_empty_table_has_no_root(spark, tmp_path):
    manifest = Manifest.build(make_corpus(spark, {}), str(tmp_path))
    assert (
        manifest.root is None
        and manifest.verify(make_corpus(spark, {})).collect() == []
    )


def test_rejects_stride_too_large_for_one_task(spark, tmp_path):
    with pytest.raises(ValueError, match="stride"):
        Manifest.build(make_corpus(spark), str(tmp_path), stride=30)
