"""Named entry points that run each operator with production settings on a directory of tables.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality) for quality filters, and ``pages.parquet`` (page_id, url, html) for web archives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import (
    exact_dedup,
    flat_tokens,
    packing,
    pseudo_likelihood,
    quality_rules,
    secret_scan,
    site_quality,
    token_store,
    warc,
)
from sunledger.llm.divergence import SourceDivergence
from sunledger.llm.documents import read_table
from sunledger.llm.jaccard import JaccardJoin
from sunledger.llm.mixing import DataMixture
from sunledger.llm.shingles import SimilarityConfig
from sunledger.llm.tokenizer import Vocabulary
from sunledger.scratch import new_scratch_path

END_OF_TEXT = 50256


def range_coded_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, then read it back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    token_store.write_tokens(docs, output_dir, Vocabulary.load(end_id=0))
    tokens = token_store.read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity on 4-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return JaccardJoin(docs, SimilarityConfig(width=4, percent=85)).components()


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document chunk in sequences of 1,024 tokens."""
    return packing.build_packing_layout(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(end_id=2)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mixture 1.5 times the corpus size."""
    return DataMixture(read_table(spark, sf_dir, "documents")).report()


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    results = quality_rules.apply_rules(docs, labels)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a window network trained on the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and canonical document, ignoring whitespace."""
    groups = exact_dedup.find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256").drop("key")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's P(good) from its text, source and language within that source."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return site_quality.classify(docs, labels).drop("key")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of pattern matches, plus all spans."""
    docs = read_table(spark, sf_dir, "documents")
    detections = secret_scan.find_secrets(
        docs, secret_scan.train(secret_scan.build_training_samples(docs))
    )
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as flat token files and count tokens per document using only those files."""
    output_dir = new_scratch_path(spark, "flat-tokens")
    docs = read_table(spark, sf_dir, "documents")
    vocabulary = Vocabulary.load(END_OF_TEXT, plain_specials=True)
    manifest = flat_tokens.write_flat_tokens(docs, output_dir, vocabulary)
    counts = flat_tokens.count_tokens(
        flat_tokens.list_files(spark, output_dir), END_OF_TEXT
    )
    return manifest.join(counts, ["file", "ordinal"]).select(
        "doc_id", "n_tokens", "ordinal", "start", "terminated"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC files with duplicates as revisit records, then read back the metadata."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), output_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_dir, with_payloads=False)
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "fault",
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language, and its distinctive terms."""
    return SourceDivergence(read_table(spark, sf_dir, "documents")).report()
