"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
regardless of name. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm import exact_dedup, packing, site_quality
from sunledger.llm.documents import read_table
from sunledger.llm.jaccard import JaccardJoin
from sunledger.llm.mixing import DataMixture, MixtureConfig
from sunledger.llm.tokenizer import Vocabulary
from sunledger.scratch import new_scratch_path, temporary_checkpoints


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return site_quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace differences."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return JaccardJoin(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents according to the source mixture, each zero, one or two times."""
    return DataMixture(docs, MixtureConfig(whole_documents=True)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into token ID sequences, ordered to preserve the mixture proportions."""
    return packing.build_training_sequences(docs, Vocabulary.load(end_id=2))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with temporary_checkpoints():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
