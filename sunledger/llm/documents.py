"""Conventions shared by all corpus operators: word boundaries, row identity and labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.ranking import top_k_per_group
from sunledger.scratch import checkpoint

# Words are separated by ASCII whitespace only: space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key(*extra_cols: Column) -> Column:
    """Build a null-safe join key that identifies a document even if ids are null or duplicated.

    Rows share a key if they have the same id, text and values of ``extra_cols``.
    """
    hash_inputs = [expr for column in extra_cols for expr in (column, column.isNull())]
    return F.struct(
        doc_id(), F.xxhash64(text(), *hash_inputs).alias("fingerprint")
    ).alias("key")


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and checkpoint the result so that ids are stable across retries."""
    return checkpoint(df.withColumn("row", F.monotonically_increasing_id()))


def wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest each row in a ``document`` struct to avoid column name collisions."""
    return docs.select(key, F.struct("*").alias("document"))


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deterministically keep one row per key, nested as in ``wrap_with_key``."""
    tiebreaker = F.xxhash64(F.col("document").dropFields("text").cast("string"))
    return top_k_per_group(wrap_with_key(docs, key), ["key"], [tiebreaker], 1, "place")


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """For each (key, copies) in ``copy_counts``, return that many copies of one matching row."""
    selected = deduplicate_by_key(docs, key).join(
        copy_counts.filter("copies > 0").select("key", "copies"), "key"
    )
    return selected.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` from ``labels`` (doc_id, quality): 1 for good, 0 for bad, or null.

    ``df`` must have the ``row`` column from ``with_row_id``. Null labels are ignored, and a
    document with conflicting labels gets null.
    """
    is_good = (F.col("quality") > 0).cast("int")
    label_bounds = labels.groupBy(doc_id()).agg(
        F.min(is_good).alias("label"), F.max(is_good).alias("highest")
    )
    consistent_labels = label_bounds.filter("label = highest").select("doc_id", "label")
    return attach(df, consistent_labels, ["doc_id"], "left", "row")
