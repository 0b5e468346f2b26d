"""Exact deduplication that avoids skew when one text makes up much of the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.llm.documents import (
    WHITESPACE_PATTERN,
    doc_id,
    document_key,
    with_row_id,
    replicate_documents,
    text,
)
from sunledger.scratch import checkpoint

NUM_SALTS = 256


def without_spaces(content: Column) -> Column:
    return F.regexp_replace(content, f"{WHITESPACE_PATTERN}+", "")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_spaces,
    digest: Callable[[Column], Column] = sha256,
    n_salts: int = NUM_SALTS,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest, key) for each row of ``docs``.

    Texts are duplicates if they are identical after normalisation. The digest is only a partition
    and join key, so hash collisions never merge different texts. Each group keeps the row with the
    most code points, breaking ties by smallest id, nulls last. Null, empty and blank texts form one
    group. Identical rows all count towards ``group_size``, and exactly one row per group is
    ``kept``.
    """
    rank = F.struct(
        (-F.length(text())).alias("shortness"),
        doc_id().isNull().alias("no_id"),
        document_key(),
    )
    df = docs.select(rank.alias("rank"), normalise(text()).alias("content"))
    df = df.withColumn("digest", digest(F.col("content")))
    groups = checkpoint(_aggregate_duplicate_groups(df, n_salts))
    members = with_row_id(
        _with_collision_content(df, groups).select("rank", "digest", "witness")
    )
    members = checkpoint(
        attach(members, groups, ["digest", "witness"], spread_by="row")
    )

    top_ranked = members.filter(F.col("rank") == F.col("winner"))
    canonical_rows = top_ranked.groupBy("digest", "witness").agg(
        F.min("row").alias("row")
    )
    return members.join(
        canonical_rows.select("row", F.lit(True).alias("kept")), "row", "left"
    ).select(
        "rank.key.doc_id",
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        F.col("kept").isNotNull().alias("kept"),
        "digest",
        "rank.key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    copy_counts = (
        find_exact_duplicates(docs)
        .filter("kept")
        .select("key", F.lit(1).alias("copies"))
    )
    return replicate_documents(docs, document_key(), copy_counts)


def _aggregate_duplicate_groups(df: DataFrame, n_salts: int) -> DataFrame:
    """Compute each group's best rank and size in three stages, all grouping by the full content.

    1. A task's rows share one salt, so partial aggregation leaves one row per text.
    2. The shuffle merges these partial results by digest and salt.
    3. The remaining rows, at most ``n_salts`` per text, are repartitioned by digest and merged.

    ``witness`` holds the content if its digest has a hash collision, and is empty otherwise.
    """
    salted = df.withColumn("salt", F.spark_partition_id() % n_salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("rank").alias("winner"), F.count("*").alias("group_size")
    )
    groups = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("group_size").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    collision_content = (
        F.when(has_collision, F.col("content")).otherwise("").alias("witness")
    )
    return groups.select("digest", collision_content, "winner", "group_size")


def _with_collision_content(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``witness`` join key: the content if the digest has a collision, otherwise empty."""
    collisions = groups.filter("witness != ''").select(
        "digest", F.lit(True).alias("collides")
    )
    if collisions.isEmpty():
        return df.withColumn("witness", F.lit(""))
    flagged = attach(df, collisions.distinct(), ["digest"], "left", "rank")
    return flagged.withColumn(
        "witness", F.when(F.col("collides"), F.col("content")).otherwise("")
    )
