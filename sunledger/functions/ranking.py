"""Ranks and row numbers within groups that may be too large to sort in one task.

These functions check group sizes first, so pass them a stored or checkpointed table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.sizing import has_large_group
from sunledger.scratch import checkpoint


def _sum_preceding(weight: Column, by: list[str], order: list[Column]) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(window), F.lit(0))


def assign_range_buckets(
    rows: DataFrame, by: list[str], order: list[Column]
) -> DataFrame:
    """Range-partition by group and sort order into similar-sized buckets, numbered in ``_range``.

    Range boundaries are resampled on every run, so a checkpoint fixes them for all consumers.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.repartitionByRange(n_partitions, *by, *order)
    return checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))


def with_prefix_sum(
    rows: DataFrame, by: list[str], order: list[Column], weight: Column, name: str
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows of the group. ``order`` must have no ties.

    If any group is large, the table is range-partitioned into balanced buckets. Each bucket is
    summed independently and then offset by the totals of the preceding buckets.
    """
    if not has_large_group(rows, by):
        return rows.withColumn(name, _sum_preceding(weight, by, order))

    bucketed = assign_range_buckets(rows, by, order)
    bucket_keys = [*by, "_range"]
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *bucket_keys,
            _sum_preceding(F.col("_total"), by, [F.asc("_range")]).alias("_offset")
        )
    )
    return bucketed.join(offsets, bucket_keys).select(
        *rows.columns,
        (F.col("_offset") + _sum_preceding(weight, bucket_keys, order)).alias(name)
    )


def with_position(
    rows: DataFrame, by: list[str], order: list[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must have no ties."""
    return with_prefix_sum(rows, by, order, F.lit(1), name).withColumn(
        name, F.col(name) + 1
    )


def with_rank(
    rows: DataFrame,
    by: list[str],
    score: Column,
    name: str,
    spread_by: str = "source_key",
) -> DataFrame:
    """Rank each group's rows by descending ``score``, nulls last, with gaps after ties (1, 1, 3).

    In large groups only the distinct scores are ranked, because most rows may have the same score.
    """
    if not has_large_group(rows, by):
        window = Window.partitionBy(*by).orderBy(score.desc_nulls_last())
        return rows.withColumn(name, F.rank().over(window).cast("long"))

    # Wrap the score in a struct so that nulls sort lowest and the join is null-safe.
    scored = rows.withColumn("_score", F.struct(score.alias("score")))
    score_counts = checkpoint(scored.groupBy(*by, "_score").count())
    ranks = with_prefix_sum(
        score_counts, by, [F.desc("_score")], F.col("count"), name
    ).select(*by, "_score", (F.col(name) + 1).alias(name))
    return attach(scored, ranks, [*by, "_score"], spread_by=spread_by).select(
        *rows.columns, name
    )


def top_k_per_group(
    rows: DataFrame, by: list[str], order: list[Column], k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_k = rows.withColumn(name, row_number).filter(F.col(name) <= k)
    return top_k.withColumn(name, F.col(name).cast("long"))
