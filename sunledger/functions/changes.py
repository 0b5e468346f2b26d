"""Merge-on-read upserts: jobs append updated rows, and reads take the latest batch per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.ranking import top_k_per_group

BATCH_COL = "batch"
# Active flag for tables with soft deletes, such as alerts that a late reading can retract.
IS_ACTIVE_COL = "stands"


def get_latest_per_key(batches: DataFrame, key: list[str]) -> DataFrame:
    """Return the latest row for each key by batch, dropping keys whose latest row is inactive."""
    latest = top_k_per_group(batches, key, [F.desc(BATCH_COL)], 1, "_age").drop(
        "_age", BATCH_COL
    )
    return latest.filter(IS_ACTIVE_COL) if IS_ACTIVE_COL in latest.columns else latest


def build_restatement_batch(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Build a batch from ``df`` plus a tombstone for each of ``groups``, even those now empty."""
    tombstones = groups.withColumn(IS_ACTIVE_COL, F.lit(False))
    return df.withColumn(IS_ACTIVE_COL, F.lit(True)).unionByName(
        tombstones, allowMissingColumns=True
    )


def get_latest_per_group(
    batches: DataFrame, restatements: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return each group's rows from its latest restatement, or all its rows if never restated."""
    data_cols = [
        name for name in batches.columns if name not in (BATCH_COL, IS_ACTIVE_COL)
    ]
    latest = (
        restatements.filter(~F.col(IS_ACTIVE_COL))
        .groupBy(*group_cols)
        .agg(F.max(BATCH_COL).alias("_last"))
    )
    joined = attach(
        batches,
        latest,
        group_cols,
        "left",
        next(name for name in data_cols if name not in group_cols),
    )
    return joined.filter(
        f"_last IS NULL OR ({BATCH_COL} = _last AND {IS_ACTIVE_COL})"
    ).select(*data_cols)
