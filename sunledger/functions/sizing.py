"""Size checks for choosing between a fast path and a scalable fallback."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session config: the maximum number of rows per group that a single task may sort or hold.
MAX_GROUP_ROWS_KEY = "spark.sunledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000
# Session config: the sample size, in on-disk bytes, used to estimate a larger table's hot keys.
SAMPLE_BYTES_KEY = "spark.sunledger.sampleBytes"
DEFAULT_SAMPLE_BYTES = 1 << 24
MAX_DOWNSAMPLING_FACTOR = 256
# Files smaller than the broadcast threshold by this factor are assumed to fit without a scan.
MAX_COMPRESSION_RATIO = 256
WORD_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> float:
    """Return the planner's size estimate for ``df``, based on its source files.

    The estimate ignores filters and aggregation and multiplies across joins, so it tends to be too
    high. It misses rows added by generators such as ``explode``, so those plans return infinity.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    if plan.containsPattern(patterns.GENERATE()):
        return math.inf
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` stays within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast_uncompressed(df: DataFrame) -> bool:
    """Like ``fits_broadcast``, but use the in-memory size of a table with a flat schema.

    The planner uses file sizes, and rows on a regular grid can compress 100-fold on disk. One
    small job therefore measures the rows, unless the file size alone is conclusive.
    """
    estimated_bytes = estimate_size_bytes(df)
    threshold = _get_broadcast_threshold(df)
    if (
        estimated_bytes > threshold
        or estimated_bytes * MAX_COMPRESSION_RATIO <= threshold
    ):
        return estimated_bytes <= threshold
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(WORD_BYTES * (len(df.columns) + 1)))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= threshold


def get_downsampling_factor(df: DataFrame) -> int:
    """Return N such that a 1-in-N row sample is sufficient, based on the source file size."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    sample_bytes = int(
        df.sparkSession.conf.get(SAMPLE_BYTES_KEY, str(DEFAULT_SAMPLE_BYTES))
    )
    return min(max(source_bytes // sample_bytes, 1), MAX_DOWNSAMPLING_FACTOR)


def get_max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size in bytes is within the group row limit. Runs no job."""
    return estimate_size_bytes(df) <= get_max_group_rows(df)


def find_large_groups(df: DataFrame, by: list[str]) -> DataFrame:
    """Return the keys of the groups that are too large for one task."""
    return (
        df.groupBy(*by)
        .count()
        .filter(F.col("count") > get_max_group_rows(df))
        .select(*by)
    )


def has_large_group(df: DataFrame, by: list[str]) -> bool:
    return not fits_one_task(df) and not find_large_groups(df, by).isEmpty()
