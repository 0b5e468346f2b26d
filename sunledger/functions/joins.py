"""Join utilities that keep partitions balanced when join keys are skewed."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.sizing import (
    fits_broadcast,
    fits_broadcast_uncompressed,
    get_downsampling_factor,
)

# Salt buckets hash to arbitrary partitions, so an even load needs several small ones per partition.
SALTS_PER_PARTITION = 4
MAX_SKEWED_KEYS = 256
MAX_IN_LIST_VALUES = 1000


def sample_join_keys(rows: DataFrame, on: list[str], spread_by: str) -> DataFrame:
    """Hash-sample a large table by join key and ``spread_by``, e.g. to a subset of its inverters.

    Unlike ``DataFrame.sample``, this is a predicate on the keys, which Spark pushes down through
    windows, aggregations and joins to the scans, so the excluded rows are never computed.
    """
    factor = get_downsampling_factor(rows)
    return (
        rows.filter(F.pmod(F.xxhash64(spread_by, *on), factor) == 0)
        if factor > 1
        else rows
    )


def salts_by_key(rows: DataFrame, on: list[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each skewed key to the number of salt buckets it needs.

    A key is skewed if its fraction of the rows exceeds both one shuffle partition's share and
    ``1 / MAX_SKEWED_KEYS``. Milder skew is left to adaptive query execution (AQE).
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(F.xxhash64(*on).alias("key")).count()
    shares = counts.withColumn(
        "share", F.col("count") / counts.agg(F.sum("count")).scalar()
    )
    skewed_keys = shares.filter(F.col("share") > 1 / min(n_partitions, MAX_SKEWED_KEYS))
    n_salts = F.ceil(F.col("share") * n_partitions * SALTS_PER_PARTITION)
    return dict(skewed_keys.select("key", n_salts).collect())


def broadcast_only_if_small(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless ``rows`` is small enough to broadcast when uncompressed."""
    return rows if fits_broadcast_uncompressed(rows) else rows.hint("merge")


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    spread_by: str = "source_key",
    compressible: bool = False,
) -> DataFrame:
    """Join ``rows`` to a coarser-grained lookup table, such as readings to plant constants.

    ``lookup`` is broadcast if it is within the session's broadcast threshold. Otherwise the join
    keys of ``rows`` are counted first, on a sample unless the table is small. Each skewed key is
    salted by ``spread_by`` in proportion to its size, and only its ``lookup`` rows are replicated.
    Salting also stops downstream steps from inheriting a partitioning on the skewed key, which
    lets AQE split any partitions that are still too large.

    For a ``compressible`` lookup, such as one with a row per slot, the threshold applies to its
    in-memory size rather than its file size. Above it, neither side is broadcast. Spark would
    otherwise broadcast after column pruning, or when ``rows`` is exploded from a small input.
    """
    if fits_broadcast_uncompressed(lookup) if compressible else fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    if compressible:
        lookup = lookup.hint("merge")
    salt_counts = salts_by_key(sample_join_keys(rows, on, spread_by), on)
    if not salt_counts:
        return rows.join(lookup, on, how)

    # Align the join key types, since equal values of different types hash differently.
    casts = {
        name: dtype
        for name, dtype in set(rows.dtypes) - set(lookup.dtypes)
        if name in on
    }
    lookup = lookup.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in casts.items()}
    )
    salt_map = F.expr(
        "map(" + ", ".join(f"{key}L, {n}" for key, n in salt_counts.items()) + ")"
    )
    n_salts = F.coalesce(F.try_element_at(salt_map, F.xxhash64(*on)), F.lit(1))
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def filter_by_keys(
    df: DataFrame, lookup: DataFrame, key: list[str], sorted_by: str = "plant_id"
) -> DataFrame:
    """Filter a large table to rows whose ``key`` is in a small ``lookup``, avoiding a full scan.

    If the key column ``sorted_by`` has few values in ``lookup``, they are pushed down to the scan
    with the range of each other key column, so Parquet statistics can skip pages. A semi join then
    filters the rest before any other shuffle, with Spark broadcasting the keys if they fit.
    """
    range_cols = [name for name in key if name != sorted_by]
    ranges = [F.array(F.min(name), F.max(name)).alias(name) for name in range_cols]
    string_ranges = [
        F.col(name).cast("array<string>").alias(f"{name}_text") for name in range_cols
    ]
    keys = lookup.select(*key).dropna()
    key_ranges = keys.groupBy(sorted_by).agg(*ranges) if range_cols else keys.distinct()
    groups = key_ranges.select("*", *string_ranges).take(MAX_IN_LIST_VALUES + 1)
    if not groups:
        return df.limit(0)
    if len(groups) <= MAX_IN_LIST_VALUES:
        df = df.filter(F.col(sorted_by).isin([group[sorted_by] for group in groups]))
        for name in range_cols:
            # Pass bounds as strings, since a Python datetime literal would gain a time zone.
            endpoints = [
                pair
                for group in groups
                for pair in zip(group[name], group[f"{name}_text"])
            ]
            bounds = [
                F.lit(agg_fn(endpoints)[1]).cast(keys.schema[name].dataType)
                for agg_fn in (min, max)
            ]
            df = df.filter(F.col(name).between(*bounds))
    return df.join(keys, key, "left_semi").select(*df.columns)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_on: str,
    right_on: str,
    direction: Literal["backward", "forward"] = "backward",
    strict: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the ``right`` row nearest in time with the same ``by`` key.

    ``backward`` matches the latest ``right_on`` at or before ``left_on``, with unlimited lookback,
    and ``forward`` the earliest at or after it; ``strict`` excludes exact matches. The matched row
    is used as is, including nulls, and unmatched rows get nulls. ``right`` must be unique on ``by``
    and timestamp, and share no other column names with ``left``.

    Both sides are unioned and partitioned by key and day, so no task processes an entire key.
    Each day is seeded with the match carried over from preceding days, computed on daily aggregates.
    This scans both sides twice, so checkpoint them if they are expensive to compute.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(
            f"direction must be 'backward' or 'forward', not {direction!r}"
        )
    sort_order, nearest_by = (
        (F.asc, F.max_by) if direction == "backward" else (F.desc, F.min_by)
    )
    value_cols = [name for name in right.columns if name not in by]
    day = F.col("_time").cast("date").alias("_day")

    probes = left.withColumns(
        {"_time": F.col(left_on), "_is_probe": F.lit(True)}
    ).select("*", day)
    candidates = (
        right.dropna(subset=[*by, right_on])
        .select(
            *by, F.col(right_on).alias("_time"), F.struct(*value_cols).alias("_match")
        )
        .select("*", day, F.lit(False).alias("_is_probe"))
    )
    timeline = probes.unionByName(candidates, allowMissingColumns=True)

    preceding_days_window = (
        Window.partitionBy(*by)
        .orderBy(sort_order("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_matches = (
        timeline.filter(F.col("_day").isNotNull())
        .groupBy(*by, "_day")
        .agg(
            nearest_by("_match", F.when(~F.col("_is_probe"), F.col("_time"))).alias(
                "_match"
            )
        )
        .withColumn(
            "_match", F.last("_match", ignorenulls=True).over(preceding_days_window)
        )
    )

    tiebreaker = F.desc("_is_probe") if strict else F.asc("_is_probe")
    intraday_window = (
        Window.partitionBy(*by, "_day")
        .orderBy(F.col("_time").isNotNull(), sort_order("_time"), tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(carryover_matches, allowMissingColumns=True)
        .withColumn("_match", F.last("_match", ignorenulls=True).over(intraday_window))
        .filter("_is_probe")
        .select(*left.columns, "_match.*")
    )
