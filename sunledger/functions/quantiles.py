"""Exact quantiles per group, including groups too large for a single task.

The quantile p of n sorted values lies at zero-based index p * (n - 1) and is linearly interpolated
between the two adjacent values. Nulls are ignored.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.ranking import with_prefix_sum
from sunledger.functions.series import has_oversized_series
from sunledger.functions.sizing import fits_one_task, find_large_groups
from sunledger.scratch import checkpoint

BINS_PER_OCTAVE = 4096
# Every positive double is greater than 2 ** -SMALLEST_EXPONENT.
SMALLEST_EXPONENT = 1075


def _neighbours(n: Column, p: float) -> tuple[Column, Column]:
    return F.floor(p * (n - 1)), F.ceil(p * (n - 1))


def _interpolate(value_at: Callable[[Column], Column], n: Column, p: float) -> Column:
    lower, upper = _neighbours(n, p)
    low = value_at(lower)
    high = value_at(upper)
    weight = p * (n - 1) - lower
    return F.when(low == high, low).otherwise((1 - weight) * low + weight * high)


def _quantile_of_sorted(values: Column, p: float) -> Column:
    """Return the quantile of an array sorted in ascending order, or null if it is empty."""
    return _interpolate(
        lambda index: F.get(values, index.cast("int")), F.size(values), p
    )


def group_quantiles(
    df: DataFrame, by: list[str], value: Column, quantiles: dict[str, float]
) -> DataFrame:
    """Return ``n_values`` and each of ``quantiles`` per group (null if the group has no values).

    Groups are counted first. Those that fit in one task are sorted directly; larger ones are
    narrowed down with a histogram. ``df`` is read more than once, so it should be cheap to scan.
    """
    values = df.select(*by, value.alias("value"))
    if fits_one_task(values):
        return _quantiles_by_sorting(values, by, quantiles)
    non_null = values.filter(F.col("value").isNotNull())
    large_keys = checkpoint(find_large_groups(non_null, by))
    if large_keys.isEmpty():
        return _quantiles_by_sorting(values, by, quantiles)
    small_result = _quantiles_by_sorting(
        attach(values, large_keys, by, "left_anti", "value"), by, quantiles
    )
    large_result = _quantiles_by_binning(
        attach(non_null, large_keys, by, "left_semi", "value"), by, quantiles
    )
    return small_result.unionByName(large_result)


def group_median(df: DataFrame, by: list[str], value: Column, name: str) -> DataFrame:
    """Return the exact median of each group, or null if the group has no values."""
    return group_quantiles(df, by, value, {name: 0.5}).drop("n_values")


def series_median(
    readings: DataFrame,
    series_keys: list[str],
    value: Column,
    name: str,
    may_flood: bool = True,
) -> DataFrame:
    """Return ``n_values`` and the exact median per device, using the cheaper series size check."""
    if may_flood and has_oversized_series(readings, series_keys):
        return group_quantiles(readings, series_keys, value, {name: 0.5})
    return _quantiles_by_sorting(
        readings.select(*series_keys, value.alias("value")), series_keys, {name: 0.5}
    )


def _quantiles_by_sorting(
    values: DataFrame, by: list[str], quantiles: dict[str, float]
) -> DataFrame:
    sorted_df = values.groupBy(*by).agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
    quantile_cols = [
        _quantile_of_sorted(F.col("values"), p).alias(name)
        for name, p in quantiles.items()
    ]
    return sorted_df.select(
        *by, F.size("values").cast("long").alias("n_values"), *quantile_cols
    )


def _log_bin(value: Column) -> Column:
    """Return a logarithmic bin number, non-decreasing in ``value`` for any sign or magnitude."""
    magnitude = F.rint((F.log2(F.abs(value)) + SMALLEST_EXPONENT) * BINS_PER_OCTAVE)
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude)


def _contains_index(start: Column, index: Column) -> Column:
    return (start <= index) & (index < start + F.col("count"))


def _value_at_index(start: Column, index: Column) -> Column:
    return F.max(F.when(_contains_index(start, index), F.col("value")))


def _quantiles_by_binning(
    values: DataFrame, by: list[str], quantiles: dict[str, float]
) -> DataFrame:
    """Find the bins that contain the target indices, then sort only their distinct values."""
    binned = values.withColumn("bin", _log_bin(F.col("value")))
    bin_keys = [*by, "bin"]
    group_window = Window.partitionBy(*by)
    histogram = (
        binned.groupBy(*bin_keys)
        .count()
        .withColumn("n", F.sum("count").over(group_window))
        .withColumn(
            "bin_start",
            F.sum("count").over(group_window.orderBy("bin")) - F.col("count"),
        )
    )
    target_indices = [
        index for p in quantiles.values() for index in _neighbours(F.col("n"), p)
    ]
    is_target_bin = reduce(
        or_, [_contains_index(F.col("bin_start"), index) for index in target_indices]
    )
    target_bins = checkpoint(histogram.filter(is_target_bin).drop("count"))

    candidates = checkpoint(
        attach(binned, target_bins, bin_keys, spread_by="value")
        .groupBy(*bin_keys, "n", "bin_start", "value")
        .count()
    )
    indexed = with_prefix_sum(
        candidates, bin_keys, [F.asc("value")], F.col("count"), "offset"
    )
    value_at = partial(_value_at_index, F.col("bin_start") + F.col("offset"))
    quantile_cols = [
        _interpolate(value_at, F.col("n"), p).alias(name)
        for name, p in quantiles.items()
    ]
    return (
        indexed.groupBy(*by, "n").agg(*quantile_cols).withColumnRenamed("n", "n_values")
    )
