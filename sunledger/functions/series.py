"""Time series operators: lag/lead, runs of consecutive rows and gap detection.

A series is the rows of one device, with one row per timestamp. If the device reports on schedule,
the time span bounds the series length regardless of fleet size, and one task can sort it.
Oversized series are detected and split across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import EMPTY_PERIOD, Grid, Period, day_of, to_micros
from sunledger.functions.joins import attach
from sunledger.functions.numeric import holds
from sunledger.functions.ranking import assign_range_buckets
from sunledger.functions.sizing import (
    has_large_group,
    find_large_groups,
    get_max_group_rows,
)
from sunledger.scratch import checkpoint


def build_time_grid(spark: SparkSession, period: Period, grid: Grid) -> DataFrame:
    """Return one ``date_time`` row for each grid slot in ``period``."""
    slots = grid.slots_in(period)
    return spark.range(slots.start, slots.stop).select(
        grid.time_of("id").alias("date_time")
    )


@dataclass(frozen=True)
class Extent:
    """A table's date range, and whether any of its series is too large for one task."""

    period: Period
    may_flood: bool

    @classmethod
    def of(cls, readings: DataFrame, series_keys: list[str]) -> "Extent":
        """Compute the extent of ``readings`` in one pass over the key columns."""
        series_stats = readings.groupBy(*series_keys).agg(
            F.min("date_time").alias("first"),
            F.max("date_time").alias("last"),
            F.count("*"),
        )
        first_day, last_day, max_length = series_stats.agg(
            day_of(F.min("first")),
            day_of(F.max("last")),
            F.max(series_stats.columns[-1]),
        ).first()
        if first_day is None:
            return cls(EMPTY_PERIOD, False)
        return cls(
            Period(first_day, last_day), max_length > get_max_group_rows(readings)
        )


def has_oversized_series(readings: DataFrame, series_keys: list[str]) -> bool:
    """Return whether any series is too large for one task. Scans the key columns of all rows.

    The time span bounds the number of minute-aligned rows, so only unaligned rows are counted.
    """
    minute = F.window("date_time", "1 minute")["start"]
    timestamps = readings.select(*series_keys, "date_time", minute.alias("minute"))
    return has_large_group(
        timestamps.filter(F.col("date_time") != F.col("minute")), series_keys
    )


def with_lag_lead(
    readings: DataFrame,
    series_keys: list[str],
    lag_cols: Sequence[str],
    lead_cols: Sequence[str] = (),
    may_flood: bool = True,
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>`` from adjacent rows, regardless of time gaps.

    Detecting oversized series costs a scan of the key columns, skipped if ``may_flood`` is false.
    """

    def add_lag_lead(df: DataFrame, by: list[str]) -> DataFrame:
        time_window = Window.partitionBy(*by).orderBy("date_time")
        return df.withColumns(
            {f"previous_{name}": F.lag(name).over(time_window) for name in lag_cols}
            | {f"next_{name}": F.lead(name).over(time_window) for name in lead_cols}
        )

    if not (may_flood and has_oversized_series(readings, series_keys)):
        return add_lag_lead(readings, series_keys)

    oversized_keys = checkpoint(find_large_groups(readings, series_keys))
    regular_df, oversized_df = (
        attach(readings, oversized_keys, series_keys, how, "date_time").select(
            *readings.columns
        )
        for how in ("left_anti", "left_semi")
    )
    # Pad each bucket of an oversized series with the nearest row from each adjacent bucket.
    bucketed = assign_range_buckets(oversized_df, series_keys, [F.asc("date_time")])
    bucket_keys = [*series_keys, "_range"]
    row = F.struct(*sorted({"date_time", *lag_cols, *lead_cols}))
    bucket_window = Window.partitionBy(*series_keys).orderBy("_range")
    adjacent_rows = F.array(
        F.lag("last").over(bucket_window), F.lead("first").over(bucket_window)
    )
    boundary_rows = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            F.min_by(row, "date_time").alias("first"),
            F.max_by(row, "date_time").alias("last"),
        )
        .withColumn("outside", adjacent_rows)
        .select(
            *bucket_keys,
            F.inline(F.array_compact("outside")),
            F.lit(True).alias("_borrowed"),
        )
    )
    padded = add_lag_lead(
        bucketed.unionByName(boundary_rows, allowMissingColumns=True), bucket_keys
    )
    oversized_result = padded.filter(F.col("_borrowed").isNull()).drop(
        "_range", "_borrowed"
    )
    return add_lag_lead(regular_df, series_keys).unionByName(oversized_result)


def with_run_id(
    df: DataFrame,
    series_keys: list[str],
    start: Column,
    max_step: int,
    end: Column | None = None,
) -> DataFrame:
    """Add a ``run`` id that increments when a row is more than ``max_step`` after the previous one.

    ``start`` is a row's integer position; ``end`` is its end position if the row covers a range.
    A series must have at most one row per slot.
    """
    window = Window.partitionBy(*series_keys).orderBy("_start")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.col("_start") - F.lag("_start" if end is None else end).over(window)
    return (
        df.withColumn("_start", start)
        .withColumn("_opens_run", ~holds(step <= max_step))
        .withColumn("run", F.count_if("_opens_run").over(cumulative_window))
        .drop("_start", "_opens_run")
    )


def find_gaps(
    readings: DataFrame,
    series_keys: list[str],
    grid: Grid,
    period: Period,
    bracket: Column | None = None,
    may_flood: bool = True,
) -> DataFrame:
    """Return each series' maximal runs of missing slots, as ``first_slot`` and ``last_slot``.

    Gaps are clipped to ``period`` and include leading and trailing gaps. An off-grid row fills no
    slot, so it does not split a gap. ``before`` and ``after`` are the values of ``bracket`` on the
    nearest rows outside the gap.

    Gaps are derived from the spacing of adjacent rows, so the full grid is never materialised.
    """
    value = F.lit(None).cast("double") if bracket is None else bracket
    projected = readings.select(
        *series_keys,
        "date_time",
        grid.next_due("date_time").alias("due"),
        value.alias("value"),
    )
    lagged = with_lag_lead(
        projected, series_keys, ["due", "value"], ["date_time"], may_flood
    )

    is_late = F.col("previous_due") < F.col("date_time")
    is_first = F.col("previous_due").isNull()
    is_last = F.col("next_date_time").isNull()
    slots = grid.slots_in(period)
    start = F.lit(slots.start).cast("long")
    end = F.lit(slots.stop - 1).cast("long")
    first_missing = F.greatest(grid.slot_at(to_micros("previous_due")), start)
    last_missing = F.least(grid.slot_before(to_micros("date_time")), end)
    next_slot = F.greatest(grid.slot_at(to_micros("due")), start)
    candidate_gaps = F.array(
        _gap_struct(first_missing, last_missing, "previous_value", "value"),
        _gap_struct(F.when(is_last, next_slot), end, "value", None),
    )
    gaps = (
        lagged.filter(is_late | is_first | is_last)
        .select(*series_keys, F.inline(candidate_gaps))
        .filter("first_slot <= last_slot")
    )

    # Gaps on either side of an off-grid row are contiguous, so merge them.
    return (
        with_run_id(gaps, series_keys, F.col("first_slot"), 1, end=F.col("last_slot"))
        .groupBy(*series_keys, "run")
        .agg(
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
            F.min_by("before", "first_slot").alias("before"),
            F.max_by("after", "first_slot").alias("after"),
        )
        .drop("run")
    )


def _gap_struct(
    first_slot: Column, last_slot: Column, before_col: str, after_col: str | None
) -> Column:
    """Build a struct with a gap's slot range and the values before and after it."""
    return F.struct(
        first_slot.alias("first_slot"),
        last_slot.alias("last_slot"),
        F.col(before_col).alias("before"),
        (F.col(after_col) if after_col else F.lit(None)).alias("after"),
    )
