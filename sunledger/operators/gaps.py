"""Detect gaps in inverter readings and classify them by scope and energy impact."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.concurrency import run_concurrently
from sunledger.functions.clock import Grid, Period, gap_exceeds, to_micros
from sunledger.functions.joins import asof_join, attach
from sunledger.functions.numeric import holds
from sunledger.functions.series import Extent, find_gaps, with_lag_lead
from sunledger.schemas import INVERTER_KEY, PLANT_KEY, PLANT_TIME_KEY, READING_KEY
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings

NIGHT_ONLY = "night_only_no_energy_impact"
DATA_LOSS = "data_loss_energy_recorded"
POSSIBLE_OUTAGE = "possible_outage"
UNKNOWN = "unknown"

GAP_COLUMNS = [
    *INVERTER_KEY,
    "gap_start",
    "gap_end",
    "n_intervals",
    "daylight_intervals",
    "hours",
    "scope",
    "total_before",
    "total_after",
    "counter_increase_kwh",
    "classification",
]


def _profile_reporting_times(
    generation: DataFrame, settings: Settings
) -> tuple[DataFrame, Period, bool]:
    """Return each plant's distinct timestamps, the period, and whether inverter keys may be skewed.

    One scan is enough because a plant's timestamp count is an upper bound for each inverter's.
    """
    plant_times = checkpoint(generation.select(*PLANT_TIME_KEY).distinct())
    extent = Extent.of(plant_times, PLANT_KEY)
    return plant_times, settings.period(extent.period), extent.may_flood


def find_missing_intervals(
    generation: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's missing slots in the period, with plant-wide and daylight flags.

    Gaps are split by day and joined to the plant's reported slots for that day before being
    exploded, which avoids shuffling or broadcasting slot-level rows.
    """
    grid, slot = settings.grid, F.col("slot")
    plant_times, period, may_be_skewed = _profile_reporting_times(generation, settings)
    gaps = checkpoint(
        find_gaps(generation, INVERTER_KEY, grid, period, may_flood=may_be_skewed)
    )
    reported_slots = (
        _get_reported_slots(plant_times, period, grid)
        .groupBy(
            *PLANT_KEY, (slot - F.pmod(slot, grid.slots_per_day)).alias("midnight")
        )
        .agg(F.collect_list(slot).alias("reported"))
    )
    return (
        attach(
            grid.cut_into_days(gaps), reported_slots, [*PLANT_KEY, "midnight"], "left"
        )
        .withColumn("slot", F.explode(F.sequence("first_slot", "last_slot")))
        .withColumn("date_time", grid.time_of(slot))
        .select(
            *READING_KEY,
            (~holds(F.array_contains("reported", slot))).alias("plant_wide"),
            grid.is_daylight("date_time").alias("daylight"),
        )
    )


def classify_gap() -> Column:
    """Classify a gap: a counter increase indicates data loss, a flat counter a possible outage."""
    is_counter_valid = F.col("total_before") > 0
    increase = F.col("counter_increase_kwh")
    return (
        F.when(F.col("daylight_intervals") == 0, NIGHT_ONLY)
        .when(is_counter_valid & (increase > 0), DATA_LOSS)
        .when(is_counter_valid & (increase == 0), POSSIBLE_OUTAGE)
        .otherwise(UNKNOWN)
    )


def classify_gap_scope(
    plant_wide_share: Column, settings: Settings = DEFAULTS
) -> Column:
    """Classify a gap's scope as ``inverter``, ``mixed`` or ``plant_wide``."""
    return (
        F.when(plant_wide_share == 0, "inverter")
        .when(plant_wide_share <= settings.plant_wide_share, "mixed")
        .otherwise("plant_wide")
    )


def gap_events(
    generation: DataFrame,
    period: Period,
    settings: Settings = DEFAULTS,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Return one row per gap, classified by the lifetime counter values before and after it."""
    counter = F.col("total_yield")
    gaps = find_gaps(
        generation, INVERTER_KEY, settings.grid, period, counter, may_be_skewed
    )
    return describe_gaps(gaps, settings)


def describe_gaps(gaps: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each gap's duration and classify it by its ``before`` and ``after`` counter values."""
    grid = settings.grid
    first_slot = F.col("first_slot")
    last_slot = F.col("last_slot")
    return gaps.select(
        *INVERTER_KEY,
        first_slot,
        last_slot,
        grid.time_of(first_slot).alias("gap_start"),
        grid.time_of(last_slot).alias("gap_end"),
        (last_slot - first_slot + 1).alias("n_intervals"),
        grid.daylight_slots(first_slot, last_slot).alias("daylight_intervals"),
        ((last_slot - first_slot + 1) * grid.slot_hours).alias("hours"),
        F.col("before").alias("total_before"),
        F.col("after").alias("total_after"),
        (F.col("after") - F.col("before")).alias("counter_increase_kwh"),
    ).withColumn("classification", classify_gap())


def _get_reported_slots(
    plant_times: DataFrame, period: Period, grid: Grid
) -> DataFrame:
    aligned_times = plant_times.filter(
        grid.is_on_grid("date_time") & period.contains("date_time")
    )
    return aligned_times.select(
        *PLANT_KEY, grid.slot_at(to_micros("date_time")).alias("slot")
    )


def _number_plant_slots(
    plant_times: DataFrame, period: Period, grid: Grid
) -> DataFrame:
    """Number each plant's reported slots in time order, with a sentinel slot at the period end."""
    sentinels = (
        plant_times.select(*PLANT_KEY)
        .distinct()
        .withColumn("slot", F.lit(grid.slots_in(period).stop))
    )
    row_number = F.row_number().over(Window.partitionBy(*PLANT_KEY).orderBy("slot"))
    return (
        _get_reported_slots(plant_times, period, grid)
        .unionByName(sentinels)
        .withColumn("number", row_number)
    )


def data_gaps(generation: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all gaps in the period with their scope and classification.

    The slots on either side of an inverter's gap are also reported slots of its plant. Subtracting
    their row numbers gives the count of the plant's reported slots inside the gap, so the cost
    scales with the number of gaps rather than their length.
    """
    plant_times, period, may_be_skewed = _profile_reporting_times(generation, settings)
    events, reported_slots = run_concurrently(
        generation.sparkSession,
        lambda: checkpoint(gap_events(generation, period, settings, may_be_skewed)),
        lambda: checkpoint(_number_plant_slots(plant_times, period, settings.grid)),
    )
    slot, row_number = F.col("slot"), F.col("number")
    left_bounds = reported_slots.select(
        *PLANT_KEY, (slot + 1).alias("first_slot"), row_number.alias("left_number")
    )
    right_bounds = reported_slots.select(
        *PLANT_KEY, (slot - 1).alias("last_slot"), row_number.alias("right_number")
    )

    n_reported_in_gap = F.col("right_number") - F.coalesce("left_number", F.lit(0)) - 1
    plant_wide_share = (F.col("n_intervals") - n_reported_in_gap) / F.col("n_intervals")
    return (
        events.transform(
            attach, left_bounds, [*PLANT_KEY, "first_slot"], "left", compressible=True
        )
        .transform(
            attach, right_bounds, [*PLANT_KEY, "last_slot"], "left", compressible=True
        )
        .withColumn("scope", classify_gap_scope(plant_wide_share, settings))
        .select(*GAP_COLUMNS)
    )


def expand_gaps(gaps: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode each gap into one row per missing slot, with the slot timestamp as ``date_time``."""
    grid = settings.grid
    bounds = {
        "first_slot": grid.slot_at(to_micros("gap_start")),
        "last_slot": grid.slot_at(to_micros("gap_end")),
    }
    return grid.expand(gaps.withColumns(bounds))


def impute_outage_readings(gaps: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Impute a zero-power reading for each slot of a possible outage."""
    outages = gaps.filter(F.col("classification") == POSSIBLE_OUTAGE)
    return expand_gaps(outages, settings).select(
        *READING_KEY, F.lit(0.0).alias("ac_power")
    )


def gap_summary(gaps: DataFrame, with_fleet_total: bool = False) -> DataFrame:
    """Count gaps and missing slots by plant and classification, with an optional grand total."""
    group_cols = [*PLANT_KEY, "classification"]
    grouped = (
        gaps.groupingSets([group_cols, []], *group_cols)
        if with_fleet_total
        else gaps.groupBy(*group_cols)
    )
    return grouped.agg(
        F.count("*").alias("events"),
        F.sum("n_intervals").alias("intervals"),
        F.sum("daylight_intervals").alias("daylight_intervals"),
    )


def find_nearest_weather(generation: DataFrame, weather: DataFrame) -> DataFrame:
    """Find the previous and next measurement for each plant timestamp that lacks irradiation.

    The time differences distinguish minor clock skew from a multi-day sensor outage.
    """
    measurements = weather.filter(F.col("irradiation").isNotNull())
    unmatched = (
        generation.groupBy(*PLANT_TIME_KEY)
        .agg(F.count("*").alias("n_readings"))
        .join(measurements, PLANT_TIME_KEY, "left_anti")
    )
    for suffix, direction in (("before", "backward"), ("after", "forward")):
        candidates = measurements.select(
            *PLANT_KEY,
            F.col("date_time").alias(f"time_{suffix}"),
            F.col("irradiation").alias(f"irradiation_{suffix}"),
        )
        unmatched = asof_join(
            checkpoint(unmatched),
            candidates,
            PLANT_KEY,
            "date_time",
            f"time_{suffix}",
            direction,
        )
    return unmatched


def interpolate_weather_gaps(
    weather: DataFrame,
    max_gap: timedelta = timedelta(hours=1),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Linearly interpolate irradiation over time for the slots inside short sensor dropouts.

    A dropout is bounded by two non-null measurements at most ``max_gap`` apart, so both missing
    rows and rows with null irradiation are filled.
    """
    grid = settings.grid
    measurements = weather.filter(F.col("irradiation").isNotNull())
    start_micros = to_micros("time_before")
    end_micros = to_micros("time_after")
    dropouts = (
        with_lag_lead(measurements, PLANT_KEY, ["date_time", "irradiation"])
        .withColumnsRenamed(
            {"previous_date_time": "time_before", "date_time": "time_after"}
        )
        .withColumns(
            {
                "first_slot": grid.slot_after(start_micros),
                "last_slot": grid.slot_before(end_micros),
            }
        )
        .filter(F.col("first_slot") <= F.col("last_slot"))
        .filter(~gap_exceeds("time_before", "time_after", max_gap))
    )
    elapsed_fraction = (to_micros("date_time") - start_micros) / (
        end_micros - start_micros
    )
    irradiation_delta = F.col("irradiation") - F.col("previous_irradiation")
    return grid.expand(dropouts).select(
        *PLANT_TIME_KEY,
        "time_before",
        "time_after",
        (F.col("previous_irradiation") + irradiation_delta * elapsed_fraction).alias(
            "irradiation"
        ),
    )
