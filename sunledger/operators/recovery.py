"""Recover the energy generated during data-loss gaps from each inverter's lifetime counter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.concurrency import run_concurrently
from sunledger.functions.clock import Period, day_of, to_micros
from sunledger.functions.joins import attach
from sunledger.functions.series import find_gaps
from sunledger.operators.cleaning import interval_energy
from sunledger.operators.gaps import DATA_LOSS, classify_gap
from sunledger.schemas import (
    INVERTER_KEY,
    INVERTER_DAY_KEY,
    PLANT_KEY,
    PLANT_TIME_KEY,
    READING_KEY,
)
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings


def _measured_energy(settings: Settings) -> Column:
    return F.zeroifnull(interval_energy(settings))


def _compute_daily_measured_energy(
    generation: DataFrame, settings: Settings
) -> DataFrame:
    return generation.groupBy(*INVERTER_KEY, day_of()).agg(
        F.sum(_measured_energy(settings)).alias("measured_kwh"),
        F.max(F.zeroifnull("ac_power")).alias("peak_kw"),
    )


def _find_data_loss_gaps(
    generation: DataFrame, period: Period, settings: Settings, may_be_skewed: bool
) -> DataFrame:
    """Return data-loss gaps with their counter increase minus the next reading's energy.

    That reading's energy is captured during gap detection, which avoids a join to all readings.
    """
    grid = settings.grid
    first_slot = F.col("first_slot")
    last_slot = F.col("last_slot")
    boundary_values = F.struct("total_yield", _measured_energy(settings).alias("kwh"))
    classification_inputs = {
        "daylight_intervals": grid.daylight_slots(first_slot, last_slot),
        "total_before": F.col("before.total_yield"),
        "counter_increase_kwh": F.col("after.total_yield")
        - F.col("before.total_yield"),
    }
    gaps = find_gaps(
        generation, INVERTER_KEY, grid, period, boundary_values, may_be_skewed
    ).withColumns(classification_inputs)
    return gaps.filter(classify_gap() == DATA_LOSS).select(
        *INVERTER_KEY,
        first_slot,
        last_slot,
        "daylight_intervals",
        grid.time_of(last_slot).alias("gap_end"),
        ((last_slot - first_slot + 1) * grid.slot_hours).alias("hours"),
        (F.col("counter_increase_kwh") - F.col("after.kwh")).alias("unexplained_kwh"),
    )


def _compute_unaligned_energy(generation: DataFrame, settings: Settings) -> DataFrame:
    """Sum the energy of readings not aligned to the time grid, by inverter and preceding slot."""
    grid = settings.grid
    slot_time = grid.time_of(grid.slot_at(to_micros("date_time"))).alias("date_time")
    unaligned = generation.filter(~grid.is_on_grid("date_time"))
    return unaligned.groupBy(*INVERTER_KEY, slot_time).agg(
        F.sum(_measured_energy(settings)).alias("off_grid_kwh")
    )


def _recovered_energy_per_slot(settings: Settings) -> Column:
    """Allocate a gap's unreported energy across its slots.

    Each window partition holds one gap, so its size is bounded by the slot count of the period.
    """
    gap_window = Window.partitionBy(*INVERTER_KEY, "gap_end")
    measured_in_gap_kwh = F.when(
        F.col("date_time") < F.col("gap_end"), F.col("off_grid_kwh")
    )
    unreported_kwh = F.col("unexplained_kwh") - F.zeroifnull(
        F.sum(measured_in_gap_kwh).over(gap_window)
    )
    clamped_kwh = F.greatest(
        F.least(unreported_kwh, F.col("hours") * F.col("peak_kw")), F.lit(0.0)
    )
    irradiation = F.zeroifnull("irradiation")
    daylight_weight = settings.grid.is_daylight("date_time").cast("int") / F.col(
        "daylight_intervals"
    )
    return clamped_kwh * F.coalesce(
        F.try_divide(irradiation, F.sum(irradiation).over(gap_window)), daylight_weight
    )


def recover_unreported_energy(
    generation: DataFrame,
    weather: DataFrame,
    period: Period,
    settings: Settings = DEFAULTS,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Compute measured, recovered and total energy per inverter-day with readings or data loss.

    A gap's unreported energy is the counter increase minus the energy of the readings inside the
    gap and the first reading after it. It is clamped between 0 and the plant's peak inverter power
    times the gap duration, then allocated to the gap's slots in proportion to irradiation. If no
    slot has irradiation, it is split evenly across the daylight slots. Null power is treated as 0.
    """
    daily, gaps = run_concurrently(
        generation.sparkSession,
        lambda: checkpoint(_compute_daily_measured_energy(generation, settings)),
        lambda: checkpoint(
            _find_data_loss_gaps(generation, period, settings, may_be_skewed)
        ),
    )
    peaks = daily.groupBy(*PLANT_KEY).agg(F.max("peak_kw").alias("peak_kw"))
    positive_irradiation = weather.filter(F.col("irradiation") > 0).select(
        *PLANT_TIME_KEY, "irradiation"
    )
    recovered = (
        settings.grid.expand(attach(gaps, peaks, PLANT_KEY))
        .transform(attach, positive_irradiation, PLANT_TIME_KEY, "left")
        .join(_compute_unaligned_energy(generation, settings), READING_KEY, "left")
        .select(
            *INVERTER_KEY,
            day_of(),
            _recovered_energy_per_slot(settings).alias("slot_kwh"),
        )
    )
    return (
        daily.unionByName(recovered, allowMissingColumns=True)
        .groupBy(*INVERTER_DAY_KEY)
        .agg(
            F.zeroifnull(F.sum("measured_kwh")).alias("measured_kwh"),
            F.count("slot_kwh").alias("unreported_intervals"),
            F.zeroifnull(F.sum("slot_kwh")).alias("recovered_kwh"),
        )
        .withColumn("energy_kwh", F.col("measured_kwh") + F.col("recovered_kwh"))
    )
