"""Estimate expected output with a physics model and break down the shortfall by cause.

* downtime: zero output, either reported or imputed for a possible outage
* clipping: output at the plant's inverter limit while expected power is higher
* underperformance: the shortfall of running inverters beyond a tolerance for model error
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import day_of, to_micros
from sunledger.functions.joins import attach
from sunledger.functions.numeric import holds, total
from sunledger.functions.series import with_run_id
from sunledger.operators.availability import INTERVAL_COLUMNS, is_sunny
from sunledger.operators.capacity import temperature_factor
from sunledger.schemas import INVERTER_KEY, PLANT_KEY, PLANT_DAY_KEY
from sunledger.settings import DEFAULTS, Settings

DOWNTIME = "downtime"
CLIPPING = "clipping"
RUNNING = "running"

# The ``kpi_plant`` columns required by the physics model.
MODEL_CONSTANTS = ["capacity_kwp_per_inverter", "efficiency"]


def in_category(category: str) -> Column:
    return F.col("category") == category


def can_be_modelled(settings: Settings = DEFAULTS) -> Column:
    """Check whether an interval is sunny and has a module temperature, as the model requires."""
    return is_sunny(settings) & F.col("module_temperature").isNotNull()


def physics_expected_kw(settings: Settings = DEFAULTS) -> Column:
    """Return the expected AC power in kW of a healthy inverter, given its plant and the weather."""
    dc_kw_at_25c = F.col("capacity_kwp_per_inverter") * F.col("irradiation")
    return dc_kw_at_25c * temperature_factor(settings) * F.col("efficiency")


def shortfall_kwh(settings: Settings = DEFAULTS) -> Column:
    """Return an interval's energy shortfall, which is negative if output exceeds ``expected_kw``."""
    return (F.col("expected_kw") - F.col("ac_power")) * settings.grid.slot_hours


def plant_peaks(clean_readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each plant's peak AC power in sunny intervals, used as its inverter power limit."""
    modelled = clean_readings.filter(can_be_modelled(settings))
    return modelled.groupBy(*PLANT_KEY).agg(F.max("ac_power").alias("peak_kw"))


def plant_models(kpi_plant: DataFrame, peaks: DataFrame) -> DataFrame:
    """Build per-plant parameters for ``expected_power``. Plants without KPIs get null constants."""
    return peaks.join(kpi_plant.select(*PLANT_KEY, *MODEL_CONSTANTS), PLANT_KEY, "left")


def with_expected_kw(
    readings: DataFrame, constants: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter to readings that can be modelled, join plant ``constants`` and add ``expected_kw``."""
    modelled = attach(
        readings.filter(can_be_modelled(settings)), constants, PLANT_KEY, "left"
    )
    return modelled.withColumn("expected_kw", physics_expected_kw(settings))


def expected_power(
    intervals: DataFrame, models: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute expected power, signed shortfall and category for each ``sunny_intervals`` row."""
    actual = F.col("ac_power")
    expected = F.col("expected_kw")
    is_at_limit = actual >= (1 - settings.clipping_margin) * F.col("peak_kw")
    category = (
        F.when(actual == 0, DOWNTIME)
        .when(is_at_limit & (expected > actual), CLIPPING)
        .otherwise(RUNNING)
    )
    return with_expected_kw(intervals, models, settings).select(
        *INTERVAL_COLUMNS,
        expected,
        F.try_divide(actual, expected).alias("performance_index"),
        category.alias("category"),
        shortfall_kwh(settings).alias("shortfall_kwh"),
        "from_gap",
    )


def daily_losses(power: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate ``expected_power`` by inverter and day.

    The performance index (PI) is actual energy divided by expected energy.
    """
    slot_hours = settings.grid.slot_hours

    def sum_for_category(category: str, column: str) -> Column:
        return total(F.when(in_category(category), F.col(column)))

    n_reported = F.count_if(~F.col("from_gap"))
    expected_running = sum_for_category(RUNNING, "expected_kw")
    return power.groupBy(*INVERTER_KEY, day_of()).agg(
        (total("expected_kw") * slot_hours).alias("expected_kwh"),
        (total("ac_power") * slot_hours).alias("actual_kwh"),
        F.count("*").alias("sunny_intervals"),
        sum_for_category(DOWNTIME, "shortfall_kwh").alias("downtime_loss_kwh"),
        sum_for_category(CLIPPING, "shortfall_kwh").alias("clipping_loss_kwh"),
        sum_for_category(RUNNING, "shortfall_kwh").alias("net_running_shortfall_kwh"),
        (expected_running * slot_hours).alias("expected_running_kwh"),
        F.try_divide(sum_for_category(RUNNING, "ac_power"), expected_running).alias(
            "pi_running"
        ),
        F.try_divide(total("ac_power"), total("expected_kw")).alias("pi_total"),
        F.when(n_reported > 0, n_reported).alias("n_readings"),
    )


def flag_complete_days(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``complete``: whether the reading count is near the plant-day's maximum interval count."""
    max_intervals = daily.groupBy(*PLANT_DAY_KEY).agg(
        F.max("sunny_intervals").alias("most_intervals")
    )
    is_complete = F.col("n_readings") >= settings.day_completeness * F.col(
        "most_intervals"
    )
    return attach(daily, max_intervals, PLANT_DAY_KEY).select(
        *daily.columns, holds(is_complete).alias("complete")
    )


def is_low_day(settings: Settings = DEFAULTS) -> Column:
    """Check whether a day is complete and its ``pi_running`` is below the low-PI threshold."""
    return holds(
        F.col("complete") & (F.col("pi_running") < settings.low_performance_index)
    )


def flag_sustained_days(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag low-PI days, and those in a streak of at least ``sustained_days`` consecutive dates."""
    inverter_window = Window.partitionBy(*INVERTER_KEY).orderBy("day_number")
    day_offset = settings.sustained_days - 1
    ends_streak = (
        F.count_if("low_pi_day").over(inverter_window.rangeBetween(-day_offset, 0))
        > day_offset
    )
    in_streak = F.bool_or("ends_streak").over(
        inverter_window.rangeBetween(0, day_offset)
    )
    return (
        daily.withColumns(
            {"low_pi_day": is_low_day(settings), "day_number": F.unix_date("day")}
        )
        .withColumn("ends_streak", ends_streak)
        .withColumn("sustained_underperformance", in_streak)
        .drop("day_number", "ends_streak")
    )


def expected_daily(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag complete days and sustained low-PI days in ``daily_losses``. Scans the input twice."""
    return flag_sustained_days(flag_complete_days(daily, settings), settings)


def expected_inverter(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute whole-period losses per inverter in MWh.

    The tolerance is applied once to the period's net shortfall, so daily surpluses offset daily
    shortfalls and the total loss may differ from expected minus actual energy.
    """
    energy_metrics = [
        "expected",
        "actual",
        "downtime_loss",
        "clipping_loss",
        "net_running_shortfall",
        "expected_running",
    ]
    totals_mwh = {name: F.sum(f"{name}_kwh") / 1000 for name in energy_metrics}
    tolerance_mwh = settings.underperformance_tolerance * totals_mwh["expected_running"]
    underperformance = F.greatest(
        totals_mwh["net_running_shortfall"] - tolerance_mwh, F.lit(0.0)
    )
    return daily.groupBy(*INVERTER_KEY).agg(
        *[energy.alias(f"{name}_mwh") for name, energy in totals_mwh.items()],
        F.count_if("sustained_underperformance").alias("sustained_days"),
        underperformance.alias("underperformance_mwh"),
        F.median(F.when(F.col("complete"), F.col("pi_running"))).alias(
            "median_pi_running"
        ),
        (
            totals_mwh["downtime_loss"] + totals_mwh["clipping_loss"] + underperformance
        ).alias("total_loss_mwh"),
    )


def find_downtime_events(power: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge consecutive downtime intervals, reported or imputed, into events."""
    # Pre-aggregate by slot, since intervals in the same slot always belong to the same event.
    downtime_slots = (
        power.filter(F.col("ac_power") == 0)
        .groupBy(*INVERTER_KEY, settings.grid.next_due("date_time"))
        .agg(
            F.min("date_time").alias("event_start"),
            F.max("date_time").alias("event_end"),
            F.count("*").alias("n_intervals"),
            F.count_if("from_gap").alias("silent_intervals"),
            total(shortfall_kwh(settings)).alias("lost_kwh"),
        )
    )
    start_micros = to_micros("event_start")
    end_micros = to_micros("event_end")
    return (
        with_run_id(
            downtime_slots,
            INVERTER_KEY,
            start_micros,
            settings.grid.slot_micros,
            end_micros,
        )
        .groupBy(*INVERTER_KEY, "run")
        .agg(
            F.min("event_start").alias("event_start"),
            F.max("event_end").alias("event_end"),
            *[
                F.sum(name).alias(name)
                for name in ("n_intervals", "silent_intervals", "lost_kwh")
            ],
        )
        .drop("run")
    )


def compute_thermal_losses(
    modelled: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute modelled thermal loss per plant and day. The loss is negative for cold modules.

    ``modelled`` is the output of ``with_expected_kw``.
    """
    slot_hours = settings.grid.slot_hours
    irradiation = F.col("irradiation")
    expected = F.sum("expected_kw") * slot_hours
    expected_at_25c = (
        F.sum(F.col("capacity_kwp_per_inverter") * irradiation * F.col("efficiency"))
        * slot_hours
    )
    weighted_temperature = F.try_divide(
        F.sum(irradiation * F.col("module_temperature")), F.sum(irradiation)
    )
    return (
        modelled.filter(F.col("expected_kw").isNotNull())
        .groupBy(*PLANT_KEY, day_of())
        .agg(
            expected.alias("expected_kwh"),
            expected_at_25c.alias("expected_at_25c_kwh"),
            (expected_at_25c - expected).alias("thermal_loss_kwh"),
            weighted_temperature.alias("weighted_module_temperature"),
        )
    )
