"""Yield, performance ratio, availability and efficiency per inverter-day, inverter and plant.

The performance ratio (PR) is actual energy divided by the theoretical lossless energy for the same
capacity and insolation. It includes only days with nearly complete inverter and weather data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import day_of
from sunledger.functions.joins import attach, broadcast_only_if_small
from sunledger.functions.numeric import as_column, round_for_sorting, holds, total
from sunledger.functions.quantiles import group_quantiles
from sunledger.functions.ranking import with_position, with_rank
from sunledger.operators.availability import availability
from sunledger.operators.cleaning import interval_energy
from sunledger.schemas import INVERTER_KEY, INVERTER_DAY_KEY, PLANT_KEY, PLANT_DAY_KEY
from sunledger.settings import DEFAULTS, Settings


def completeness(n_rows: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Return a device's reading count, ``n_rows``, as a fraction of the slots in a day."""
    return as_column(n_rows) / settings.grid.slots_per_day


def energy_aggregates(settings: Settings = DEFAULTS) -> list[Column]:
    """Return the ``energy_kwh`` and ``n_readings`` aggregates over all readings, clean or not."""
    return [
        total(interval_energy(settings)).alias("energy_kwh"),
        F.count("*").alias("n_readings"),
    ]


def compute_daily_energy(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute energy and reading count per inverter and day."""
    return readings.groupBy(*INVERTER_KEY, day_of()).agg(*energy_aggregates(settings))


def daily_output(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the ``compute_daily_energy`` aggregates and the efficiency inputs in one pass.

    The efficiency inputs are AC and DC power summed over readings with positive DC power.
    """
    has_dc_power = F.col("dc_power") > 0
    return readings.groupBy(*INVERTER_KEY, day_of()).agg(
        *energy_aggregates(settings),
        total(F.when(has_dc_power, F.col("ac_power"))).alias("converted_ac"),
        total(F.when(has_dc_power, F.col("dc_power"))).alias("converted_dc"),
    )


def insolation_aggregates(settings: Settings = DEFAULTS) -> list[Column]:
    """Return the aggregates ``insolation_kwh_m2`` and ``n_weather`` (row count, including nulls)."""
    insolation = total(F.col("irradiation") * settings.grid.slot_hours)
    return [insolation.alias("insolation_kwh_m2"), F.count("*").alias("n_weather")]


def compute_daily_insolation(
    weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute insolation in kWh per square metre and the weather row count per plant and day."""
    return weather.groupBy(*PLANT_KEY, day_of()).agg(*insolation_aggregates(settings))


def efficiency() -> Column:
    """Return the ratio of AC to DC energy as an aggregate over ``daily_output`` rows."""
    return F.try_divide(F.sum("converted_ac"), F.sum("converted_dc")).alias(
        "efficiency"
    )


def compute_inverter_efficiency(daily_totals: DataFrame) -> DataFrame:
    """Compute efficiency from ``daily_output`` for each inverter with any DC input."""
    return (
        daily_totals.filter(F.col("converted_dc") > 0)
        .groupBy(*INVERTER_KEY)
        .agg(efficiency())
    )


def is_valid_day(settings: Settings = DEFAULTS) -> Column:
    """Check whether a day's inverter and weather data meet the completeness threshold for PR."""
    has_readings = completeness("n_readings", settings) >= settings.day_completeness
    has_weather = completeness("n_weather", settings) >= settings.day_completeness
    return holds(has_readings & has_weather)


def inverter_days(
    daily_totals: DataFrame, insolation: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join ``daily_output`` to daily insolation and flag the days that are valid for PR."""
    daily = attach(daily_totals, insolation, PLANT_DAY_KEY, "left")
    return daily.withColumn("pr_valid", is_valid_day(settings))


def _with_availability(daily: DataFrame, uptime: DataFrame) -> DataFrame:
    """Join ``daily_availability`` onto the inverter-days that have at least one reading.

    A full-day outage with no readings is therefore excluded from availability, although its energy
    is still counted as lost.
    """
    count_cols = ["sunny_intervals_up", "sunny_intervals_down"]
    return daily.join(broadcast_only_if_small(uptime), INVERTER_DAY_KEY, "left").fillna(
        0, count_cols
    )


def compute_daily_performance(
    daily: DataFrame,
    plants: DataFrame,
    settings: Settings = DEFAULTS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute specific yield and PR from ``inverter_days`` for the plants in ``plant_capacity``."""
    specific_yield = F.try_divide("energy_kwh", "capacity_kwp")
    pr = F.when(F.col("pr_valid"), F.try_divide(specific_yield, "insolation_kwh_m2"))
    return attach(daily, plants, PLANT_KEY).select(
        *INVERTER_DAY_KEY,
        "energy_kwh",
        "n_readings",
        "insolation_kwh_m2",
        "n_weather",
        completeness("n_readings", settings).alias("completeness"),
        "pr_valid",
        specific_yield.alias("specific_yield"),
        pr.alias("pr"),
        *extra_cols,
    )


def kpi_daily(
    daily: DataFrame,
    uptime: DataFrame,
    plants: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily KPIs for all inverters of the plants in ``plant_capacity``."""
    availability_cols = ["sunny_intervals_up", "sunny_intervals_down", "availability"]
    return compute_daily_performance(
        _with_availability(daily, uptime), plants, settings, availability_cols
    )


def inverter_yields(daily: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute whole-period PR, yield and efficiency per inverter with a capacity and a valid day."""
    is_valid = F.col("pr_valid")
    totals = daily.groupBy(*INVERTER_KEY).agg(
        F.count_if(is_valid).alias("valid_days"),
        F.sum(F.when(is_valid, F.col("energy_kwh"))).alias("energy_valid_kwh"),
        F.sum(F.when(is_valid, F.col("insolation_kwh_m2"))).alias("insolation_valid"),
        F.sum("energy_kwh").alias("energy_total_kwh"),
        efficiency(),
    )
    theoretical_kwh = F.col("capacity_kwp") * F.col("insolation_valid")
    specific_yield = F.try_divide("energy_valid_kwh", "capacity_kwp")
    return (
        totals.filter(F.col("valid_days") > 0)
        .join(capacity, INVERTER_KEY)
        .withColumns(
            {
                "pr": F.try_divide("energy_valid_kwh", theoretical_kwh),
                "specific_yield_per_day": F.try_divide(specific_yield, "valid_days"),
            }
        )
    )


def inverter_kpis(
    yields: DataFrame,
    daily: DataFrame,
    uptime: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add whole-period availability and downtime to ``inverter_yields``."""
    up_intervals = F.sum("sunny_intervals_up")
    down_intervals = F.sum("sunny_intervals_down")
    inverter_availability = (
        _with_availability(daily, uptime)
        .groupBy(*INVERTER_KEY)
        .agg(
            availability(up_intervals, down_intervals).alias("availability"),
            (down_intervals * settings.grid.slot_hours).alias("downtime_hours"),
        )
    )
    return yields.join(inverter_availability, INVERTER_KEY, "left").select(
        *INVERTER_KEY,
        "valid_days",
        "energy_valid_kwh",
        "insolation_valid",
        "capacity_kwp",
        "capacity_own_kwp",
        "pr",
        "specific_yield_per_day",
        "energy_total_kwh",
        "availability",
        "downtime_hours",
        "efficiency",
    )


def with_pr_rank(inverters: DataFrame) -> DataFrame:
    """Add each inverter's rank by PR within its plant."""
    return with_rank(inverters, PLANT_KEY, round_for_sorting("pr"), "pr_rank")


def maintenance_sort_order() -> list[Column]:
    """Return the maintenance sort order: ascending PR with nulls last, then ``source_key``."""
    return [round_for_sorting("pr").asc_nulls_last(), F.asc("source_key")]


def rank_inverters(kpis: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank each plant's inverters by PR and availability, and flag those with the lowest PR."""
    is_bottom = F.col("pr").isNotNull() & (
        F.col("from_bottom") <= settings.bottom_inverters
    )
    return (
        kpis.transform(
            with_position, PLANT_KEY, maintenance_sort_order(), "from_bottom"
        )
        .transform(with_pr_rank)
        .transform(
            with_rank, PLANT_KEY, round_for_sorting("availability"), "availability_rank"
        )
        .withColumn("is_bottom_5", is_bottom)
        .drop("from_bottom")
    )


def _plant_aggregates() -> dict[str, Column]:
    installed_kwp = F.max("capacity_kwp") * F.count("*")
    theoretical_kwh = installed_kwp * F.avg("insolation_valid")
    return {
        "capacity_kwp_per_inverter": F.max("capacity_kwp"),
        "energy_total_mwh": F.sum("energy_total_kwh") / 1000,
        "availability": F.avg("availability"),
        "downtime_hours": F.sum("downtime_hours"),
        "efficiency": F.avg("efficiency"),
        "n_inverters": F.count("*"),
        "pr": F.try_divide(F.sum("energy_valid_kwh"), theoretical_kwh),
        "capacity_mwp": installed_kwp / 1000,
    }


def kpi_plant(inverters: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Aggregate ``inverter_kpis`` by plant. Availability and efficiency are unweighted means.

    ``metrics`` selects the output columns. If it excludes availability and downtime,
    ``inverter_yields`` is sufficient as input.
    """
    aggregates = _plant_aggregates()
    return inverters.groupBy(*PLANT_KEY).agg(
        *[aggregates[name].alias(name) for name in metrics or aggregates]
    )


def pr_range(kpis: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum inverter PR per plant."""
    quantiles = {"pr_min": 0.0, "pr_median": 0.5, "pr_max": 1.0}
    return group_quantiles(kpis, PLANT_KEY, F.col("pr"), quantiles).drop("n_values")
