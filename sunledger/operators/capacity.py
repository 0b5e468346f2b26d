"""DC capacity at standard test conditions (STC), estimated from inverter readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.quantiles import group_median, series_median
from sunledger.schemas import INVERTER_KEY, PLANT_KEY
from sunledger.settings import DEFAULTS, Settings


def excess_temperature(settings: Settings = DEFAULTS) -> Column:
    """Return the module temperature minus the STC reference temperature."""
    return F.col("module_temperature") - settings.standard_temperature


def temperature_factor(settings: Settings = DEFAULTS) -> Column:
    """Return the temperature derating factor, as a fraction of rated power."""
    return 1 + settings.gamma * excess_temperature(settings)


def is_strong_sun(settings: Settings = DEFAULTS) -> Column:
    return F.col("irradiation") >= settings.strong_sun


def select_capacity_samples(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter to clean, high-irradiation readings with positive DC power."""
    return readings.filter(
        F.col("is_clean") & is_strong_sun(settings) & (F.col("dc_power") > 0)
    )


def own_capacity(
    readings: DataFrame, settings: Settings = DEFAULTS, may_be_skewed: bool = True
) -> DataFrame:
    """Estimate capacity as the median STC-corrected DC power of each inverter that has samples."""
    stc_power = F.try_divide(
        "dc_power", F.col("irradiation") * temperature_factor(settings)
    )
    samples = select_capacity_samples(readings, settings)
    medians = series_median(
        samples, INVERTER_KEY, stc_power, "capacity_own_kwp", may_be_skewed
    )
    return medians.withColumnRenamed("n_values", "n_samples")


def plant_capacity(inverter_capacities: DataFrame) -> DataFrame:
    """Return the median inverter capacity for each plant.

    All KPIs use this common baseline. Measured against its own capacity, an inverter that has
    always underperformed would look healthy.
    """
    return group_median(
        inverter_capacities, PLANT_KEY, F.col("capacity_own_kwp"), "capacity_kwp"
    )


def inverter_capacity(
    inverter_capacities: DataFrame, plant_capacities: DataFrame
) -> DataFrame:
    """Left-join each inverter's estimated capacity with its plant's median capacity."""
    return attach(inverter_capacities, plant_capacities, PLANT_KEY, "left")
