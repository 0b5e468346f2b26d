"""Audits of power plausibility and consistency between AC power, DC power and irradiation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.numeric import round_for_display
from sunledger.functions.quantiles import group_median, group_quantiles
from sunledger.operators.audits.evidence import Evidence, acdc_ratio
from sunledger.operators.cleaning import join_weather
from sunledger.schemas import INVERTER_KEY, PLANT_KEY


def _filter_positive_dc_power(evidence: Evidence) -> DataFrame:
    return evidence.generation.filter(F.col("dc_power") > 0)


def negative_values(evidence: Evidence) -> DataFrame:
    """Count negative power and counter values per plant."""
    return evidence.plants.select(
        *PLANT_KEY, "neg_dc", "neg_ac", "neg_daily", "neg_total"
    )


def power_without_sun(evidence: Evidence) -> DataFrame:
    """Report output at zero irradiation by plant and hour. It is harmless at dawn but not noon."""
    producing = evidence.plant_times.filter(F.col("producing_rows") > 0)
    return (
        join_weather(producing, evidence.weather, "inner", spread_by="date_time")
        .filter(F.col("irradiation") == 0)
        .groupBy(*PLANT_KEY, F.hour("date_time").alias("hour"))
        .agg(
            F.sum("producing_rows").alias("n_rows"),
            round_for_display(F.max("max_ac"), 1).alias("max_ac_kw"),
        )
    )


def zero_output_by_inverter(evidence: Evidence) -> DataFrame:
    """Return the inverters with zero output in sunlight and the total duration for each."""
    hours = F.col("zero_output_intervals") * evidence.settings.grid.slot_hours
    return evidence.standstills.withColumn(
        "zero_output_hours", round_for_display(hours, 1)
    )


def zero_output_by_plant(evidence: Evidence) -> DataFrame:
    """Count zero-output intervals in sunlight and affected inverters per plant."""
    return evidence.standstills.groupBy(*PLANT_KEY).agg(
        F.sum("zero_output_intervals").alias("zero_output_intervals"),
        F.count("*").alias("inverters_affected"),
    )


def acdc_ratio_distribution(evidence: Evidence) -> DataFrame:
    """Compute exact AC/DC ratio quantiles per plant. A ratio near 0.098 means DC is 10x too high."""
    quantiles = {"median_ratio": 0.5, "p05_ratio": 0.05, "p95_ratio": 0.95}
    ratios = group_quantiles(
        _filter_positive_dc_power(evidence), PLANT_KEY, acdc_ratio(), quantiles
    )
    return ratios.join(evidence.plants, PLANT_KEY).select(
        *PLANT_KEY,
        F.col("converting_rows").alias("n_rows"),
        *[round_for_display(name, 4) for name in quantiles],
        round_for_display("max_dc", 1),
        round_for_display("max_ac", 1),
    )


def acdc_ratio_by_inverter(evidence: Evidence) -> DataFrame:
    """Return each inverter's mean AC/DC ratio.

    This distinguishes a plant-wide scaling error from a single faulty device.
    """
    active_inverters = evidence.inverters.filter(F.col("converting_rows") > 0)
    return active_inverters.select(*INVERTER_KEY, round_for_display("mean_ratio", 4))


def acdc_ratio_after_rescale(evidence: Evidence) -> DataFrame:
    """Compute the median AC/DC ratio after rescaling, for each plant with a scale factor."""
    readings = attach(
        _filter_positive_dc_power(evidence), evidence.scale_factors, PLANT_KEY
    )
    ratio = F.try_divide("ac_power", F.col("dc_power") / F.col("scale_factor"))
    medians = group_median(
        readings, [*PLANT_KEY, "scale_factor"], ratio, "median_ratio_after_fix"
    )
    return medians.select(
        *PLANT_KEY, "scale_factor", round_for_display("median_ratio_after_fix", 4)
    )


def dc_scale_check(evidence: Evidence) -> DataFrame:
    """Check whether each plant's scale factor (default 1) gives a plausible AC/DC ratio.

    Also suggest a power of ten that does, if there is one.
    """
    min_ratio = evidence.settings.min_plausible_ratio
    max_ratio = evidence.settings.max_plausible_ratio
    median = F.col("raw_median_ratio")

    def is_plausible(factor: Column) -> Column:
        return (median * factor).between(min_ratio, max_ratio)

    exponent = F.rint(F.log10(F.try_divide(F.lit((min_ratio + max_ratio) / 2), median)))
    # Parsing gives the double nearest to a power of ten, which pow() does not guarantee.
    power_of_ten = F.concat(F.lit("1e"), exponent.try_cast("int")).cast("double")
    factor = F.coalesce("scale_factor", F.lit(1.0))
    return (
        group_median(
            _filter_positive_dc_power(evidence),
            PLANT_KEY,
            acdc_ratio(),
            "raw_median_ratio",
        )
        .filter(median.isNotNull())
        .join(evidence.scale_factors, PLANT_KEY, "left")
        .select(
            *PLANT_KEY,
            median,
            factor.alias("scale_factor"),
            is_plausible(factor).alias("plausible"),
            F.when(is_plausible(power_of_ten), power_of_ten).alias("suggested_factor"),
        )
    )
