"""Single-pass approximate aggregations with known error, for low-cost summaries at any scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import day_of
from sunledger.operators.audits.evidence import acdc_ratio
from sunledger.operators.cleaning import is_zero_output_in_sun, join_weather
from sunledger.schemas import INVERTER_KEY, PLANT_KEY
from sunledger.settings import DEFAULTS, Settings

# HyperLogLog sketches with 2^15 registers have a standard error below 0.6%.
SKETCH_BITS = 15


def approx_acdc_quantiles(
    generation: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate AC/DC ratio quantiles per plant, with relative rank error at most ``rank_error``."""
    quantiles = {"p05_ratio": 0.05, "median_ratio": 0.5, "p95_ratio": 0.95}
    estimates = F.percentile_approx(
        acdc_ratio(), list(quantiles.values()), round(1 / rank_error)
    )
    return (
        generation.filter((F.col("dc_power") > 0) & F.col("ac_power").isNotNull())
        .groupBy(*PLANT_KEY)
        .agg(
            F.count("*").alias("n_ratios"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_daily_inverter_counts(
    generation: DataFrame, weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily counts of reporting inverters and of those with zero output in good sun."""

    def approx_count_inverters(condition: Column) -> Column:
        inverter_hash = F.when(condition, F.xxhash64(*INVERTER_KEY))
        return F.hll_sketch_estimate(F.hll_sketch_agg(inverter_hash, SKETCH_BITS))

    good_sun_weather = weather.filter(F.col("irradiation") > settings.good_sun)
    return (
        join_weather(generation, good_sun_weather)
        .groupBy(day_of())
        .agg(
            F.count("*").alias("n_readings"),
            approx_count_inverters(F.lit(True)).alias("inverters_reporting"),
            approx_count_inverters(is_zero_output_in_sun(settings)).alias(
                "inverters_zero_in_sun"
            ),
        )
    )
