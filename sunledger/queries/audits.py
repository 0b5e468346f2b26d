"""Data quality audits of the raw tables, before any correction is applied."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import sketches
from sunledger.operators.audits import Evidence, counters, coverage, power, sensors
from sunledger.plans.stages import open_fleet
from sunledger.settings import DEFAULTS, Settings


def _load_evidence(spark: SparkSession, data_dir: str, settings: Settings) -> Evidence:
    return open_fleet(spark, data_dir, settings).evidence


def generation_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row count, time range and inverter count per plant as a post-load check."""
    return coverage.generation_profile(_load_evidence(spark, data_dir, settings))


def inverter_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each inverter's actual and expected reading counts for the period."""
    return coverage.inverter_coverage(_load_evidence(spark, data_dir, settings))


def plant_missing_timestamps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time slots in which a plant has no readings."""
    return coverage.plant_missing_timestamps(_load_evidence(spark, data_dir, settings))


def plant_missing_by_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count plant-wide missing slots per day to identify logger or grid problems."""
    return coverage.plant_missing_by_day(_load_evidence(spark, data_dir, settings))


def plant_missing_day_night(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count plant-wide missing slots in daylight, when energy may be lost, and at night."""
    return coverage.plant_missing_day_night(_load_evidence(spark, data_dir, settings))


def inverter_missing_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find times when a plant reported but an inverter didn't, suggesting a device or link fault."""
    return coverage.inverter_missing_intervals(
        _load_evidence(spark, data_dir, settings)
    )


def longest_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fleet's 20 longest gaps of over an hour between consecutive readings."""
    return coverage.longest_gaps(_load_evidence(spark, data_dir, settings))


def weather_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weather row count, time range, sensors and missing reading count per plant."""
    return sensors.weather_profile(_load_evidence(spark, data_dir, settings))


def time_range_alignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each plant's inverter and weather data cover the same time range."""
    return sensors.time_range_alignment(_load_evidence(spark, data_dir, settings))


def weather_missing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total and daylight slots without a weather reading per plant."""
    return sensors.weather_missing(_load_evidence(spark, data_dir, settings))


def weather_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the range of each weather measurement per plant to detect implausible values."""
    return sensors.weather_ranges(_load_evidence(spark, data_dir, settings))


def frozen_sensors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find weather readings with the same value as the previous and next readings."""
    return sensors.frozen_sensors(_load_evidence(spark, data_dir, settings))


def readings_without_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count inverter readings with no matching weather reading per plant."""
    return sensors.readings_without_weather(_load_evidence(spark, data_dir, settings))


def negative_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count physically impossible negative power and counter values per plant."""
    return power.negative_values(_load_evidence(spark, data_dir, settings))


def power_without_sun(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hours in which inverters report output while irradiation is zero."""
    return power.power_without_sun(_load_evidence(spark, data_dir, settings))


def zero_output_by_inverter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return inverters with zero output in good sun, and the duration in hours."""
    return power.zero_output_by_inverter(_load_evidence(spark, data_dir, settings))


def zero_output_by_plant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count zero-output readings in good sun, and the affected inverters, per plant."""
    return power.zero_output_by_plant(_load_evidence(spark, data_dir, settings))


def acdc_ratio_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact AC/DC ratio quantiles per plant to detect DC scaling errors."""
    return power.acdc_ratio_distribution(_load_evidence(spark, data_dir, settings))


def acdc_ratio_by_inverter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean AC/DC ratio per inverter to distinguish device from plant-wide faults."""
    return power.acdc_ratio_by_inverter(_load_evidence(spark, data_dir, settings))


def acdc_ratio_after_rescale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each rescaled plant's median AC/DC ratio, which should be physically plausible."""
    return power.acdc_ratio_after_rescale(_load_evidence(spark, data_dir, settings))


def dc_scale_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find missing or incorrect DC scale factors and estimate the correct factor."""
    return power.dc_scale_check(_load_evidence(spark, data_dir, settings))


def total_counter_integrity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count decreases and zero values in the lifetime energy counters per plant."""
    return counters.total_counter_integrity(_load_evidence(spark, data_dir, settings))


def daily_counter_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count intraday decreases in the daily energy counters per plant."""
    return counters.daily_counter_drops(_load_evidence(spark, data_dir, settings))


def energy_vs_counter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare typical inverter-day energy from integrated power and from the counter, per plant."""
    return counters.energy_vs_counter(_load_evidence(spark, data_dir, settings))


def counter_across_long_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the lifetime counter increased across each gap of over a day."""
    return counters.counter_across_long_gaps(_load_evidence(spark, data_dir, settings))


def peer_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each long gap's counter increase with a healthy peer's output during that gap."""
    return counters.peer_energy(_load_evidence(spark, data_dir, settings))


def approx_acdc_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate AC/DC ratio quantiles per plant in one pass, with rank error within 0.02%."""
    return sketches.approx_acdc_quantiles(
        open_fleet(spark, data_dir, settings).generation
    )


def approx_daily_inverter_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily counts of reporting inverters and of those with zero output in good sun."""
    fleet = open_fleet(spark, data_dir, settings)
    return sketches.approx_daily_inverter_counts(
        fleet.generation, fleet.weather, settings
    )
