"""Cleaned readings, data quality flags and gap analysis."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import cleaning, gaps, recovery
from sunledger.plans.stages import open_fleet
from sunledger.settings import DEFAULTS, Settings


def generation_clean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all readings with weather, corrected DC power, interval energy and quality flags."""
    return open_fleet(spark, data_dir, settings).generation_clean


def flag_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clean readings and readings with each quality flag per plant."""
    return cleaning.flag_summary(open_fleet(spark, data_dir, settings).generation_clean)


def missing_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row for each expected inverter reading that is missing."""
    return gaps.find_missing_intervals(
        open_fleet(spark, data_dir, settings).generation, settings
    )


def data_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gaps in the readings, classified as data loss or outage using the lifetime counter."""
    return open_fleet(spark, data_dir, settings).data_gaps


def gap_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each plant's gaps by likely energy impact."""
    return gaps.gap_summary(open_fleet(spark, data_dir, settings).gap_events)


def outage_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute zero-output readings for the missing slots of possible outages."""
    return gaps.impute_outage_readings(
        open_fleet(spark, data_dir, settings).gap_events, settings
    )


def recover_unreported_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily energy per inverter, recovering unreported energy from the lifetime counter."""
    fleet = open_fleet(spark, data_dir, settings)
    return recovery.recover_unreported_energy(
        fleet.generation, fleet.weather, fleet.period, settings, fleet.extent.may_flood
    )


def nearest_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the previous and next irradiation measurement for each reading time without one."""
    fleet = open_fleet(spark, data_dir, settings)
    return gaps.find_nearest_weather(fleet.generation, fleet.weather)


def weather_gap_fill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interpolate irradiation across sensor dropouts of up to an hour."""
    return gaps.interpolate_weather_gaps(
        open_fleet(spark, data_dir, settings).weather, settings=settings
    )
