"""Models fitted to the readings to validate the assumptions of the physics model."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import calibration, models, reports
from sunledger.plans.stages import open_fleet
from sunledger.settings import DEFAULTS, Settings


def healthy_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return readings with positive output from the top half of each plant's inverters."""
    return open_fleet(spark, data_dir, settings).healthy_readings


def holdout_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a reproducible 70/30 train/test split of each plant's days."""
    return models.holdout_days(
        open_fleet(spark, data_dir, settings).healthy_readings, settings
    )


def power_model_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress AC power on irradiation and temperature to estimate each plant's gamma."""
    return models.power_model_fit(
        open_fleet(spark, data_dir, settings).healthy_readings, settings
    )


def model_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the physics and regression models on the same held-out test days."""
    return open_fleet(spark, data_dir, settings).model_validation


def model_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the accuracy of both models on the test days, rounded for display."""
    return reports.model_accuracy(
        open_fleet(spark, data_dir, settings).model_validation
    )


def daily_cross_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run leave-one-day-out cross-validation on both models to avoid relying on one split."""
    fleet = open_fleet(spark, data_dir, settings)
    return models.daily_cross_validation(fleet.healthy_readings, settings)


def robust_power_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an outlier-robust power model per plant on all producing inverters."""
    fleet = open_fleet(spark, data_dir, settings)
    return calibration.robust_power_model(fleet.modelled_readings, settings=settings)


def capacity_gamma_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Jointly fit inverter capacities and each plant's temperature coefficient."""
    fleet = open_fleet(spark, data_dir, settings)
    return calibration.capacity_gamma_calibration(fleet.generation_clean, settings)
