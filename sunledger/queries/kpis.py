"""Capacity, availability and performance ratio KPIs, and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import availability, kpis, reports
from sunledger.plans.stages import open_fleet
from sunledger.settings import DEFAULTS, Settings


def inverter_capacity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's estimated DC capacity and the plant-level value used for KPIs."""
    return open_fleet(spark, data_dir, settings).inverter_capacity


def plant_capacity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the median inverter capacity per plant."""
    return open_fleet(spark, data_dir, settings).plant_capacity


def inverter_efficiency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the ratio of AC energy to corrected DC energy per inverter."""
    return kpis.compute_inverter_efficiency(
        open_fleet(spark, data_dir, settings).daily_output
    )


def interval_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each inverter's sunny intervals as up, down or excluded."""
    fleet = open_fleet(spark, data_dir, settings)
    return availability.classify_intervals(
        fleet.generation, fleet.gap_events, fleet.weather, fleet.period, settings
    )


def daily_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute availability per inverter and day, including full-day outages."""
    return availability.daily_availability(
        open_fleet(spark, data_dir, settings).sunny_intervals
    )


def inverter_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each inverter's failure count, and its MTBF and MTTR in sunny hours."""
    fleet = open_fleet(spark, data_dir, settings)
    return availability.inverter_reliability(fleet.sunny_intervals, settings)


def kpi_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return energy, insolation, yield, performance ratio and availability per inverter-day."""
    return open_fleet(spark, data_dir, settings).kpi_daily


def kpi_inverter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's KPIs for the full period, ranked within its plant."""
    return open_fleet(spark, data_dir, settings).kpi_inverter


def kpi_plant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return capacity, energy, availability, efficiency and performance ratio per plant."""
    return open_fleet(spark, data_dir, settings).kpi_plant


def pr_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the minimum, median and maximum inverter performance ratio per plant."""
    return kpis.pr_range(open_fleet(spark, data_dir, settings).pr_ranks)


def plant_daily_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report energy production per plant and day."""
    return reports.report_plant_daily_energy(
        open_fleet(spark, data_dir, settings).generation, settings
    )


def plant_daily_insolation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report insolation per plant and day."""
    return reports.report_plant_daily_insolation(
        open_fleet(spark, data_dir, settings).weather, settings
    )


def plant_daily_pr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily performance ratio per plant, flagging days that meet the completeness threshold."""
    fleet = open_fleet(spark, data_dir, settings)
    capacities = kpis.kpi_plant(fleet.inverter_yields, ["capacity_mwp"])
    return reports.plant_daily_pr(fleet.generation, fleet.weather, capacities, settings)


def plant_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare plants by capacity, energy, performance ratio and availability."""
    return reports.report_plant_comparison(
        open_fleet(spark, data_dir, settings).kpi_plant
    )


def inverter_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each plant's inverters by performance ratio and by availability."""
    return reports.inverter_ranking(open_fleet(spark, data_dir, settings).kpi_inverter)


def bottom_inverters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each plant's five inverters with the lowest performance ratio, for maintenance."""
    return reports.bottom_inverters(
        open_fleet(spark, data_dir, settings).inverter_kpis, settings
    )


def pr_vs_plant_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the deviation of each inverter's performance ratio from its plant's average."""
    return reports.pr_vs_plant_average(open_fleet(spark, data_dir, settings).pr_ranks)
