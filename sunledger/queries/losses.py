"""Expected output, energy losses and root cause analysis."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import charts, diagnosis, losses, patterns, reports, valuation
from sunledger.plans.scenarios import SCENARIOS, Scenarios, compare_scenarios
from sunledger.plans.stages import open_fleet
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.inputs import read_input


def expected_power(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare sunny intervals with the physics model, labelled downtime, clipping or running."""
    return open_fleet(spark, data_dir, settings).expected_power


def expected_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily losses by cause per inverter, with sustained underperformance flagged."""
    return open_fleet(spark, data_dir, settings).expected_daily


def expected_inverter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's full-period downtime, clipping and underperformance losses."""
    return open_fleet(spark, data_dir, settings).expected_inverter


def plant_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each plant's expected, actual and lost energy by cause, without writing tables."""
    return reports.report_plant_losses(
        open_fleet(spark, data_dir, settings).expected_inverter
    )


def assumption_sensitivity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scenarios: Scenarios = SCENARIOS,
) -> DataFrame:
    """Compare plant KPIs and losses under alternative thresholds and temperature coefficients."""
    return compare_scenarios(open_fleet(spark, data_dir, settings), scenarios)


def category_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the share of each plant's sunny intervals spent running, clipping or down."""
    return reports.report_category_share(
        open_fleet(spark, data_dir, settings).expected_power
    )


def inverter_loss_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each plant's inverters by energy loss and report the main causes."""
    fleet = open_fleet(spark, data_dir, settings)
    return reports.report_inverter_loss_ranking(checkpoint(fleet.expected_inverter))


def top_loss_inverters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fleet's top ten inverters by energy loss."""
    return reports.report_top_loss_inverters(
        open_fleet(spark, data_dir, settings).expected_inverter
    )


def plant_daily_pi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily performance index and downtime loss per plant, from complete inverter-days."""
    return reports.report_plant_daily_pi(
        open_fleet(spark, data_dir, settings).expected_daily
    )


def sustained_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods in which an inverter underperformed for three or more consecutive days."""
    return reports.report_sustained_periods(
        open_fleet(spark, data_dir, settings).expected_daily
    )


def sustained_inverters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return inverters with sustained underperformance and their typical performance index."""
    return reports.report_sustained_inverters(
        open_fleet(spark, data_dir, settings).expected_inverter
    )


def downtime_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reported and unreported downtime events with their start, end and energy loss."""
    fleet = open_fleet(spark, data_dir, settings)
    return losses.find_downtime_events(fleet.modelled_intervals, settings)


def thermal_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the modelled energy loss due to module temperature per plant and day."""
    return losses.compute_thermal_losses(
        open_fleet(spark, data_dir, settings).modelled_intervals, settings
    )


def loss_value_eur(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each plant's losses by cause in euros, using point-in-time market prices."""
    fleet = open_fleet(spark, data_dir, settings)
    prices = valuation.get_prices_as_of(
        fleet.weather, read_input(spark, data_dir, "power_prices")
    )
    return valuation.compute_loss_value_eur(fleet.expected_power, checkpoint(prices))


def root_cause_diagnosis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the likely cause of each inverter's losses (e.g. trips or shading), with evidence."""
    fleet = open_fleet(spark, data_dir, settings)
    tables = fleet.expected_power, fleet.generation, fleet.weather, fleet.gap_events
    return diagnosis.diagnose_root_causes(
        *tables, fleet.plant_constants, settings=settings
    )


def performance_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the slope of each inverter's daily performance index to detect gradual degradation."""
    return patterns.fit_performance_trend(
        open_fleet(spark, data_dir, settings).expected_daily
    )


def shortfall_shape_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster inverters by intraday performance index profile to detect shading."""
    return patterns.cluster_shortfall_profiles(
        open_fleet(spark, data_dir, settings).expected_power
    )


def peer_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each inverter's daily energy with its plant's typical inverter, without weather data."""
    fleet = open_fleet(spark, data_dir, settings)
    return patterns.compute_peer_performance(fleet.generation, settings=settings)


def model_fit_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return chart data of actual versus expected power for each plant's best inverter."""
    fleet = open_fleet(spark, data_dir, settings)
    return charts.model_fit_points(fleet.healthy_readings, fleet.pr_ranks)


def worst_day_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return power chart data for the inverter-day with the fleet's largest downtime loss."""
    fleet = open_fleet(spark, data_dir, settings)
    return charts.get_worst_day_profile(fleet.expected_power, fleet.expected_daily)


def shortfall_heatmap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return heatmap data of daily shortfall per inverter, worst first within each plant."""
    return charts.build_shortfall_heatmap(
        open_fleet(spark, data_dir, settings).expected_daily
    )
