"""Reporting job that exports all dashboard datasets as CSV to stable paths."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from sunledger.concurrency import run_concurrently
from sunledger.operators import charts, reports
from sunledger.plans.fleet import Fleet
from sunledger.plans.stages import STAGES, run_stages
from sunledger.plans.summaries import count_rows_and_plants
from sunledger.scratch import temporary_checkpoints
from sunledger.sources.tables import Warehouse

REPORTS: dict[str, Callable[[Fleet], DataFrame]] = {
    "model_fit_points": lambda f: charts.model_fit_points(
        f.healthy_readings, f.kpi_inverter
    ),
    "worst_day_profile": lambda f: charts.get_worst_day_profile(
        f.expected_power, f.expected_daily
    ),
    "shortfall_heatmap": lambda f: charts.build_shortfall_heatmap(f.expected_daily),
    "plant_daily_energy": lambda f: reports.report_plant_daily_energy(
        f.generation_clean, f.settings
    ),
    "plant_daily_insolation": lambda f: reports.report_plant_daily_insolation(
        f.weather, f.settings
    ),
    "plant_daily_pr": lambda f: reports.plant_daily_pr(
        f.generation_clean, f.weather, f.kpi_plant, f.settings
    ),
    "plant_comparison": lambda f: reports.report_plant_comparison(f.kpi_plant),
    "inverter_ranking": lambda f: reports.inverter_ranking(f.kpi_inverter),
    "bottom_inverters": lambda f: reports.bottom_inverters(f.kpi_inverter, f.settings),
    "pr_vs_plant_average": lambda f: reports.pr_vs_plant_average(f.kpi_inverter),
    "model_accuracy": lambda f: reports.model_accuracy(f.model_validation),
    "category_share": lambda f: reports.report_category_share(f.expected_power),
    "plant_loss_report": lambda f: reports.report_plant_losses(f.expected_inverter),
    "inverter_loss_ranking": lambda f: reports.report_inverter_loss_ranking(
        f.expected_inverter
    ),
    "plant_daily_pi": lambda f: reports.report_plant_daily_pi(f.expected_daily),
    "sustained_periods": lambda f: reports.report_sustained_periods(f.expected_daily),
}
# Each stage writes the CSV exports of its own tables.
DATASETS = [*(name for stage in STAGES for name in stage.exports), *REPORTS]


def publish(
    fleet: Fleet,
    warehouse: Warehouse,
    input_version: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Overwrite ``exports/<dataset>/current`` and return counts read from the published files.

    Stale stages run first. The reports read only the stage outputs and the weather table.
    """
    run_stages(fleet, warehouse, input_version, force=force)
    materialized_fleet = replace(fleet)
    for stage in STAGES:
        stage.hand_over(warehouse, materialized_fleet)

    def export_report(name: str) -> None:
        warehouse.export(name).replace(REPORTS[name](materialized_fleet))

    with temporary_checkpoints():
        run_concurrently(
            warehouse.spark, *[partial(export_report, name) for name in REPORTS]
        )
    return count_rows_and_plants(
        warehouse.spark, {name: warehouse.export(name) for name in DATASETS}, "dataset"
    )
