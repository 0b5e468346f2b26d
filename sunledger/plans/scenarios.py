"""Sensitivity analysis of plant KPIs and losses under alternative settings."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.concurrency import run_concurrently
from sunledger.operators.availability import is_sunny
from sunledger.plans.fleet import Fleet
from sunledger.plans.summaries import with_plant_results
from sunledger.schemas import PLANT_KEY
from sunledger.scratch import checkpoint

# Maps each scenario name to its ``Settings`` overrides.
Scenarios = Mapping[str, Mapping[str, object]]
SCENARIOS: Scenarios = {
    "base": {},
    "gamma_mild": {"gamma": -0.003},
    "gamma_steep": {"gamma": -0.005},
    "sunny_threshold": {"sunny": 0.2},
    "capacity_threshold": {"strong_sun": 0.7},
    "day_completeness": {"day_completeness": 0.75},
    "clipping_margin": {"clipping_margin": 0.05},
    "low_pi": {"low_performance_index": 0.85},
    "tolerance": {"underperformance_tolerance": 0.05},
}
LOSS_METRICS = [
    "expected_mwh",
    "downtime_loss_mwh",
    "clipping_loss_mwh",
    "underperformance_mwh",
    "total_loss_mwh",
    "sustained_days",
]

_UNDERPERFORMANCE_SETTINGS = {
    "low_performance_index",
    "sustained_days",
    "underperformance_tolerance",
}
_LOSS_SETTINGS = _UNDERPERFORMANCE_SETTINGS | {"clipping_margin"}
_DAILY_SETTINGS = _LOSS_SETTINGS | {"day_completeness"}
_MODEL_SETTINGS = _DAILY_SETTINGS | {"gamma", "standard_temperature", "strong_sun"}
# Settings known not to affect each expensive table. Overriding any other forces a recompute.
UNUSED_SETTINGS_BY_TABLE = {
    "extent": _MODEL_SETTINGS | {"sunny"},
    "gap_events": _MODEL_SETTINGS | {"sunny"},
    "daily_output": _MODEL_SETTINGS | {"sunny"},
    "sunny_readings": _MODEL_SETTINGS,
    "sunny_outages": _MODEL_SETTINGS,
    "daily_availability": _MODEL_SETTINGS,
    "plant_peaks": _MODEL_SETTINGS,
    "inverter_days": _MODEL_SETTINGS - {"day_completeness"} | {"sunny"},
    "own_capacity": _DAILY_SETTINGS | {"sunny"},
    "plant_models": _LOSS_SETTINGS,
    "daily_losses": _UNDERPERFORMANCE_SETTINGS,
}
# Raising the ``sunny`` threshold only removes rows from these tables, so filtering is enough.
SUNNY_TABLES = ["sunny_readings", "sunny_outages"]


def _build_scenario_fleet(base: Fleet, overrides: Mapping[str, object]) -> Fleet:
    """Copy ``base`` with the settings overrides applied, reusing all unaffected tables."""
    fleet = replace(base, settings=replace(base.settings, **overrides))
    reusable_tables = [
        name
        for name, unused in UNUSED_SETTINGS_BY_TABLE.items()
        if overrides.keys() <= unused
    ]
    for name, table in zip(reusable_tables, base.together(*reusable_tables)):
        fleet.reuse(name, table)
    if (
        overrides.keys() <= _MODEL_SETTINGS | {"sunny"}
        and fleet.settings.sunny > base.settings.sunny
    ):
        for name, table in zip(SUNNY_TABLES, base.together(*SUNNY_TABLES)):
            fleet.reuse(name, table.filter(is_sunny(fleet.settings)))
    return fleet


def compare_scenarios(fleet: Fleet, scenarios: Scenarios = SCENARIOS) -> DataFrame:
    """Return one row per plant and scenario, matching a standalone run of each scenario."""
    if not scenarios:
        raise ValueError("Give at least one scenario")
    # Copy the fleet to exclude any tables that were stored under its original settings.
    base = replace(fleet)

    def checkpoint_table(name: str) -> None:
        base.reuse(name, checkpoint(getattr(base, name)))

    def run_scenario(name: str) -> DataFrame:
        scenario_fleet = _build_scenario_fleet(base, scenarios[name])
        plants = base.daily_output.select(
            *PLANT_KEY, F.lit(name).alias("scenario")
        ).distinct()
        tables = scenario_fleet.together("kpi_plant", "expected_inverter")
        return checkpoint(with_plant_results(plants, *tables, LOSS_METRICS))

    run_concurrently(
        base.spark,
        partial(checkpoint_table, "gap_events"),
        partial(checkpoint_table, "daily_output"),
    )
    result_dfs = run_concurrently(
        base.spark, *[partial(run_scenario, name) for name in scenarios]
    )
    return reduce(DataFrame.union, result_dfs)
