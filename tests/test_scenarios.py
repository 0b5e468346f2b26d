"""Scenarios share tables, but each must match the SQL definition with one assumption changed."""

import pytest

from sunledger import Fleet, Settings
from sunledger.queries.definitions import definition
from sunledger.queries.losses import assumption_sensitivity
from tests.comparison import assert_same_rows, run_sql

SQL_EDITS_BY_SCENARIO = {
    "base": {},
    "gamma_mild": {"0.004 *": "0.003 *"},
    "gamma_steep": {"0.004 *": "0.005 *"},
    "sunny_threshold": {"irradiation > 0.1": "irradiation > 0.2"},
    "capacity_threshold": {"irradiation >= 0.5": "irradiation >= 0.7"},
    "day_completeness": {">= 87": ">= 72", "* 10 >= 9 *": "* 4 >= 3 *"},
    "clipping_margin": {"0.98 *": "0.95 *"},
    "low_pi": {"pi_running < 0.9": "pi_running < 0.85"},
    "tolerance": {"0.03 *": "0.05 *"},
}


def assert_matches_edited_sql(results_df, scenario, edits, data_dir):
    sql = definition("plant_figures")
    for old, new in edits.items():
        assert old in sql
        sql = sql.replace(old, new)
    scenario_df = results_df.filter(results_df.scenario == scenario).drop("scenario")
    assert_same_rows(scenario_df, run_sql(sql, data_dir).select(scenario_df.columns))


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    return assumption_sensitivity(spark, awkward_dir)


def test_sunny_threshold_does_not_affect_capacity_sample(spark, sample_dir):
    fleet = Fleet.from_folder(spark, sample_dir, Settings(sunny=0.7))
    assert_same_rows(
        fleet.inverter_capacity, run_sql(definition("inverter_capacity"), sample_dir)
    )
