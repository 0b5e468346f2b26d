"""Test batch job outputs, crash recovery and reruns."""

from pathlib import Path

import pytest

from sunledger import Fleet, Settings, Warehouse
from sunledger.plans import stages
from sunledger.plans.fleet import RAW_TABLES
from sunledger.queries.definitions import definition
from sunledger.sources.inputs import compute_input_version, read_input
from tests.awkward_fleet import write_tables
from tests.crashes import crash_before_commit_of
from tests.frames import make_timestamp, collect_sorted


@pytest.fixture(scope="module")
def bumpy_run(spark, awkward_dir, tmp_path_factory):
    """Crash once in each stage, then return the warehouse and the stages the final retry ran."""
    warehouse = Warehouse.open(spark, str(tmp_path_factory.mktemp("bumpy")))

    def run_pipeline():
        return stages.run_stages(Fleet.from_folder(spark, awkward_dir), warehouse, "v1")

    for crash_table in ("data_gaps", "exports/kpi_plant", "model_validation"):
        with crash_before_commit_of(crash_table):
            run_pipeline()
    return warehouse, run_pipeline()


def test_interrupted_run_resumes_at_first_unfinished_stage(
    spark, awkward_dir, bumpy_run
):
    warehouse, resumed_stages = bumpy_run
    assert resumed_stages == ["losses"]
    # The first version directory belongs to the interrupted attempt.
    assert warehouse.table("data_gaps").latest.number == 2
    assert (
        stages.run_stages(Fleet.from_folder(spark, awkward_dir), warehouse, "v1") == []
    )


@pytest.mark.parametrize("name", stages.KPIS.exports + stages.LOSSES.exports)
def test_exports_match_source_tables(bumpy_run, name):
    assert collect_sorted(bumpy_run[0].export(name).read()) == collect_sorted(
        bumpy_run[0].read(name)
    )


def test_stage_reruns_when_inputs_or_settings_change(spark, sample_dir, warehouse):
    fleet = Fleet.from_folder(spark, sample_dir)
    lenient_fleet = Fleet.from_folder(spark, sample_dir, Settings(good_sun=5.0))
    attempts = [(fleet, "v1"), (fleet, "v1"), (fleet, "v2"), (lenient_fleet, "v2")]
    did_run = [
        stages.run_stage(stages.VALIDATION, f, warehouse, version)
        for f, version in attempts
    ]
    assert did_run == [True, False, True, True]
    assert (
        warehouse.read("generation_clean").filter("flag_zero_output_in_sun").isEmpty()
    )


def test_stage_rejects_missing_or_inconsistent_upstream_tables(
    spark, sample_dir, warehouse
):
    fleet = Fleet.from_folder(spark, sample_dir)
    with pytest.raises(stages.UnfinishedStageError):
        stages.run_stage(stages.KPIS, fleet, warehouse)
    stages.run_stage(stages.VALIDATION, fleet, warehouse, "v1")
    with crash_before_commit_of("data_gaps"):
        stages.run_stage(stages.VALIDATION, fleet, warehouse, "v2")
    with pytest.raises(stages.UnfinishedStageError):
        stages.run_stage(stages.KPIS, fleet, warehouse)


def test_input_version_changes_only_when_files_change(spark, tmp_path: Path):
    write_tables(tmp_path, {})
    initial_version = compute_input_version(spark, str(tmp_path), RAW_TABLES)
    assert compute_input_version(spark, str(tmp_path), RAW_TABLES) == initial_version
    write_tables(tmp_path, {"dc_scale_factors": [(1, 10.0)]})
    assert compute_input_version(spark, str(tmp_path), RAW_TABLES) != initial_version


@pytest.fixture
def generation_and_feed(spark, awkward_dir):
    return [
        read_input(spark, awkward_dir, name)
        for name in ("generation", "generation_feed")
    ]
