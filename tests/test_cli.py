"""End-to-end CLI tests covering argument parsing, printed output and stored tables."""

import csv
from datetime import time, timedelta

import pytest

from sunledger import Grid, Settings
from sunledger.cli import main
from sunledger.queries.catalog import JOBS, QUERIES
from tests.awkward_fleet import write_tables
from tests.deliveries import FILES, build_source_rows, write_landing_files
from tests.frames import make_timestamp, collect_sorted


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments: str) -> str:
        main(list(arguments))
        return capsys.readouterr().out

    return run_cli


def test_list_shows_every_entry_point_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[1] for line in lines] == [*QUERIES, *JOBS]
    assert all(line.endswith(".") for line in lines)


def test_sql_can_combine_stored_results_and_input_tables(run, sample_dir, warehouse):
    path_args = ["--data", sample_dir, "--output", warehouse.root]
    assert "n_inverters" in run("query", "generation_profile", *path_args)
    statement = (
        "SELECT sum(n_rows) = (SELECT count(*) FROM generation) FROM generation_profile"
    )
    assert "|true" in run("sql", statement, *path_args)
    listed_folders = run("folders", "--output", warehouse.root).split()
    assert listed_folders == warehouse.table("generation_profile").folders()


def test_stage_reports_missing_upstream_stage(run, sample_dir, warehouse, capsys):
    with pytest.raises(SystemExit):
        run("stage", "losses", "--data", sample_dir, "--output", warehouse.root)
    assert "Run the validation stage before losses" in capsys.readouterr().err


def test_files_are_checked_loaded_and_queried(run, tmp_path, warehouse):
    manifest = tmp_path / "manifest.csv"
    with manifest.open("w", encoding="utf-8", newline="") as out:
        header = ("file_id", "file_name", "target_table", "time_format")
        csv.writer(out).writerows([header, *build_source_rows(FILES)[0]])
    file_args = [
        "--landing",
        write_landing_files(tmp_path / "in", FILES),
        "--manifest",
        str(manifest),
    ]
    assert "duplicate_key" in run("check-files", *file_args)
    assert "overlap" in run("load-files", *file_args, "--output", warehouse.root)
    assert "-9223372036854775808" in run(
        "query", "flag_summary", "--data", warehouse.root
    )


def test_settings_are_parsed_by_type():
    settings = Settings()
    for override in [
        ("sustained_days", "5"),
        ("silence", "0.5"),
        ("daylight_end", "20:00"),
    ]:
        settings = settings.with_text(*override)
    assert settings == Settings(
        Grid(daylight_end=time(20)), sustained_days=5, silence=timedelta(minutes=30)
    )
    with pytest.raises(ValueError, match="no setting called"):
        settings.with_text("moonlight", "1")


def test_query_applies_setting_overrides_and_date_range(run, tmp_path, warehouse):
    def run_query(name, *overrides):
        options = [arg for override in overrides for arg in ("--set", override)]
        run(
            "query", name, "--data", str(tmp_path), "--output", warehouse.root, *options
        )
        return [row[2:] for row in collect_sorted(warehouse.read(name))]

    noon = make_timestamp("12:00")
    far_future = make_timestamp("12:00", 9999)
    readings = [
        (timestamp, 1, "a", 0.0, 0.0, 0.0, 1.0) for timestamp in (noon, far_future)
    ]
    write_tables(
        tmp_path, {"generation": readings, "weather": [(noon, 1, "s", 9.0, 9.0, 0.15)]}
    )
    assert run_query("zero_output_by_inverter") == []
    assert run_query("zero_output_by_inverter", "good_sun=0.1") == [(1, 0.3)]
    assert run_query("inverter_coverage") == [(2, 10_000 * 96 - 2)]
    assert run_query("inverter_coverage", "last_day=2025-03-31") == [(1, 2 * 96 - 1)]
    assert run_query("gap_summary", "first_day=2025-03-29", "last_day=2025-03-30") == [
        (2, 191, 101)
    ]
