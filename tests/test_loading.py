"""Test CSV parsing and ingestion. All file contents, including faults, are synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from sunledger import Warehouse
from sunledger.files import Location
from sunledger.plans.loading import analyse_files, load_files, reconcile_files
from sunledger.queries.definitions import definition
from sunledger.queries.intake import source_line_faults
from sunledger.sources.csv_lines import parse_lines
from sunledger.sources.deliveries import find_line_faults, parse_folder
from sunledger.sources.inputs import read_input
from sunledger.sources.landing import (
    UnreadableFileError,
    list_files_with_line_counts,
    number_lines,
    read_landed_text,
    read_manifest_files,
)
from tests.comparison import read_input_rows
from tests.crashes import crash_before_commit_of
from tests.csv_rules import compute_expected_load
from tests.deliveries import (
    FILES,
    HEADER,
    ISO,
    build_source_rows,
    write_landing_files,
    make_manifest_df,
)
from tests.frames import collect_sorted

NOON = "2025-04-01 12:00:00"
LINES = {
    f"{NOON},1,a,1,2,3,4": None,
    f"{NOON},1,b,-1.e-3,+.5,NaN": None,
    f'"{NOON}","1","c","","NULL","NA","4"': None,
    f"{NOON},1, a": None,
    f"{NOON},1,na": None,
    f"{NOON},1,{'ü' * 15}": None,
    "2024-02-29 23:59:59,1,a": None,
    f"{NOON},1,d,1,2,3,4,": "extra_fields",
    "nonsense,,e,1,5,2,3,4": "extra_fields",
    " ": "null_key",
    NOON: "null_key",
    "nonsense,N/A,f": "null_key",
    f'{NOON},1,""': "null_key",
    HEADER: "bad_time",
    "2025-02-29 12:00:00,x,g": "bad_time",
    "2025-04-01 24:00:00,1,g": "bad_time",
    "2025-04-01 12:00:60,1,g": "bad_time",
    "2025-4-1 12:00:00,1,g": "bad_time",
    "2025-04-01T12:00:00,1,g": "bad_time",
    "0000-04-01 12:00:00,1,g": "bad_time",
    "01-04-2025 12:00,1,g": "bad_time",
    f"{NOON} ,1,g": "bad_time",
    f"{NOON},1.0,h": "bad_number",
    f"{NOON}, 1,h": "bad_number",
    f"{NOON},9223372036854775808,h": "bad_number",
    f'{NOON},1,h,"1,5"': "bad_number",
    f"{NOON},1,h,1e999": "bad_number",
    f"{NOON},1,h,Infinity": "bad_number",
    f"{NOON},1,h,nan": "bad_number",
    f"{NOON},1,h,1d": "bad_number",
    f"{NOON},1,h,0x1p3": "bad_number",
    f"{NOON},1,h,1 ": "bad_number",
    f"{NOON},1,{'x' * 16},.": "bad_number",
    f"{NOON},1,{'x' * 16}": "key_too_long",
    f'{NOON},1,"' + 'x,""' * 5000 + '"': "key_too_long",
    f"{NOON},1,h": None,
    f'{NOON},+01,"a",9': "duplicate_key",
}


def test_each_line_reports_first_matching_fault(any_spark, tmp_path):
    files = [("lines.csv", "generation", ISO, [HEADER, *LINES])]
    parsed_df = parse_folder(
        write_landing_files(tmp_path, files), make_manifest_df(any_spark, files)
    )
    expected = [
        (0, line_number, fault)
        for line_number, fault in enumerate(LINES.values(), 2)
        if fault
    ]
    assert (
        collect_sorted(find_line_faults(parsed_df))
        == expected
        == compute_expected_load(*build_source_rows(files)).faults
    )


def test_archived_sample_faults_match_reference(spark, sample_dir):
    manifest = read_input_rows(sample_dir, "source_files")
    lines = read_input_rows(sample_dir, "source_lines")
    expected = compute_expected_load(manifest, lines)
    assert collect_sorted(source_line_faults(spark, sample_dir)) == expected.faults


def test_parser_codegen_stays_under_jit_method_size_limit(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    tables = [
        read_input(session, sample_dir, name)
        for name in ("source_lines", "source_files")
    ]
    parse_lines(*tables).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = [f"line {n}" * (n % 3) for n in range(1, 999)]
    files = [("long.csv", "generation", ISO, lines), *FILES]
    folder = write_landing_files(
        tmp_path, [*files, ("unlisted.csv", "", "", ["ignored"])], "\r\n"
    )
    text_df = read_landed_text(session, folder)
    assert text_df.select("block").distinct().count() > 10
    assert (
        collect_sorted(number_lines(text_df, make_manifest_df(session, files)))
        == build_source_rows(files)[1]
    )


def assert_accepted_files_loaded(warehouse):
    for name, rows in compute_expected_load(*build_source_rows(FILES)).rows.items():
        assert collect_sorted(warehouse.read(name)) == sorted(rows)


def test_each_file_is_loaded_atomically(any_spark, tmp_path):
    warehouse = Warehouse.open(any_spark, str(tmp_path / "out"))
    report = load_files(
        write_landing_files(tmp_path / "in", FILES),
        make_manifest_df(any_spark, FILES),
        warehouse,
    )
    assert (
        collect_sorted(report)
        == compute_expected_load(*build_source_rows(FILES)).report
    )
    assert [row[5] for row in collect_sorted(report)[:6]] == [
        "loaded",
        "overlap",
        "overlap",
        "faulty",
        "loaded",
        "overlap",
    ]
    assert_accepted_files_loaded(warehouse)


def test_key_hash_collisions_do_not_reject_files(spark, warehouse, tmp_path):
    with patch(
        "sunledger.sources.deliveries.key_hash", return_value=F.hour("date_time") % 2
    ):
        report = load_files(
            write_landing_files(tmp_path / "in", FILES),
            make_manifest_df(spark, FILES),
            warehouse,
        )
    assert (
        collect_sorted(report)
        == compute_expected_load(*build_source_rows(FILES)).report
    )
    assert_accepted_files_loaded(warehouse)


def test_load_is_idempotent_and_restartable(spark, warehouse, tmp_path):
    delivery = write_landing_files(tmp_path / "in", FILES), make_manifest_df(
        spark, FILES
    )
    load_files(*delivery, warehouse)
    with crash_before_commit_of("weather"):
        load_files(*delivery, warehouse)
    assert_accepted_files_loaded(warehouse)
    load_files(*delivery, warehouse)
    assert_accepted_files_loaded(warehouse)


def test_hidden_files_are_discovered_and_loaded(spark, warehouse, tmp_path):
    names = [
        "_a.csv",
        ".a.csv",
        "_a=b.csv",
        "a.csv._COPYING_",
        "_ü [1].csv",
        "a.csv",
        "_empty",
    ]
    files = [(name, *file[1:]) for name, file in zip(names, FILES)]
    delivery = write_landing_files(tmp_path / "in", files), make_manifest_df(
        spark, files
    )
    expected = compute_expected_load(*build_source_rows(files)).report
    findings = reconcile_files(*delivery, warehouse).drop("landed_as")
    assert collect_sorted(findings) == [
        (*row[:2], "present", row[3], True) for row in expected
    ]
    assert collect_sorted(load_files(*delivery, warehouse)) == expected


def test_executors_list_the_folder_and_copy_hidden_files(spark, tmp_path):
    files = [
        (name, "weather", ISO, ["head", "1", "2"])
        for name in ("_a %20.csv", "b", "_absent")
    ]
    folder = write_landing_files(tmp_path / "in ü", files[:2])
    (tmp_path / "in ü" / "_folder").mkdir()
    Location(spark, f"{folder}/c").publish_text("")
    with (
        patch.object(Location, "file_names", side_effect=AssertionError),
        patch.object(Location, "copy_to", side_effect=AssertionError),
    ):
        assert collect_sorted(list_files_with_line_counts(spark, folder)) == [
            ("_a %20.csv", 2),
            ("b", 2),
            ("c", 0),
        ]
        assert read_manifest_files(folder, make_manifest_df(spark, files)).count() == 6


def test_hidden_files_are_read_from_filesystem_unsupported_by_arrow(spark, tmp_path):
    write_landing_files(
        tmp_path / "in", [(name, "weather", ISO, ["head", "1"]) for name in ("_a", "b")]
    )
    mount_key = "fs.viewfs.mounttable.landing.link./mounted"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    with pytest.warns(RuntimeWarning, match="Hadoop client"):
        line_counts = list_files_with_line_counts(spark, "viewfs://landing/mounted/in")
    assert collect_sorted(line_counts) == [("_a", 1), ("b", 1)]


def test_missing_file_fails_load_without_modifying_tables(
    spark, sample_dir, warehouse, tmp_path
):
    delivery = write_landing_files(tmp_path / "in", FILES[1:2]), make_manifest_df(
        spark, FILES[:2]
    )
    with pytest.raises(UnreadableFileError, match="first.csv is listed"):
        analyse_files(
            *delivery, read_input(spark, sample_dir, "dc_scale_factors"), warehouse
        )
    assert warehouse.contents() == []
    findings = reconcile_files(*delivery, warehouse).drop("file_name", "landed_as")
    assert collect_sorted(findings) == [
        (0, "absent", None, False),
        (1, "present", 2, False),
    ]


def test_unlisted_file_stays_pending_until_added_to_manifest(
    spark, warehouse, tmp_path
):
    files = [FILES[0], FILES[4]]
    folder = write_landing_files(tmp_path / "in", files)
    for manifest_files, state, n_rows in [
        (files[:1], "unlisted", 2),
        (files, "present", 4),
    ]:
        reconcile_files(folder, make_manifest_df(spark, manifest_files), warehouse)
        findings = collect_sorted(
            warehouse.read("delivery_findings"), "landed_as", "state", "may_load"
        )
        assert findings == [(files[0][0], "present", True), (files[1][0], state, True)]
        load_files(folder, make_manifest_df(spark, manifest_files), warehouse)
        assert warehouse.read("generation").count() == n_rows
