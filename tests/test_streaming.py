"""Streaming results must match batch results regardless of arrival order, batching or restarts."""

import os
import random
import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from sunledger.plans.loading import load_files
from sunledger.plans.summaries import summarize_loaded_plants
from sunledger.queries.definitions import definition
from sunledger.schemas import INPUT_SCHEMAS
from sunledger.sources.deliveries import screen_files
from sunledger.sources.inputs import stream_input
from sunledger.sources.landing import stream_arrivals
from sunledger.sources.tables import Table
from sunledger.streaming import alerts, ingest, totals
from tests.crashes import crash_before_commit_of
from tests.csv_rules import compute_expected_load
from tests.deliveries import (
    FILES,
    build_source_rows,
    write_landing_files,
    make_manifest_df,
)
from tests.frames import make_arrow_table, make_timestamp, collect_sorted


def write_input_batch(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    part_path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(make_arrow_table(INPUT_SCHEMAS[table_name], rows), part_path)
    # Backdate each file a month further than the previous one; the stream must still process it.
    mtime = part_path.stat().st_mtime - timedelta(days=30 * part_index).total_seconds()
    os.utime(part_path, (mtime, mtime))


def make_out_of_order_batches(table_name: str, rows: list[tuple]) -> list[list[tuple]]:
    """Split rows into three batches so that whole days and individual rows arrive out of order."""
    rng = random.Random(table_name)
    batches = [[], [], []]
    for row in rows:
        by_day = table_name != "generation_feed" and (
            row[1] % 2 == 0 or rng.random() < 0.5
        )
        batch_rng = (
            random.Random(f"{table_name} {row[2]} {row[0].date()}") if by_day else rng
        )
        batches[batch_rng.randrange(3)].append(row)
    return batches


def make_reading(timestamp, counter, source_key="a"):
    return timestamp, 1, source_key, 0.0, 4.0, 0.0, counter


def test_running_stream_opens_closes_splits_and_retracts_alert(
    spark, warehouse, tmp_path
):
    write_input_batch(
        tmp_path, "generation", [make_reading(make_timestamp("23:00"), 1.0)]
    )
    readings_df = stream_input(spark, str(tmp_path), "generation")
    query = alerts.start_silence_alerts_stream(
        readings_df, warehouse, every="100 milliseconds"
    )

    def ingest_and_get_alerts(time_str, source_key="a"):
        write_input_batch(
            tmp_path / "draft",
            "generation",
            [make_reading(make_timestamp(time_str, 1), 1.0, source_key)],
        )
        (staged_file,) = (tmp_path / "draft" / "generation.parquet").iterdir()
        staged_file.rename(
            tmp_path / "generation.parquet" / f"{source_key}-{time_str[:2]}.parquet"
        )
        query.processAllAvailable()
        rows = collect_sorted(
            warehouse.read(alerts.SILENCE_ALERTS), "silent_seconds", "is_open"
        )
        return [(timedelta(seconds=seconds), is_open) for seconds, is_open in rows]

    try:
        assert ingest_and_get_alerts("01:30", "b") == [(timedelta(hours=2.5), True)]
        assert ingest_and_get_alerts("02:00") == [(timedelta(hours=3), False)]
        assert ingest_and_get_alerts("00:00") == [(timedelta(hours=2), False)]
        assert ingest_and_get_alerts("01:00") == []
    finally:
        query.stop()


def run_ingest_stream(spark, landing_dir, warehouse, listed=FILES, **options):
    arrivals_df = stream_arrivals(spark, landing_dir)
    manifest_df = make_manifest_df(spark, listed)
    ingest.start_deliveries_stream(
        arrivals_df, lambda: manifest_df, warehouse, **options
    ).awaitTermination()


def test_incremental_load_matches_full_load(spark, warehouse, tmp_path):
    run_ingest_stream(spark, write_landing_files(tmp_path / "in", FILES[:2]), warehouse)
    with crash_before_commit_of("weather"):
        run_ingest_stream(
            spark, write_landing_files(tmp_path / "in", FILES[2:10]), warehouse
        )
    run_ingest_stream(
        spark, write_landing_files(tmp_path / "in", FILES[10:]), warehouse
    )

    expected = compute_expected_load(*build_source_rows(FILES))
    for table_name, rows in expected.rows.items():
        assert collect_sorted(warehouse.read(table_name)) == sorted(rows)
    rejected_df = warehouse.read(ingest.DELIVERED_FILES).filter("status != 'loaded'")
    assert collect_sorted(rejected_df) == [
        row[:6] for row in expected.report if row[5] != "loaded"
    ]
    summary_df = summarize_loaded_plants(warehouse).filter("plant_id = 7")
    assert collect_sorted(summary_df, "target_table", "n_files", "n_rows") == [
        ("generation", 3, 6),
        ("weather", 1, 1),
    ]


def test_out_of_order_file_does_not_duplicate_keys(spark, warehouse, tmp_path):
    empty_files = [file for file in FILES if not file[3]]
    run_ingest_stream(
        spark, write_landing_files(tmp_path / "in", empty_files), warehouse
    )
    run_ingest_stream(
        spark, write_landing_files(tmp_path / "in", FILES[1:2]), warehouse
    )
    run_ingest_stream(spark, write_landing_files(tmp_path / "in", FILES[:1]), warehouse)
    statuses = collect_sorted(
        warehouse.read(ingest.DELIVERED_FILES), "file_id", "status"
    )
    assert statuses == [(0, "overlap"), (1, "loaded")]


def test_new_file_is_checked_against_matching_existing_keys_only(
    spark, warehouse, tmp_path
):
    def make_delivery(file_name: str, source_keys: range) -> tuple:
        lines = [f"2025-03-30 12:00:00,1,{source_key}" for source_key in source_keys]
        return (
            file_name,
            "generation",
            "%Y-%m-%d %H:%M:%S",
            ["date_time,plant_id,source_key", *lines],
        )

    files = [
        make_delivery("fleet.csv", range(5000)),
        make_delivery("small.csv", range(4998, 5003)),
    ]
    run_ingest_stream(
        spark, write_landing_files(tmp_path / "in", files[:1]), warehouse, files
    )
    existing_key_counts = []

    def screen_files_spy(*args):
        existing_key_counts.append(args[-1].count())
        return screen_files(*args)

    with patch.object(ingest, "screen_files", screen_files_spy):
        run_ingest_stream(
            spark, write_landing_files(tmp_path / "in", files[1:]), warehouse, files
        )
    assert existing_key_counts == [2]
    assert collect_sorted(warehouse.read(ingest.DELIVERED_FILES), "status") == [
        ("loaded",),
        ("overlap",),
    ]


def test_streaming_after_full_load_does_not_duplicate_rows(spark, warehouse, tmp_path):
    load_files(
        write_landing_files(tmp_path / "in", FILES[:2]),
        make_manifest_df(spark, FILES[:2]),
        warehouse,
    )
    run_ingest_stream(spark, write_landing_files(tmp_path / "in", FILES[2:]), warehouse)
    for table_name, rows in compute_expected_load(
        *build_source_rows(FILES)
    ).rows.items():
        assert collect_sorted(warehouse.read(table_name)) == sorted(rows)


@pytest.mark.parametrize("max_files", [1, 2, 100])
def test_overlaps_resolve_by_file_id_regardless_of_batch_size_name_or_mtime(
    spark, warehouse, tmp_path, max_files
):
    files = [
        (name, *file[1:]) for name, file in zip(["z.csv", "a.csv", "m.csv"], FILES)
    ]
    landing_dir = write_landing_files(tmp_path / "in", files)
    for file in Path(landing_dir).iterdir():
        os.utime(file, (1e9, 1e9))
    run_ingest_stream(spark, landing_dir, warehouse, files, max_files=max_files)
    expected = compute_expected_load(*build_source_rows(files))
    assert collect_sorted(warehouse.read("generation")) == sorted(
        expected.rows["generation"]
    )
    assert collect_sorted(warehouse.read(ingest.DELIVERED_FILES)) == [
        row[:6] for row in expected.report
    ]


def test_file_added_to_manifest_after_arrival_is_loaded_once(
    spark, warehouse, tmp_path
):
    landing_dir = write_landing_files(tmp_path / "in", FILES[:1])
    run_ingest_stream(spark, landing_dir, warehouse, listed=[])
    assert summarize_loaded_plants(warehouse).isEmpty()
    for _ in range(2):
        run_ingest_stream(spark, landing_dir, warehouse)
        assert collect_sorted(
            summarize_loaded_plants(warehouse), "n_files", "n_rows"
        ) == [(1, 2)]


def test_running_stream_detects_new_manifest_entries(spark, warehouse, tmp_path):
    empty_manifests = iter([[], []])
    arrivals_df = stream_arrivals(
        spark, write_landing_files(tmp_path / "in", FILES[:1])
    )
    query = ingest.start_deliveries_stream(
        arrivals_df,
        lambda: make_manifest_df(spark, next(empty_manifests, FILES)),
        warehouse,
        "1 second",
    )
    try:
        deadline = time.monotonic() + 120
        while (
            not warehouse.table(ingest.DELIVERED_FILES).exists()
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert collect_sorted(summarize_loaded_plants(warehouse), "n_files", "n_rows") == [
        (1, 2)
    ]


def test_stream_rejects_hidden_file_name_in_manifest(spark, warehouse, tmp_path):
    files = [("_first.csv", *FILES[0][1:])]
    with pytest.raises(Exception, match="_first.csv; rename it"):
        run_ingest_stream(
            spark, write_landing_files(tmp_path / "in", files), warehouse, files
        )
