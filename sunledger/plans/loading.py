"""Ingestion jobs for a directory of delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame

from sunledger.concurrency import run_concurrently
from sunledger.plans.fleet import RAW_TABLES, Fleet
from sunledger.plans.stages import run_stages
from sunledger.plans.summaries import build_load_report, summarize_plants
from sunledger.schemas import TELEMETRY_TABLES, TelemetryTable
from sunledger.scratch import temporary_checkpoints
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.deliveries import Delivery, read_delivery, reconcile_manifest
from sunledger.sources.inputs import compute_input_version
from sunledger.sources.tables import Warehouse


def reconcile_files(
    delivery_dir: str, manifest: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Reconcile the manifest with ``delivery_dir`` and overwrite ``delivery_findings``.

    Files are never moved, so an unlisted file stays pending until a load finds it in the manifest.
    """
    with temporary_checkpoints():
        return warehouse.table("delivery_findings").replace(
            reconcile_manifest(delivery_dir, manifest)
        )


def load_files(
    delivery_dir: str, manifest: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the raw tables with rows from the accepted files and return a per-file report.

    The report is also written to ``load_report``. The warehouse can then serve as a data directory.
    """

    def write_table(table: TelemetryTable, delivery: Delivery) -> None:
        warehouse.table(table.name, "date_time").replace(delivery.accepted(table))

    with temporary_checkpoints():
        delivery = read_delivery(delivery_dir, manifest)
        run_concurrently(
            warehouse.spark,
            *[partial(write_table, t, delivery) for t in TELEMETRY_TABLES]
        )
        return warehouse.table("load_report").replace(
            build_load_report(delivery.files, warehouse)
        )


def analyse_files(
    delivery_dir: str,
    manifest: DataFrame,
    scale_factors: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the files, run all stages and return one summary row per plant."""
    spark, root = warehouse.spark, warehouse.root
    load_files(delivery_dir, manifest, warehouse)
    warehouse.table("dc_scale_factors").replace(scale_factors)
    fleet = Fleet.from_folder(spark, root, settings)
    run_stages(fleet, warehouse, compute_input_version(spark, root, RAW_TABLES))
    return summarize_plants(warehouse)
