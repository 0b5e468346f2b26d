"""The validation, KPI and loss stages, which materialize nine derived tables from the raw tables.

Each table is labelled with a fingerprint of its inputs. A stage is finished when all its outputs
have the current fingerprint, so an interrupted run can resume with no state besides the tables.
"""

import hashlib
import logging
import uuid
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunledger.concurrency import run_concurrently
from sunledger.functions.changes import build_restatement_batch
from sunledger.functions.clock import Period
from sunledger.functions.joins import filter_by_keys
from sunledger.plans.fleet import RAW_TABLES, Fleet
from sunledger.schemas import PLANT_KEY
from sunledger.scratch import short_lived_shuffles, temporary_checkpoints
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources import inputs
from sunledger.sources.tables import Warehouse

log = logging.getLogger(__name__)


class UnfinishedStageError(RuntimeError):
    """Raised when an upstream stage has not written a consistent set of tables."""


@dataclass(frozen=True)
class Stage:
    """A job that materializes ``Fleet`` tables and also writes those in ``exports`` as CSV.

    Its ``chains`` run concurrently. Each table in a chain is built from the one stored before it.
    """

    name: str
    chains: list[list[str]]
    exports: list[str]

    @property
    def tables(self) -> list[str]:
        return [name for chain in self.chains for name in chain]

    def is_finished(self, warehouse: Warehouse, fingerprint: str) -> bool:
        outputs = [
            *map(warehouse.table, self.tables),
            *map(warehouse.export, self.exports),
        ]
        return all(table.has_applied(fingerprint) for table in outputs)

    def hand_over(self, warehouse: Warehouse, fleet: Fleet) -> None:
        """Register this stage's stored tables on ``fleet`` so they are not recomputed."""
        for name in self.tables:
            fleet.reuse(name, warehouse.read(name))


VALIDATION = Stage("validation", [["generation_clean"], ["data_gaps"]], [])
KPIS = Stage(
    "kpis",
    [["kpi_daily"], ["kpi_inverter", "kpi_plant"]],
    ["kpi_daily", "kpi_inverter", "kpi_plant"],
)
LOSSES = Stage(
    "losses",
    [["expected_power", "expected_daily", "expected_inverter"], ["model_validation"]],
    ["expected_daily", "expected_inverter"],
)
STAGES = [VALIDATION, KPIS, LOSSES]
DERIVED_TABLES = [name for stage in STAGES for name in stage.tables]


@dataclass(frozen=True)
class Part:
    """A subset of ``plants`` and the ``fleet`` filtered to them."""

    plants: DataFrame
    fleet: Fleet

    @classmethod
    def of(cls, fleet: Fleet, plants: DataFrame, period: Period) -> "Part":
        """Filter to ``plants``, which are independent apart from the fleet's reporting period."""
        settings = replace(
            fleet.settings, first_day=period.first_day, last_day=period.last_day
        )
        telemetry = [
            filter_by_keys(df, plants, PLANT_KEY)
            for df in (fleet.generation, fleet.weather)
        ]
        return cls(plants, Fleet(*telemetry, fleet.scale_factors, settings))


def _compute_stage_fingerprint(
    stage: Stage, fleet: Fleet, warehouse: Warehouse, input_version: str
) -> str:
    """Hash all of a stage's dependencies. Raises if an upstream stage is unfinished."""
    dependencies = [input_version, repr(fleet.settings)]
    for upstream_stage in STAGES[: STAGES.index(stage)]:
        commits = [warehouse.table(name).latest for name in upstream_stage.tables]
        fingerprints = {commit.label for commit in commits}
        if len(fingerprints) > 1 or None in fingerprints:
            raise UnfinishedStageError(
                f"Run the {upstream_stage.name} stage before {stage.name}"
            )
        dependencies += [str(commit.number) for commit in commits]
    return hashlib.sha256("\n".join(dependencies).encode()).hexdigest()


def run_stage(
    stage: Stage,
    fleet: Fleet,
    warehouse: Warehouse,
    input_version: str | None = None,
    force: bool = False,
    subset: Part | None = None,
) -> bool:
    """Overwrite a stage's tables and exports, using the stored outputs of upstream stages.

    ``input_version`` is any string that changes whenever the raw tables do. If provided, a stage
    that already finished with the same inputs and settings is skipped unless ``force`` is set.
    Returns whether the stage ran.

    Pass ``subset`` only if all other plants' stored rows are still valid, and use the same subset
    for every stage. Only its plants are computed; their rows are appended to supersede the old ones.
    """
    fingerprint = _compute_stage_fingerprint(
        stage, fleet, warehouse, input_version or uuid.uuid4().hex
    )
    if not force and stage.is_finished(warehouse, fingerprint):
        log.info("Stage %s is up to date", stage.name)
        return False

    # Use a copy so the caller's fleet does not cache tables whose checkpoints are later deleted.
    fleet_copy = replace(subset.fleet if subset else fleet)
    read_table = warehouse.last_restated if subset else warehouse.read
    for upstream_table in DERIVED_TABLES[: DERIVED_TABLES.index(stage.tables[0])]:
        fleet_copy.reuse(upstream_table, read_table(upstream_table))

    def write_chain(chain: list[str]) -> None:
        for name in chain:
            table = warehouse.table(name)
            df = getattr(fleet_copy, name)
            if subset:
                table.append(build_restatement_batch(df, subset.plants), fingerprint)
            else:
                table.replace(df, fingerprint)
            fleet_copy.reuse(name, read_table(name))

    def export_table(name: str) -> None:
        warehouse.export(name).replace(warehouse.read(name), fingerprint)

    log.info("Running stage %s", stage.name)
    with temporary_checkpoints(), short_lived_shuffles(warehouse.spark):
        run_concurrently(
            warehouse.spark, *[partial(write_chain, chain) for chain in stage.chains]
        )
    run_concurrently(
        warehouse.spark, *[partial(export_table, name) for name in stage.exports]
    )
    return True


def run_stages(
    fleet: Fleet,
    warehouse: Warehouse,
    input_version: str | None = None,
    last_stage: Stage = LOSSES,
    force: bool = False,
    subset: Part | None = None,
) -> list[str]:
    """Run the stages from the first unfinished one through ``last_stage``; return their names."""
    selected_stages = STAGES[: STAGES.index(last_stage) + 1]
    return [
        s.name
        for s in selected_stages
        if run_stage(s, fleet, warehouse, input_version, force, subset)
    ]


def store_constants(fleet: Fleet, warehouse: Warehouse, names: list[str]) -> None:
    """Write only the named small tables, such as the constants needed by a streaming job."""
    fleet_copy = replace(fleet)

    def write_table(name: str) -> None:
        warehouse.table(name).replace(getattr(fleet_copy, name))

    with temporary_checkpoints():
        run_concurrently(
            warehouse.spark, *[partial(write_table, name) for name in names]
        )


def open_fleet(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Fleet:
    """Load a fleet from ``data_dir``, reusing any up-to-date stage outputs stored there."""
    fleet = Fleet.from_folder(spark, data_dir, settings)
    warehouse = Warehouse.open(spark, data_dir)
    if not warehouse.table(DERIVED_TABLES[0]).exists():
        return fleet
    version = inputs.compute_input_version(spark, data_dir, RAW_TABLES)
    for stage in STAGES:
        if not stage.is_finished(
            warehouse, _compute_stage_fingerprint(stage, fleet, warehouse, version)
        ):
            break
        stage.hand_over(warehouse, fleet)
    return fleet
