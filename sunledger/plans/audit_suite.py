"""The job that runs all post-load audits and stores their reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from sunledger.concurrency import run_concurrently
from sunledger.operators.audits import POST_LOAD_AUDITS, Evidence
from sunledger.plans.summaries import get_table_counts
from sunledger.scratch import temporary_checkpoints
from sunledger.sources.tables import Warehouse


def run_audits(evidence: Evidence, warehouse: Warehouse) -> DataFrame:
    """Replace each audit's stored report, and list how many rows and plants each has."""

    def store(audit: Callable[[Evidence], DataFrame], shared: Evidence) -> str:
        warehouse.table(audit.__name__).replace(audit(shared))
        return audit.__name__

    with temporary_checkpoints():
        shared = evidence.checkpointed()
        jobs = [partial(store, audit, shared) for audit in POST_LOAD_AUDITS]
        names = run_concurrently(warehouse.spark, *jobs)
    return get_table_counts(warehouse, names, "report")
