"""Tests for scratch space and concurrent jobs."""

import threading
import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from sunledger.concurrency import locked_cached_property, run_concurrently
from sunledger.scratch import checkpoint, new_scratch_path, temporary_checkpoints


def test_cluster_scratch_path_never_falls_back_to_local_dir():
    cluster_spark = Mock(conf={"spark.checkpoint.dir": "hdfs://shared/scratch/"})
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    assert new_scratch_path(cluster_spark, "test").startswith(
        "hdfs://shared/scratch/sunledger-"
    )
    cluster_spark.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_spark, "test")


def test_temporary_checkpoints_removes_only_checkpoints_in_scope(spark):
    def create_checkpoint() -> Path:
        return Path(urlparse(checkpoint(spark.range(1)).inputFiles()[0]).path).parent

    outer_dir = create_checkpoint()
    with temporary_checkpoints():
        scoped_dirs = [create_checkpoint(), *run_concurrently(spark, create_checkpoint)]
        assert all(path.exists() for path in scoped_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = threading.Event()

    def run_slow_job():
        time.sleep(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert finished.is_set()


def test_locked_cached_property_computes_once_across_threads(spark):
    class Tables:
        @locked_cached_property
        def costly(self):
            time.sleep(0.2)
            return object()

    tables = Tables()
    first, second = run_concurrently(
        spark, lambda: tables.costly, lambda: tables.costly
    )
    assert first is second
