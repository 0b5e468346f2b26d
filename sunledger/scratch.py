"""Scratch space on shared storage for intermediate results reused within a job."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from sunledger.files import Location

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_unscoped_checkpoints: list[Location] = []
_scoped_checkpoints = ContextVar("checkpoints", default=_unscoped_checkpoints)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session in local mode falls back to a temporary folder when none is named, because on a
    cluster the other machines could not see it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sunledger-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/sunledger-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path that is cleaned up with the current scope's checkpoints."""
    path = new_scratch_path(spark, prefix)
    _scoped_checkpoints.get().append(Location(spark, path))
    return path


def checkpoint(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back.

    The copy survives executor loss. Unlike an RDD checkpoint, it supports column pruning and gives
    the planner accurate size statistics for choosing join strategies. It is deleted when the
    enclosing ``temporary_checkpoints`` block exits, or at program exit if there is none.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "checkpoint")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete only the checkpoints created inside the block.

    Use it around work that writes its results before exit, such as a stage or a micro-batch.
    """
    checkpoint_dirs: list[Location] = []
    token = _scoped_checkpoints.set(checkpoint_dirs)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            checkpoint_dir.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each query inside the block finishes.

    Otherwise cleanup waits for garbage collection on the driver, and shuffle files from a
    multi-step job can fill the disks. Any value set by the session or an enclosing block is kept.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)


@atexit.register
def _remove_remaining_checkpoints() -> None:
    # If the JVM has already shut down, leave the directories to the cluster's own cleanup.
    with suppress(Py4JError, OSError):
        for checkpoint_dir in _unscoped_checkpoints:
            checkpoint_dir.remove()
