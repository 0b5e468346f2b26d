"""Streaming ingestion of delivered files and the live message feed."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.concurrency import run_concurrently
from sunledger.functions.joins import attach, filter_by_keys
from sunledger.operators.constraints import has_valid_key
from sunledger.operators.feed import latest_readings
from sunledger.plans.upserts import quarantine
from sunledger.schemas import READING_KEY, TELEMETRY_TABLES
from sunledger.scratch import checkpoint, temporary_checkpoints
from sunledger.sources.csv_lines import LOAD_KEY, device_key
from sunledger.sources.deliveries import (
    FILE_KEY,
    OVERLAP,
    Delivery,
    parse_files,
    screen_files,
)
from sunledger.sources.landing import (
    HIDDEN_FILE_PATTERN,
    read_exact_paths,
    require_not_hidden,
    with_landing_names,
)
from sunledger.sources.tables import Warehouse
from sunledger.streaming.runner import start_stream

LATEST_READINGS = "latest_readings"
LANDED_FILES = "landed_files"
DELIVERED_FILES = "delivered_files"


def start_feed_stream(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid message per key into ``latest_readings``; quarantine invalid ones."""
    table = warehouse.table(LATEST_READINGS, "date_time")

    def upsert_latest(messages: DataFrame, batch_label: str) -> None:
        if table.exists():
            keys = checkpoint(messages.select(*READING_KEY).distinct())
            messages = warehouse.look_up(
                LATEST_READINGS, keys, READING_KEY
            ).unionByName(messages)
        table.append(latest_readings(messages), batch_label)

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_latest(batch_df.filter(has_valid_key()), batch_label),
            lambda: quarantine(batch_df, warehouse, batch_label),
        )

    return start_stream(LATEST_READINGS, feed, warehouse, apply_batch, every)


class _FileLoader:
    """Loads landed files incrementally in chunks, using the same rules as the full load."""

    def __init__(
        self,
        read_manifest: Callable[[], DataFrame],
        warehouse: Warehouse,
        max_files: int,
    ):
        self._read_manifest = read_manifest
        self._max_files = max_files
        self._spark = warehouse.spark
        self._raw = {
            t.name: warehouse.table(t.name, "date_time") for t in TELEMETRY_TABLES
        }
        # A file rejected for overlap still blocks later files, so its keys are persisted.
        self._refused_keys = warehouse.table("overlap_keys", "date_time")
        self._landed = warehouse.table(LANDED_FILES)
        self._files = warehouse.table(DELIVERED_FILES)

    def _stored_keys(self, rows: DataFrame) -> DataFrame | None:
        """Return the already stored keys of ``rows`` with their file IDs, or None before any load.

        Only the matching days and plants are read, so the cost scales with the incoming keys.
        """
        tables = [
            table
            for table in (*self._raw.values(), self._refused_keys)
            if table.exists()
        ]
        if not tables:
            return None
        valid_df = rows.filter(F.col("fault").isNull())
        days = tables[0].days_of(valid_df)
        key_dfs = [self._refused_keys.read_or_empty(rows, days)]
        for name, table in self._raw.items():
            stored_df = table.read_or_empty(rows, days).withColumn(
                "target_table", F.lit(name)
            )
            key_dfs.append(stored_df.withColumn("device", device_key()))
        stored_keys = reduce(
            DataFrame.unionByName, [df.select(*LOAD_KEY, *FILE_KEY) for df in key_dfs]
        )
        return checkpoint(
            filter_by_keys(stored_keys, valid_df.select(*LOAD_KEY).distinct(), LOAD_KEY)
        )

    def _screen(self, chunk: DataFrame) -> Delivery:
        """Validate the chunk's files and return their statuses and the rows not yet stored."""
        paths = [row.path for row in chunk.select("path").distinct().collect()]
        files, rows = parse_files(read_exact_paths(self._spark, paths), chunk)
        stored_keys = self._stored_keys(rows)
        if stored_keys is None:
            return screen_files(files, rows)
        # A file in this chunk may already have been written by a full load or an interrupted run.
        other_file_keys = attach(
            stored_keys, files.select(*FILE_KEY), FILE_KEY, "left_anti", "date_time"
        )
        delivery = screen_files(files, rows, other_file_keys)
        stored_files = checkpoint(stored_keys.select(*FILE_KEY).distinct())
        new_rows = attach(
            delivery.rows, stored_files, FILE_KEY, "left_anti", "date_time"
        )
        return Delivery(new_rows, delivery.files)

    def _load(self, chunk: DataFrame) -> None:
        delivery = self._screen(chunk)
        rows_by_table = {
            self._raw[t.name]: delivery.accepted(t) for t in TELEMETRY_TABLES
        }
        rows_by_table[self._refused_keys] = delivery.rows_with_status(OVERLAP).select(
            *LOAD_KEY, *FILE_KEY
        )
        run_concurrently(
            self._spark,
            *[partial(table.append, df) for table, df in rows_by_table.items()],
        )
        self._files.append(delivery.files)

    def _pending(self, manifest: DataFrame) -> DataFrame:
        landed_df = manifest.join(self._landed.read(), "landed_as")
        return landed_df.join(
            self._files.read_or_empty(manifest).select(*FILE_KEY), FILE_KEY, "left_anti"
        )

    def _work_off(self) -> None:
        """Load all landed files that are in the manifest and have no status yet, in ID order."""
        manifest = with_landing_names(self._read_manifest())
        for hidden_file in manifest.filter(
            F.col("landed_as").rlike(HIDDEN_FILE_PATTERN)
        ).take(1):
            require_not_hidden(hidden_file.landed_as)
        n_pending = self._pending(manifest).count() if self._landed.exists() else 0
        for _ in range(0, n_pending, self._max_files):
            with temporary_checkpoints():
                self._load(
                    checkpoint(
                        self._pending(manifest).sort(*FILE_KEY).limit(self._max_files)
                    )
                )

    def apply_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        arrivals = batch_df.dropna()
        if not arrivals.isEmpty():
            self._landed.append(arrivals.distinct(), batch_label)
        self._work_off()


def start_deliveries_stream(
    arrivals: DataFrame,
    read_manifest: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
    max_files: int = 100_000,
) -> StreamingQuery:
    """Append each accepted file from ``stream_arrivals`` to the raw tables, in full, exactly once.

    Arrivals are recorded in ``landed_files`` and processed in ID order, in chunks of ``max_files``.
    The chunk size does not affect the result. Each file's status is written to ``delivered_files``.
    A file stays pending until it appears in the manifest, which is re-read for every batch. When
    files share a key, the higher ID wins only if it was loaded before the other file arrived.
    """
    loader = _FileLoader(read_manifest, warehouse, max_files)
    # Manifest updates produce no arrival event, so a rate source forces a batch on every trigger.
    ticks = warehouse.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    events = arrivals.unionByName(ticks, allowMissingColumns=True).select(
        *arrivals.columns
    )
    return start_stream(LANDED_FILES, events, warehouse, loader.apply_batch, every)
