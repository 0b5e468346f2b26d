"""Warehouse tables stored as plain Parquet, with one folder per written batch.

Overwriting a folder deletes the old rows before the new ones exist, so every write goes to a new
folder that becomes visible once its commit marker is written. A failed job leaves only an
uncommitted folder, which readers ignore. Nothing is ever deleted, and each table supports one
writer at a time.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.files import Location
from sunledger.functions.changes import (
    BATCH_COL,
    IS_ACTIVE_COL,
    get_latest_per_group,
    get_latest_per_key,
)
from sunledger.functions.joins import filter_by_keys
from sunledger.schemas import GENERATION, PLANT_KEY, READING_KEY, UPSERT_KEYS
from sunledger.scratch import new_scratch_path

# CSV with a header and standard quoting. Strings and timestamps are preserved; nulls are empty.
CSV = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

COMMIT_MARKER = "_finished.json"
UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class Note:
    """Commit metadata for a folder. ``first`` is the first batch of the current table snapshot."""

    label: str | None = None
    schema: str = ""
    number: int = 0
    first: int = 0
    dated_by: str | None = None

    def publish(self, spark: SparkSession, folder: str) -> None:
        Location(spark, f"{folder}/{COMMIT_MARKER}").publish_text(
            json.dumps(asdict(self))
        )

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Note":
        marker = Location(spark, f"{folder}/{COMMIT_MARKER}")
        return cls(**json.loads(marker.read_text())) if marker.exists() else cls()


@dataclass(frozen=True)
class Table:
    """A table stored in the folders ``batch=1``, ``batch=2`` and so on under ``path``.

    If ``dated_by`` names a date or timestamp column, each batch is partitioned by day and sorted
    by plant and inverter, so lookups can skip data using Parquet statistics.
    """

    spark: SparkSession
    path: str
    dated_by: str | None = None

    @property
    def latest(self) -> Note:
        """Metadata of the latest committed batch; its number is 0 if there is none."""
        return Note.of(self.spark, self._folder(max(self._finished(), default=0)))

    def exists(self) -> bool:
        return bool(self._finished())

    def has_applied(self, label: str | None) -> bool:
        return label is not None and self.latest.label == label

    def days_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct day partitions that ``rows`` map to."""
        day = _day_partition_value(self.dated_by or self.latest.dated_by)
        return [row[0] for row in rows.select(day).distinct().collect()]

    def folders(self, after: int = 0) -> list[str]:
        """Return the current batch folders, optionally only those ``after`` a batch number."""
        after = max(after, self.latest.first - 1)
        return [self._folder(number) for number in self._finished() if number > after]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted batches. Delete them only while no job is running."""
        batch_names = Location(self.spark, self.path).find(f"{BATCH_COL}=*")
        return sorted(
            {f"{self.path}/{name}" for name in batch_names} - set(self.folders())
        )

    def batches(self, days: Iterable[str] | None = None, after: int = 0) -> DataFrame:
        """Read rows with their ``batch`` number, optionally pruned to the given days."""
        commit, folders = self.latest, self.folders(after)
        if not commit.number:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        if days is not None:
            matches = Location(self.spark, self.path).find(
                f"{BATCH_COL}=*/on={{{','.join(days)}}}"
            )
            day_folders = [f"{self.path}/{name}" for name in matches]
            batch_folders = set(folders)
            folders = [
                folder
                for folder in day_folders
                if folder.rpartition("/")[0] in batch_folders
            ]
        reader = self.spark.read.schema(f"{commit.schema}, {BATCH_COL} int")
        return reader.load(folders, "parquet", basePath=self.path).drop("on")

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read rows as written, optionally by day. Later writes don't affect this snapshot."""
        return self.batches(days).drop(BATCH_COL)

    def read_or_empty(
        self, template: DataFrame, days: Iterable[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but return no rows with the ``template`` schema before the first write."""
        return self.read(days) if self.exists() else template.limit(0)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result."""
        self._write(rows, label, first=0)
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append a batch unless the latest commit has this ``label``, making replays idempotent."""
        commit = self.latest
        if label is None or commit.label != label:
            self._write(rows, label or commit.label, commit.first)

    def _folder(self, number: int) -> str:
        return f"{self.path}/{BATCH_COL}={number}"

    def _numbers(self, pattern: str) -> list[int]:
        names = Location(self.spark, self.path).find(f"{BATCH_COL}={pattern}")
        return sorted(int(name.partition("/")[0].partition("=")[2]) for name in names)

    def _finished(self) -> list[int]:
        return self._numbers(f"*/{COMMIT_MARKER}")

    def _write(self, rows: DataFrame, label: str | None, first: int) -> None:
        number = max(self._numbers("*"), default=0) + 1
        if self.dated_by is None:
            writer = rows.write
        else:
            by_day = rows.withColumn("on", _day_partition_value(self.dated_by)).hint(
                "rebalance", F.col("on")
            )
            sort_cols = ["on", *(name for name in READING_KEY if name in rows.columns)]
            writer = by_day.sortWithinPartitions(*sort_cols).write.partitionBy("on")
        writer.parquet(self._folder(number))
        commit = Note(
            label,
            rows.schema.toNullable().toDDL(),
            number,
            first or number,
            self.dated_by,
        )
        commit.publish(self.spark, self._folder(number))


def _day_partition_value(column: str) -> Column:
    return F.coalesce(
        F.col(column).cast("date").cast("string"), F.lit(UNDATED_PARTITION)
    )


@dataclass(frozen=True)
class Export:
    """A CSV export at the fixed path ``current``, for tools that don't support the batch layout.

    Each export is fully staged, swapped in with two renames and then given a commit marker. The
    marker guarantees readers a complete export; after a failure, the next run writes it again.
    """

    spark: SparkSession
    path: str

    @property
    def current(self) -> str:
        return f"{self.path}/current"

    def has_applied(self, label: str) -> bool:
        return Note.of(self.spark, self.current).label == label

    def folders(self) -> list[str]:
        return [self.current]

    def unused_folders(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in Location(self.spark, self.path).find("spare/*")
        ]

    def read(self) -> DataFrame:
        """Read the export. Unlike a table snapshot, it must be consumed before it is replaced."""
        schema = Note.of(self.spark, self.current).schema
        if not schema:
            raise FileNotFoundError(f"No export has been finished at {self.path}")
        return self.spark.read.load(self.current, schema=schema, **CSV)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        staging_path = f"{self.path}/spare/{uuid.uuid4().hex}"
        rows.write.save(staging_path, **CSV)
        current = Location(self.spark, self.current)
        if current.exists():
            current.move_to(Location(self.spark, f"{staging_path}-previous"))
        Location(self.spark, staging_path).move_to(current)
        Note(label, rows.schema.toNullable().toDDL()).publish(self.spark, self.current)
        return self.read()


@dataclass(frozen=True)
class Warehouse:
    """The root folder for tables, CSV exports and streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``, or a new one in the cluster's scratch space."""
        return cls(
            spark, root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(self, name: str, dated_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/tables/{name}", dated_by)

    def corrections(self) -> Table:
        """Return the small table of reading overrides, which resets when readings are replaced."""
        readings = self.table(GENERATION.name)
        return Table(
            self.spark, f"{readings.path}/corrects={readings.latest.first}", "date_time"
        )

    def export(self, name: str) -> Export:
        return Export(self.spark, f"{self.root}/exports/{name}")

    def stream_position(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def read(self, name: str, days: list[str] | None = None) -> DataFrame:
        """Read a table's current rows, resolving upserts to the latest version per key or plant."""
        table = self.table(name)
        if name in UPSERT_KEYS:
            return get_latest_per_key(table.batches(days), UPSERT_KEYS[name]).drop(
                IS_ACTIVE_COL
            )
        rows = table.read(days)
        if IS_ACTIVE_COL in rows.columns:
            restatements = table.batches(after=table.latest.first)
            return get_latest_per_group(table.batches(days), restatements, PLANT_KEY)
        if name == GENERATION.name and (corrections := self.corrections()).exists():
            corrected = get_latest_per_key(corrections.batches(days), READING_KEY)
            unchanged = rows.join(
                corrections.read(days), READING_KEY, "left_anti"
            ).select(*rows.columns)
            return unchanged.unionByName(corrected, allowMissingColumns=True)
        return rows

    def last_restated(self, name: str) -> DataFrame:
        """Return the active rows of the plants restated by a table's latest batch."""
        table = self.table(name)
        return (
            table.batches(after=table.latest.number - 1)
            .filter(IS_ACTIVE_COL)
            .drop(IS_ACTIVE_COL, BATCH_COL)
        )

    def look_up(
        self, name: str, lookup_keys: DataFrame, key_cols: list[str]
    ) -> DataFrame:
        """Return current rows matching ``lookup_keys``, scanning only their days and plants."""
        return filter_by_keys(
            self.read(name, self.table(name).days_of(lookup_keys)),
            lookup_keys,
            key_cols,
        )

    def consolidate(self, name: str) -> None:
        """Compact a table's current rows into one batch. Its writer job must not be running."""
        table = self.table(name)
        commit = self.table(name).latest
        has_corrections = name == GENERATION.name and self.corrections().exists()
        if commit.number > commit.first or has_corrections:
            rows = (
                self.read(name)
                .withColumn(IS_ACTIVE_COL, F.lit(True))
                .select(*table.read().columns)
            )
            self.table(name, commit.dated_by).replace(rows, commit.label)

    def table_names(self) -> list[str]:
        return [name for name in self.names_in("tables") if self.table(name).exists()]

    def contents(self) -> list[Table | Export]:
        """Return all tables and exports, including uncommitted ones."""
        names = self.names_in("tables")
        tables = [
            *map(self.table, names),
            *[self.corrections()] * (GENERATION.name in names),
        ]
        return [*tables, *map(self.export, self.names_in("exports"))]

    def register_views(self) -> None:
        """Register each stored table as a temp view of the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)

    def names_in(self, folder: str) -> list[str]:
        return Location(self.spark, f"{self.root}/{folder}").find("*")
