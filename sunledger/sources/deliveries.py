"""Validate delivered files before loading. Each file is accepted or rejected as a whole."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.numeric import holds
from sunledger.schemas import TelemetryTable
from sunledger.scratch import checkpoint
from sunledger.sources.csv_lines import (
    LOAD_KEY,
    with_file_layouts,
    parse_lines,
    parse_text,
    table_columns,
)
from sunledger.sources.landing import (
    list_files_with_line_counts,
    number_lines,
    read_manifest_files,
    require_empty,
    with_headers,
    with_landing_names,
)

LOADED = "loaded"
FAULTY = "faulty"
OVERLAP = "overlap"

PRESENT = "present"
ABSENT = "absent"
UNLISTED = "unlisted"

FILE_KEY = ["file_id"]
# A file named after its id can be identified even before it appears in the manifest.
FILE_ID_PATTERN = r"^(-?\d+)\.csv$"


def find_line_faults(rows: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_lines``, including duplicate keys within a file."""
    valid_rows = rows.filter(F.col("fault").isNull())
    duplicate_keys = (
        valid_rows.groupBy(*FILE_KEY, *LOAD_KEY)
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = (
        attach(valid_rows, duplicate_keys, FILE_KEY + LOAD_KEY, spread_by="line_no")
        .filter(F.col("line_no") > F.col("first_line"))
        .select(*FILE_KEY, "line_no", F.lit("duplicate_key").alias("fault"))
    )
    return (
        rows.filter(F.col("fault").isNotNull())
        .select(*duplicates.columns)
        .unionByName(duplicates)
    )


@dataclass(frozen=True)
class Delivery:
    """A validated delivery: parsed ``rows``, plus per-file line counts and status in ``files``."""

    rows: DataFrame
    files: DataFrame

    def rows_with_status(self, status: str) -> DataFrame:
        return _filter_rows_by_files(
            self.rows, self.files.filter(F.col("status") == status)
        )

    def accepted(self, table: TelemetryTable) -> DataFrame:
        """Return the rows to load into ``table``, each with its source ``file_id``."""
        loaded = self.rows_with_status(LOADED).filter(
            F.col("target_table") == table.name
        )
        return loaded.select(*table_columns(table), *FILE_KEY)


def _filter_rows_by_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    return attach(
        rows, files.select(*FILE_KEY), FILE_KEY, "left_semi", spread_by="date_time"
    )


def parse_files(text: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the manifest's files with their ``header``, and their parsed non-empty lines.

    The raw text is neither numbered nor copied, so headers are parsed like any other line. They
    are always flagged as faulty, since even a valid header has a column name in the time field.
    """
    files = checkpoint(with_file_layouts(with_headers(manifest, text)))
    lines = attach(
        text.filter("line_text != ''"), files, ["landed_as"], spread_by="line_text"
    )
    return files, checkpoint(parse_text(lines))


def key_hash() -> Column:
    return F.xxhash64(*LOAD_KEY)


def _count_duplicate_keys(
    rows: DataFrame, existing_keys: DataFrame | None
) -> DataFrame:
    """Count the ``copies`` per file of each key duplicated within or across files.

    Keys from earlier deliveries have a null ``file_id``. Only key hashes are shuffled at first;
    keys with a repeated hash are then compared in full. A hash collision yields a single copy in
    a single file, so it never causes a rejection.
    """
    keys = rows.filter(F.col("fault").isNull()).select(*LOAD_KEY, *FILE_KEY)
    if existing_keys is not None:
        keys = keys.unionByName(
            existing_keys.select(*LOAD_KEY), allowMissingColumns=True
        )
    keys = keys.withColumn("key_hash", key_hash())
    duplicate_hashes = checkpoint(
        keys.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    candidates = attach(
        keys, duplicate_hashes, ["key_hash"], "left_semi", spread_by="file_id"
    )
    return checkpoint(
        candidates.groupBy(*LOAD_KEY, *FILE_KEY).agg(F.count("*").alias("copies"))
    )


def _count_faults(
    files: DataFrame, rows: DataFrame, key_counts: DataFrame
) -> DataFrame:
    """Count data and faulty lines per file, excluding the header. Duplicate keys are faults."""
    line_counts = rows.selectExpr(
        *FILE_KEY, "1 AS lines", "bigint(fault IS NOT NULL) AS bad"
    )
    duplicates = key_counts.select(*FILE_KEY, F.lit(0), F.col("copies") - 1)
    counts = (
        line_counts.union(duplicates)
        .groupBy(*FILE_KEY)
        .sum("lines", "bad")
        .toDF(*line_counts.columns)
    )
    header_count = holds(F.col("header") != "").cast("long")
    return files.join(counts, FILE_KEY, "left").select(
        *FILE_KEY,
        "file_name",
        "target_table",
        (F.zeroifnull("lines") - header_count).alias("data_lines"),
        (F.zeroifnull("bad") - header_count).alias("faulty_lines"),
    )


def _find_overlapping_files(
    key_counts: DataFrame, faulty_files: DataFrame
) -> DataFrame:
    """Find valid files that share a key with an earlier delivery or a valid file of lower id."""
    valid_keys = attach(
        key_counts,
        faulty_files.select(*FILE_KEY),
        FILE_KEY,
        "left_anti",
        spread_by="date_time",
    )
    owner_file_id = F.when(F.count("file_id") == F.count("*"), F.min("file_id")).alias(
        "owner"
    )
    return (
        attach(
            valid_keys,
            valid_keys.groupBy(*LOAD_KEY).agg(owner_file_id),
            LOAD_KEY,
            spread_by="file_id",
        )
        .filter(~F.col("file_id").eqNullSafe(F.col("owner")))
        .select(*FILE_KEY, F.lit(True).alias("overlaps"))
        .distinct()
    )


def screen_files(
    files: DataFrame, rows: DataFrame, existing_keys: DataFrame | None = None
) -> Delivery:
    """Assign a load status to each file returned by ``parse_files``.

    A file is faulty if any of its lines is. It is an overlap if it shares a key with a non-faulty
    file of lower id (loaded or not) or with ``existing_keys``. Otherwise it is loaded.
    """
    key_counts = _count_duplicate_keys(rows, existing_keys)
    is_faulty = F.col("faulty_lines") > 0
    file_stats = checkpoint(_count_faults(files, rows, key_counts))
    status = (
        F.when(is_faulty, FAULTY).when(F.col("overlaps"), OVERLAP).otherwise(LOADED)
    )
    flagged = file_stats.join(
        _find_overlapping_files(key_counts, file_stats.filter(is_faulty)),
        FILE_KEY,
        "left",
    )
    valid_rows = rows.filter(F.col("fault").isNull())
    return Delivery(
        valid_rows,
        checkpoint(flagged.select(*file_stats.columns, status.alias("status"))),
    )


def parse_folder(folder: str, manifest: DataFrame) -> DataFrame:
    """Number, parse and checkpoint the data lines of the manifest's files in a folder."""
    lines = number_lines(read_manifest_files(folder, manifest), manifest)
    unread_files = with_landing_names(manifest).join(
        lines.filter("line_no = 1"), FILE_KEY, "left_anti"
    )
    require_empty(folder, unread_files)
    return checkpoint(parse_lines(lines, manifest))


def read_delivery(folder: str, manifest: DataFrame) -> Delivery:
    """Read and validate a folder's CSV files. Raise if a file in the manifest is unreadable."""
    files, rows = parse_files(read_manifest_files(folder, manifest), manifest)
    require_empty(folder, files.filter(F.col("header").isNull()))
    return screen_files(files, rows)


def reconcile_manifest(
    folder: str, manifest: DataFrame, file_id_pattern: str = FILE_ID_PATTERN
) -> DataFrame:
    """Classify every listed or landed file as present, absent or unlisted, regardless of name.

    ``data_lines`` is null for absent files, and ``may_load`` is true on every row if no file is
    absent. An unlisted file has a ``file_id`` only if ``file_id_pattern`` captures one.
    """
    listed = with_landing_names(manifest).withColumn("is_listed", F.lit(True))
    landed = list_files_with_line_counts(manifest.sparkSession, folder)
    extracted_id = F.regexp_extract("landed_as", file_id_pattern, 1).try_cast("long")
    state = (
        F.when(F.col("data_lines").isNull(), ABSENT)
        .when(F.col("is_listed"), PRESENT)
        .otherwise(UNLISTED)
    )
    files = checkpoint(
        listed.join(landed, "landed_as", "full").select(
            F.coalesce("file_id", extracted_id).alias("file_id"),
            "file_name",
            "landed_as",
            state.alias("state"),
            "data_lines",
        )
    )
    return files.withColumn(
        "may_load", F.lit(files.filter(F.col("state") == ABSENT).isEmpty())
    )
