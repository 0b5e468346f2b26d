"""Read delivered files from the landing folder as numbered lines of text.

Spark's CSV reader applies one header to every file in a scan and doesn't report which line is
malformed, so files are read as text instead. One scan covers any number of files, and large files
are split across tasks.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.files import Location, literally
from sunledger.scratch import checkpoint, new_temp_path
from sunledger.sources.folders import copy_with_padded_names, list_files
from sunledger.sources.inputs import MAX_FILE_AGE

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark silently skips files whose names match this pattern.
HIDDEN_FILE_PATTERN = r"^[._]|\._COPYING_$"


class UnreadableFileError(FileNotFoundError):
    """A file in the manifest is missing from the folder, or has a name that streams skip."""


def with_landing_names(manifest: DataFrame) -> DataFrame:
    """Default ``landed_as`` to ``file_name``. Manifests only need it if a file name is reused."""
    if "landed_as" in manifest.columns:
        return manifest
    return manifest.withColumn("landed_as", F.col("file_name"))


def _landed_file_name() -> Column:
    # Spark reports a URI-encoded name, in which "+" is literal and must not decode to a space.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return name.alias("landed_as")


def read_landed_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a folder or list of files as text lines, each with its file name and block offset."""
    return spark.read.text(paths).select(
        _landed_file_name(),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def read_exact_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Call ``read_landed_text`` on literal paths, escaping any glob characters."""
    return read_landed_text(spark, list(map(literally, paths)))


def _read_with_hidden(folder: str, file_names: DataFrame) -> DataFrame:
    """Call ``read_landed_text`` on a folder, including hidden files listed in ``file_names``.

    Spark readers skip hidden files, so each is first copied to a temp folder under a padded name.
    """
    spark = file_names.sparkSession
    name = F.col("landed_as")
    text = read_landed_text(spark, folder)
    hidden_files = file_names.filter(name.rlike(HIDDEN_FILE_PATTERN))
    if hidden_files.isEmpty():
        return text
    temp_dir = new_temp_path(spark, "hidden")
    if not copy_with_padded_names(hidden_files.distinct(), folder, temp_dir):
        return text
    original_name = F.substring(name, F.lit(2), F.length(name) - 2)
    hidden_text = read_landed_text(spark, temp_dir).withColumn(
        "landed_as", original_name
    )
    return text.filter(~name.rlike(HIDDEN_FILE_PATTERN)).union(hidden_text)


def read_manifest_files(folder: str, manifest: DataFrame) -> DataFrame:
    """Call ``read_landed_text`` on a folder, including hidden files listed in the manifest."""
    return _read_with_hidden(folder, with_landing_names(manifest).select("landed_as"))


def list_files_with_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``landed_as`` and ``data_lines``, excluding header and empty lines."""
    files = list_files(spark, folder)
    text = _read_with_hidden(folder, files)
    is_non_empty = F.col("line_text") != ""
    header_count = F.min_by(
        is_non_empty, F.when(F.col("block") == 0, F.col("serial"))
    ).cast("long")
    counts = (
        text.withColumn("serial", F.monotonically_increasing_id())
        .groupBy("landed_as")
        .agg((F.count_if(is_non_empty) - header_count).alias("data_lines"))
    )
    return files.join(counts, "landed_as", "left").fillna(0)


def with_headers(manifest: DataFrame, text: DataFrame) -> DataFrame:
    """Add ``landed_as`` and each file's first line as ``header``, null if ``text`` has none."""
    first_blocks = text.filter("block = 0").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    headers = first_blocks.groupBy("landed_as").agg(
        F.min_by("line_text", "serial").alias("header")
    )
    return with_landing_names(manifest).join(headers, "landed_as", "left")


def require_not_hidden(name: str) -> None:
    if re.search(HIDDEN_FILE_PATTERN, name):
        raise UnreadableFileError(
            f"A stream never sees a file called {name}; rename it"
        )


def require_empty(folder: str, unread_files: DataFrame) -> None:
    """Raise unless all the given files, which yielded no lines, exist and are empty."""
    for file_name, landed_as in unread_files.select(
        "file_name", "landed_as"
    ).toLocalIterator():
        if not Location(
            unread_files.sparkSession, f"{folder}/{landed_as}"
        ).is_empty_file():
            name = file_name if file_name == landed_as else f"{file_name} ({landed_as})"
            raise UnreadableFileError(
                f"{name} is listed in the manifest, but is not in {folder}"
            )


def stream_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``landed_as`` and ``path`` once per file. Files must land atomically, e.g. by rename.

    The stream only signals arrivals, and each micro-batch has all new files. It omits file contents
    because Spark's file source orders files by modification time rather than id, and duplicates
    all files in a batch when one name contains a character such as "[".
    """
    # By default Spark lists a batch's files with one task each, which is slower than reading them.
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE)
    return reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA).select(
        _landed_file_name(), "path"
    )


def number_lines(text: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``line_text`` for the landed files in ``manifest``.

    Lines are numbered within each file block and offset by the preceding blocks, so no file
    has to pass through a single task. Line numbers are needed for fault reports, not for loads.
    """
    listed = with_landing_names(manifest).select("file_id", "landed_as")
    block_key = ["landed_as", "block"]
    # Row ids are consecutive within a block; the checkpoint keeps them stable for both consumers.
    # Spark packs small files into tasks by size, so without a shuffle one task gets the largest.
    row_id = F.monotonically_increasing_id()
    lines = checkpoint(text.withColumn("serial", row_id).hint("rebalance", *block_key))
    file_window = Window.partitionBy("landed_as").orderBy("block")
    lines_before = F.sum("size").over(file_window) - F.col("size")
    block_offsets = (
        lines.groupBy(*block_key)
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(*block_key, (lines_before - F.col("first_serial") + 1).alias("offset"))
        .join(listed, "landed_as")
    )
    return lines.join(checkpoint(block_offsets), block_key).select(
        "file_id", (F.col("serial") + F.col("offset")).alias("line_no"), "line_text"
    )
