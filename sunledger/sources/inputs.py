"""Read input tables from a data directory.

Each input is a file or folder named ``<name>.parquet``. If a load or merge has written a warehouse
table of the same name to that directory, it holds the newer readings and takes precedence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.files import Location
from sunledger.functions.numeric import row_checksum
from sunledger.schemas import GENERATION, INPUT_SCHEMAS
from sunledger.sources.tables import Warehouse

# By default, file streams skip files a week older than the newest one, such as restored backups.
MAX_FILE_AGE = "36500d"


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _is_stored(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Warehouse.open(spark, data_dir).table(name).exists()


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, input_path(data_dir, name)).exists() or _is_stored(
        spark, data_dir, name
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if _is_stored(spark, data_dir, name):
        stored = Warehouse.open(spark, data_dir).read(name)
        return stored.to(StructType.fromDDL(INPUT_SCHEMAS[name]))
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_reference_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a manually maintained table, e.g. the manifest, from Parquet or CSV with a header."""
    df = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    return df.withColumns({c.name: F.col(c.name).cast(c.dataType) for c in schema})


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each available input table as a temp view of the same name."""
    for name in INPUT_SCHEMAS:
        if has_input(spark, data_dir, name):
            read_input(spark, data_dir, name).createOrReplaceTempView(name)


def list_input_paths(spark: SparkSession, data_dir: str, names: list[str]) -> list[str]:
    """Return the data paths of the given tables, skipping tables that don't exist."""
    warehouse = Warehouse.open(spark, data_dir)
    paths = []
    for name in names:
        if _is_stored(spark, data_dir, name):
            paths += warehouse.table(name).folders()
        elif has_input(spark, data_dir, name):
            paths.append(input_path(data_dir, name))
    return paths + (
        warehouse.corrections().folders() if GENERATION.name in names else []
    )


def file_metadata_columns() -> list[Column]:
    """Return columns for the ``path``, ``size`` and ``modified`` time of a row's source file."""
    return [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_micros("_metadata.file_modification_time").alias("modified"),
    ]


def list_input_files(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Return ``file_metadata_columns`` for the given tables' files without opening them."""
    paths = list_input_paths(spark, data_dir, names)
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.select(*file_metadata_columns()).coalesce(
        spark.sparkContext.defaultParallelism
    )


def compute_input_version(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Return a checksum that changes when the tables' files are added, removed or rewritten."""
    files = list_input_files(spark, data_dir, names)
    return str(files.agg(row_checksum(files.columns)).first()[0])


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int | None = 64 * 2**30,
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream, processing each file once.

    A backlog is split into micro-batches of about ``max_batch_bytes`` and at least one file each.
    Without a limit it is processed in a single batch, so file order cannot cause late rows.
    """
    path = input_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file source only accepts a single file when given as a glob pattern.
        path = input_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE)
    if max_batch_bytes:
        reader = reader.options(maxBytesPerTrigger=max_batch_bytes)
    return reader.schema(INPUT_SCHEMAS[name]).parquet(path)
