"""List and copy files on executors using ``pyarrow.fs``.

PyArrow is optional and supports fewer filesystems than Spark. If it fails, these functions warn
and fall back to the session's Hadoop client, which processes files sequentially.
"""

import shutil
import uuid
import warnings

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession

from sunledger.files import Location
from sunledger.scratch import checkpoint

FILE_NAME_SCHEMA = "landed_as string"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's file names as ``landed_as``, including hidden and empty files."""
    uri = Location(spark, folder).uri

    # Nested functions are pickled by value, so executors don't need this package installed.
    def list_names(_):
        import pyarrow as pa
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(uri)
        names = [
            x.base_name
            for x in filesystem.get_file_info(fs.FileSelector(root))
            if x.is_file
        ]
        if filesystem.type_name == "local":
            # Skip Hadoop's local checksum files, which Hadoop's own listings also exclude.
            names = [x for x in names if not (x.startswith(".") and x.endswith(".crc"))]
        yield from pa.table({"landed_as": pa.array(names, pa.string())}).to_batches(
            10_000
        )

    try:
        return checkpoint(
            spark.range(1, numPartitions=1).mapInArrow(list_names, FILE_NAME_SCHEMA)
        )
    except (ImportError, PythonException) as error:
        _warn(folder, error)
        return spark.createDataFrame(
            [(x,) for x in Location(spark, folder).file_names()], FILE_NAME_SCHEMA
        )


def copy_with_padded_names(
    file_names: DataFrame, source_dir: str, target_dir: str
) -> int:
    """Copy files to ``target_dir`` as "-name-", skipping missing ones. Return the number copied."""
    spark = file_names.sparkSession
    uris = [Location(spark, path).uri for path in (source_dir, target_dir)]

    def copy_files(batches):
        from pyarrow import fs

        (source_fs, source_root), (target_fs, target_root) = map(
            fs.FileSystem.from_uri, uris
        )
        for batch in batches:
            for index, name in enumerate(batch["landed_as"].to_pylist()):
                if not source_fs.get_file_info(f"{source_root}/{name}").is_file:
                    continue
                # Write to a temp file and rename it, so task retries leave no partial copies.
                temp_path = f"{target_root}/.{uuid.uuid4().hex}"
                target_fs.create_dir(target_root)
                with (
                    source_fs.open_input_stream(
                        f"{source_root}/{name}", compression=None
                    ) as source,
                    target_fs.open_output_stream(temp_path, compression=None) as target,
                ):
                    shutil.copyfileobj(source, target, 1 << 23)
                target_fs.move(temp_path, f"{target_root}/-{name}-")
                yield batch.slice(index, 1)

    try:
        repartitioned = file_names.repartition(spark.sparkContext.defaultParallelism)
        return repartitioned.mapInArrow(copy_files, FILE_NAME_SCHEMA).count()
    except (ImportError, PythonException) as error:
        _warn(source_dir, error)
    copied_count = 0
    for (name,) in file_names.toLocalIterator():
        if (file := Location(spark, f"{source_dir}/{name}")).is_file():
            file.copy_to(Location(spark, f"{target_dir}/-{name}-"))
            copied_count += 1
    return copied_count


def _warn(folder: str, error: Exception) -> None:
    message = f"Using the Hadoop client for {folder}, since Arrow tasks failed: {error}"
    warnings.warn(message, RuntimeWarning, stacklevel=3)
