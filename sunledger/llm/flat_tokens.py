"""Count tokens per document in flat token files, which have no index.

A flat token file contains only little-endian token ids, with a separator id after each document.
Executors read and write it through ``pyarrow.fs``, so it must be on a filesystem Arrow supports.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.files import Location
from sunledger.llm.documents import doc_id, text
from sunledger.llm.tokenizer import Vocabulary
from sunledger.scratch import checkpoint

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 4


def write_flat_tokens(
    docs: DataFrame, output_dir: str, vocabulary: Vocabulary, dtype: str = "<u2"
) -> DataFrame:
    """Write one flat file per partition, and return each row's (doc_id, file, ordinal).

    An empty or null text is written as just the separator. Each task attempt writes its own hidden
    file and renames it on completion. A task that is retried after the rename leaves a duplicate
    file, so read only the files listed in the result.
    """
    uri = Location(docs.sparkSession, output_dir).uri.rstrip("/")
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        n_written = 0
        with fs.open_output_stream(f"{path}/.{name}") as stream:
            for chunk, ids, _ in vocabulary.encode(batches):
                if np.count_nonzero(ids == vocabulary.end_id) != len(chunk):
                    raise ValueError(
                        "A text holds the separator id; use plain_specials"
                    )
                if ids.max() > np.iinfo(dtype).max:
                    raise ValueError(f"Token id {ids.max()} does not fit into {dtype}")
                stream.write(ids.astype(dtype))
                file, ordinal = [f"{uri}/{name}"] * len(chunk), n_written + np.arange(
                    len(chunk)
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "file": file, "ordinal": ordinal}
                )
                n_written += len(chunk)
        fs.move(f"{path}/.{name}", f"{path}/{name}")

    texts = docs.select(doc_id(), text())
    return checkpoint(
        texts.mapInArrow(write_partition, "doc_id long, file string, ordinal long")
    )


def list_files(
    spark: SparkSession, input_dir: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return (file, n_bytes) for the token files in ``input_dir``, without opening them."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    file = F.concat_ws(
        "/", F.lit(Location(spark, input_dir).uri.rstrip("/")), "_metadata.file_name"
    )
    return listing.select(file.alias("file"), F.col("length").alias("n_bytes"))


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``files``: file, ordinal, start, n_tokens and terminated.

    ``n_tokens`` excludes the separator, so consecutive separators yield a document of 0 tokens.
    Ids after a file's last separator form a document that is not ``terminated``. An empty file has
    no documents, and one that is truncated in the middle of an id fails the job. Duplicate file
    entries are counted once, and rows with nulls are skipped.

    Blocks are scanned independently, regardless of document length. A prefix scan over one row per
    block then gives each block the number of preceding separators and the offset of the last one.
    """
    token_bytes = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            if block["n_bytes"] % token_bytes:
                raise ValueError(f"{block['file']} ends in the middle of an id")
            fs, path = FileSystem.from_uri(block["file"])
            with fs.open_input_file(path) as stream:
                data = stream.read_at(
                    block_tokens * token_bytes, block["first"] * token_bytes
                )
            ids = np.frombuffer(data, dtype)
            file_end = block["n_bytes"] // token_bytes
            ends = block["first"] + np.flatnonzero(ids == separator)
            if block["first"] + len(ids) == file_end and ids[-1] != separator:
                ends = np.append(ends, file_end)
            yield pa.RecordBatch.from_pylist([block]).append_column(
                "ends", pa.array([ends])
            )

    last_offset = F.expr(f"(n_bytes - 1) DIV {token_bytes}")
    block_starts = F.explode(
        F.sequence(F.lit(0), last_offset, F.lit(block_tokens))
    ).alias("first")
    unique_files = (
        files.select("file", F.col("n_bytes").cast("long")).dropna().distinct()
    )
    blocks = checkpoint(unique_files.filter("n_bytes > 0").select("*", block_starts))
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(blocks.count() // BLOCKS_PER_TASK, n_cores)
    schema = "file string, n_bytes long, first long, ends array<long>"
    scanned = checkpoint(
        blocks.repartition(n_tasks, "file", "first").mapInArrow(
            find_document_ends, schema
        )
    )

    preceding = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "file",
        "first",
        F.zeroifnull(F.sum(F.size("ends")).over(preceding)).alias("ends_before"),
        F.coalesce(F.max(F.array_max("ends")).over(preceding), F.lit(-1)).alias(
            "last_end"
        ),
    )
    ends = scanned.join(block_offsets, ["file", "first"]).withColumn(
        "previous",
        F.concat(F.array("last_end"), F.slice("ends", 1, F.size("ends") - 1)),
    )
    bounds = F.posexplode(F.arrays_zip("previous", "ends")).alias("place", "bounds")
    return (
        ends.filter(F.size("ends") > 0)
        .select("file", "n_bytes", "ends_before", bounds)
        .selectExpr(
            "file",
            "ends_before + place AS ordinal",
            "bounds.previous + 1 AS start",
            "bounds.ends - bounds.previous - 1 AS n_tokens",
            f"bounds.ends * {token_bytes} < n_bytes AS terminated",
        )
    )
