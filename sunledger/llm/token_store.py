"""Store a tokenised corpus as range-coded blocks, in ascending order of ``doc_id``.

Blocks are stored as Parquet rows, so Spark's commit protocol handles executor loss and any storage
that Spark can write to is supported. Each row holds the block's position (shard, shard_offset), its
n_tokens, the doc_ids and lengths of its documents, and the ``code`` described in ``range_coder``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.batches import binary_slices, lengths_to_offsets
from sunledger.llm.documents import doc_id, text
from sunledger.llm.range_coder import CorruptBlock, decode_block, encode_block
from sunledger.llm.tokenizer import Vocabulary

BLOCK_TOKENS = 1 << 21
BLOCK_SCHEMA = "shard_offset long, n_tokens long, doc_ids array<long>, lengths array<long>, code binary"


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise ``docs`` and write the blocks to ``output_dir``, which must not exist yet.

    A block is closed after the document that brings it to ``block_tokens``. An empty or null text
    encodes to just the end-of-document id. Null doc ids sort last, and rows with duplicate ids are
    all written, in a deterministic order.
    """
    vocabulary = vocabulary.kept_by_workers(docs.sparkSession)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for doc_ids, lengths, token_ids in _iter_blocks(
            vocabulary.encode(batches), block_tokens
        ):
            yield pa.record_batch(
                {
                    "shard_offset": [shard_offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [lengths],
                    "code": [encode_block(token_ids)],
                }
            )
            shard_offset += len(token_ids)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        docs.select(doc_id(), text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks_df = sorted_df.mapInArrow(encode_partition, BLOCK_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    blocks_df.write.option("compression", "none").parquet(output_dir)


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document: doc_id, start, n_tokens and ids (32-bit little-endian).

    ``start`` is the document's token offset in the corpus. A corrupt block fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, code in zip(*batch.columns):
                token_ids = decode_block(code.as_py())
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                if offsets[-1] != len(token_ids):
                    raise CorruptBlock(
                        "The documents' lengths do not add up to their block"
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": binary_slices(token_ids, offsets),
                    }
                )

    blocks_df = spark.read.schema(f"{BLOCK_SCHEMA}, shard int").parquet(input_dir)
    # There is one shard per write task, and only the shard totals are collected to the driver.
    shard_sizes = (
        blocks_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("shard")
    )
    shard_starts = {
        "shard": shard_sizes["shard"],
        "shard_start": lengths_to_offsets(np.asarray(shard_sizes["n"]))[:-1],
    }
    joined_df = blocks_df.join(
        F.broadcast(spark.createDataFrame(pa.table(shard_starts))), "shard"
    )
    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return joined_df.select(start, "doc_ids", "lengths", "code").mapInArrow(
        decode_partition, schema
    )


def _iter_blocks(
    chunks: Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]], block_tokens: int
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Regroup encoded chunks into blocks, yielding the doc ids, lengths and token ids of each."""
    doc_ids = []
    lengths = np.empty(0, np.int64)
    token_ids = np.empty(0, np.uint32)
    for chunk, chunk_token_ids, chunk_lengths in chunks:
        doc_ids += chunk["doc_id"].to_pylist()
        lengths = np.append(lengths, chunk_lengths)
        token_ids = np.append(token_ids, chunk_token_ids)
        while len(token_ids) >= block_tokens:
            offsets = lengths_to_offsets(lengths)
            n_docs = np.searchsorted(offsets, block_tokens)
            yield doc_ids[:n_docs], lengths[:n_docs], token_ids[: offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[offsets[n_docs] :]
    if doc_ids:
        yield doc_ids, lengths, token_ids
